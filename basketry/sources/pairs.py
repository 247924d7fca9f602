"""Reading the exported pair-count file into the co-occurrence shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.splits import read_quoted_csv

# A whole number with optional surrounding white space and leading zeros.
_WHOLE_NUMBER = r"^\s*[0-9]+\s*$"


def read_pair_export(rows: DataFrame) -> DataFrame:
    """Rows ``product_1, product_2, count`` (all text) to ``item_a, item_b, count``.

    Rows with a NULL or empty id are dropped. The count must be a whole number;
    any other text, NULL included, fails the job rather than giving NULL.
    Repeated rows are kept.
    """
    kept = rows.where(
        F.col("product_1").isNotNull() & (F.col("product_1") != "")
        & F.col("product_2").isNotNull() & (F.col("product_2") != ""))
    text = F.col("count")
    digits = F.regexp_replace(text, r"\s", "")
    parsed = F.when(
        text.isNotNull() & F.regexp_like(text, F.lit(_WHOLE_NUMBER)),
        digits.try_cast("bigint"),
    )
    checked = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("pair export: count is not a whole number: "),
                               F.coalesce(text, F.lit("NULL")))),
    ).otherwise(parsed)
    # The check filters too, so it also runs when the count column is not read.
    return kept.where(checked.isNotNull()).select(
        F.col("product_1").alias("item_a"),
        F.col("product_2").alias("item_b"),
        checked.cast("bigint").alias("count"),
    )


def read_pair_files(spark: SparkSession, path: str) -> DataFrame:
    """The pair counts of headered CSV files, under the rules of :func:`read_pair_export`."""
    return read_pair_export(read_quoted_csv(spark, path, mode="FAILFAST"))
