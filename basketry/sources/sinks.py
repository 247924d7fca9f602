"""Writers for results, exports and the stored tables.

Every writer is a plain DataFrame write: tasks write their own files in
parallel and nothing passes through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import HIGH_DISCOUNT, STANDARD_REMINDER


# Python workers get this module's functions by value, so they run even where
# the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _csv_writer(df: DataFrame):
    # Keep leading and trailing spaces in ids: Spark trims them on write by default.
    return (df.write.mode("overwrite")
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Headered CSV of a flat table; values keep their spaces."""
    if files:
        df = df.coalesce(files)
    _csv_writer(df).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read back CSV written by :func:`write_csv`."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_profiles_csv(profiles: DataFrame, path: str, files: int | None = None) -> None:
    """Profiles as CSV, the product list as a compact JSON text cell."""
    flat = profiles.select("user_id", F.to_json("top_products").alias("top_products"))
    write_csv(flat, path, files)


def write_json_lines(df: DataFrame, path: str, files: int | None = None) -> None:
    """One JSON object per line, one file per task (or ``files`` files)."""
    if files:
        df = df.coalesce(files)
    df.write.mode("overwrite").json(path)


def _frame_as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Turns the JSON objects of one partition into the lines of one JSON array.
    opened = False
    for batch in batches:
        if batch.empty:
            continue
        objs = batch["obj"].astype(str)
        sep = pd.Series([","] * len(objs), index=objs.index)
        if not opened:
            sep.iloc[0] = "["
            opened = True
        yield pd.DataFrame({"value": sep + objs})
    yield pd.DataFrame({"value": ["]" if opened else "[]"]})


def write_json_array(df: DataFrame, path: str, files: int | None = None,
                     key: str | None = None) -> None:
    """Records as JSON array files, each one valid array on its own.

    Each partition becomes one file holding ``[``, its records one per line
    with a leading comma, and ``]``. Records are serialised on the JVM with
    ``to_json``; Python only frames the lines of a partition, streaming, so a
    file never has to fit in memory. ``files`` (hashed on ``key`` when given)
    sets the number of files.
    """
    if files:
        df = df.repartition(files, key) if key else df.repartition(files)
    objs = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("obj"))
    framed = objs.mapInPandas(_frame_as_array, "value string")
    framed.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def write_top_list_json_array(top: DataFrame, path: str, order: Sequence[Column]) -> None:
    """A top-N table (a bounded list) as one JSON array file, built on the JVM.

    Only for inputs whose size is bounded by a limit: the rows are gathered
    into one array in one task, sorted by the ``order`` expressions.
    """
    keyed = top.select(F.struct(*order).alias("_k"),
                       F.struct(*[F.col(c) for c in top.columns]).alias("_v"))
    text = keyed.agg(F.sort_array(F.collect_list(F.struct("_k", "_v"))).alias("rows")).select(
        F.to_json(F.transform("rows", lambda r: r["_v"])).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every object of JSON array files written by :func:`write_json_array`."""
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
            .json(path))


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    if files:
        df = df.coalesce(files)
    df.write.mode("overwrite").parquet(path)


def write_summary(summary: DataFrame, path: str) -> None:
    """A one-row report as one JSON object in one file."""
    summary.coalesce(1).write.mode("overwrite").json(path)


def write_campaign_segments(campaign: DataFrame, path: str) -> None:
    """One headered CSV list per campaign flag, each keeping the flag column.

    The lists are the ``segment=<flag>`` folders of a partitioned write, so a
    reader can prune to one segment.
    """
    segmented = campaign.select("user_id", "product_id", "campaign_flag",
                                F.col("campaign_flag").alias("segment"))
    _csv_writer(segmented).partitionBy("segment").csv(path)
    written = read_campaign_segments(campaign.sparkSession, path)
    for flag in (HIGH_DISCOUNT, STANDARD_REMINDER):
        # Asks the list's own folder, not the campaign's plan.
        if written.where(F.col("segment") == flag).isEmpty():
            _csv_writer(segmented.drop("segment").limit(0)).csv(f"{path}/segment={flag}")


def read_campaign_segments(spark: SparkSession, path: str) -> DataFrame:
    schema = "user_id string, product_id string, campaign_flag string, segment string"
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True)
            .option("basePath", path).csv(path)
            .select("segment", "user_id", "product_id", "campaign_flag"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def unique_on(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """The rows of ``df``, failing the job when a key value repeats.

    Lazy: the check runs inside the aggregation that groups by the key, so
    it costs one shuffle and no extra pass.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                    *[F.first(c).alias(c) for c in others])
    guard = F.when(F.col("_rows") > 1,
                   F.raise_error(F.concat(F.lit(f"repeated {what} key: "),
                                          F.to_json(F.struct(*keys)))))
    return grouped.where(guard.isNull()).select(*df.columns)


class DuplicateKeyError(ValueError):
    """A table to publish repeats a key value."""
