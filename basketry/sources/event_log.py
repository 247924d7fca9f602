"""Reading the raw event log.

The log arrives as headered CSV (every column a string) or as Parquet from a
log collector. Either way the four core columns are bound by name, never by
position, and an empty string means "missing".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.columns import blank_as_null
from basketry.sources.splits import read_quoted_csv

CORE_COLUMNS = ("session_id", "user_id", "product_id", "event_type")

# Older exports name the product column ``item_id``.
PRODUCT_ALIASES = ("item_id",)


def with_product_id(raw: DataFrame) -> DataFrame:
    """The log with its product column under the name ``product_id``."""
    if "product_id" in raw.columns:
        return raw
    alias = next((name for name in PRODUCT_ALIASES if name in raw.columns), None)
    return raw.withColumnRenamed(alias, "product_id") if alias else raw


def event_log_from(raw: DataFrame) -> DataFrame:
    """Bind a raw log by column name.

    The four core columns become nullable strings with empty strings as NULL;
    every other column passes through unchanged, after the core ones. A log
    missing a core column is refused.
    """
    raw = with_product_id(raw)
    columns = list(raw.columns)
    missing = [c for c in CORE_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"event log lacks core column(s): {', '.join(missing)}")
    core = [blank_as_null(c).alias(c) for c in CORE_COLUMNS]
    rest = [c for c in columns if c not in CORE_COLUMNS]
    return raw.select(*core, *rest)


def read_event_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a log file or folder; CSV is read by many tasks, with its header, all as strings."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = read_quoted_csv(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return event_log_from(raw)
