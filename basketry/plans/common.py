"""Loading the shop's tables from a table folder in their working shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.event_log import event_log_from, with_product_id
from basketry.sources.profiles import latest_profiles
from basketry.sources.tables import load


# Event types and required columns per family of queries. A query that only
# looks at these rows reads only them: the conditions are on the stored
# columns, so Parquet applies them while scanning.
PURCHASES = (("purchase",), ("product_id",))
SCORED = (("view", "cart", "purchase"), ("user_id", "product_id"))
CARTS_AND_PURCHASES = (("cart", "purchase"), ("session_id",))


def shop_log(spark: SparkSession, folder: str, event_types: Sequence[str] | None = None,
             required: Sequence[str] = ()) -> DataFrame:
    """The event log of the folder, bound by column name.

    ``event_types`` and ``required`` keep only rows of those exact types and
    with those columns non-empty; operators that ignore every other row give
    the same result on the smaller scan.
    """
    raw = with_product_id(load(spark, folder, "shop_log"))
    if event_types:
        raw = raw.where(F.col("event_type").isin(list(event_types)))
    for column in required:
        raw = raw.where(F.col(column).isNotNull() & (F.col(column) != ""))
    return event_log_from(raw)


def profile_docs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "profile_docs")


def stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current stored profile: ``user_id, doc_id, top_products``."""
    return latest_profiles(profile_docs(spark, folder))


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "lookup_requests")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "product_catalog")


def pair_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "pair_rows")


def profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "profile_lines")


# Shared head of the SQL statements that state query results over the raw
# tables: the log with empty core strings read as NULL.
LOG_SQL = """
WITH log AS (
  SELECT NULLIF(session_id, '') AS session_id, NULLIF(user_id, '') AS user_id,
         NULLIF(product_id, '') AS product_id, NULLIF(event_type, '') AS event_type
  FROM shop_log)
"""

# Head for statements over stored profiles: each user's latest document.
LATEST_PROFILE_SQL = """
latest AS (
  SELECT user_id, coalesce(top_products, []) AS top_products FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, doc_id DESC) AS rn
    FROM profile_docs) WHERE rn = 1)
"""
