"""Reading, exporting and publishing tables, as queries over a table folder.

Queries that write files put them in a fresh folder below the session's
checkpoint root (``spark.checkpoint.dir``) and return what they wrote, read
back, so a caller sees exactly what a downstream reader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.plans.common import (
    CARTS_AND_PURCHASES,
    PURCHASES,
    SCORED,
    LATEST_PROFILE_SQL,
    pair_rows,
    profile_docs,
    profile_lines,
    shop_log,
    stored_profiles,
)
from basketry.plans.affinity import USER_PROFILES_SQL, _SCORES
from basketry.plans.baskets import PAIR_COUNTS_SQL
from basketry.plans.recovery import CART_RECOVERY_JOB_SQL, campaign_rows
from basketry.session import work_folder
from basketry.sources import sinks
from basketry.sources.store_layout import StoredTables
from basketry.sources.event_log import event_log_from
from basketry.sources.pairs import read_pair_export as parse_pair_export
from basketry.sources.pairs import read_pair_files
from basketry.sources.profiles import (
    PROFILE_SCHEMA,
    read_profile_files,
)
from basketry.sources.profiles import (
    read_profile_exports as parse_profile_exports,
)
from basketry.sources.profiles import (
    read_stored_profiles as scan_stored_profiles,
)
from basketry.sources.tables import load

READ_EVENT_LOG_SQL = """
SELECT NULLIF(session_id, '') AS session_id, NULLIF(user_id, '') AS user_id,
       NULLIF(product_id, '') AS product_id, NULLIF(event_type, '') AS event_type,
       category, event_time, received_at, user_agent
FROM shop_log
"""
READ_PAIR_EXPORT_SQL = """
SELECT product_1 AS item_a, product_2 AS item_b, trim(count)::BIGINT AS count FROM pair_rows
WHERE coalesce(product_1, '') <> '' AND coalesce(product_2, '') <> ''
"""
READ_STORED_PROFILES_SQL = """
SELECT doc_id, user_id, coalesce(top_products, []) AS top_products, loaded_at FROM profile_docs
"""
DUPLICATE_PROFILE_DOCS_SQL = """
SELECT user_id, count(*)::BIGINT AS count FROM profile_docs GROUP BY user_id HAVING count(*) > 1
"""
DUPLICATE_PAIR_ROWS_SQL = """
SELECT product_1 AS item_a, product_2 AS item_b, count(*)::BIGINT AS occurrences FROM pair_rows
WHERE coalesce(product_1, '') <> '' AND coalesce(product_2, '') <> ''
GROUP BY ALL HAVING count(*) > 1
"""
EXPORT_PROFILES_JSON_ARRAY_SQL = USER_PROFILES_SQL
EXPORT_PROFILES_CSV_SQL = _SCORES + """
SELECT user_id,
       to_json(list({'product_id': product_id, 'score': score} ORDER BY rank))::VARCHAR AS top_products
FROM top5 GROUP BY user_id
"""
PUBLISH_USER_PROFILES_SQL = _SCORES + "SELECT count(DISTINCT user_id)::BIGINT AS rows_written FROM top5"
PUBLISH_COOCCURRENCE_SQL = PAIR_COUNTS_SQL.replace(
    "SELECT product_1, product_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL",
    "SELECT count(*)::BIGINT AS rows_written FROM (SELECT DISTINCT product_1, product_2 FROM pairs)")
WRITE_CAMPAIGN_SEGMENTS_SQL = CART_RECOVERY_JOB_SQL.replace(
    "SELECT * FROM campaign", "SELECT campaign_flag AS segment, * FROM campaign")
LATEST_STORED_PROFILES_SQL = "WITH " + LATEST_PROFILE_SQL + "SELECT * FROM latest"


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log bound by column name: core columns as strings, empty as NULL."""
    return event_log_from(load(spark, folder, "shop_log"))


def read_profile_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Profile export files (JSON array or JSON Lines) parsed to one row per object."""
    return parse_profile_exports(profile_lines(spark, folder))


def read_pair_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exported pair counts in the co-occurrence shape, counts parsed strictly."""
    return parse_pair_export(pair_rows(spark, folder))


def read_stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored profile document, a missing list read as empty."""
    return scan_stored_profiles(profile_docs(spark, folder))


def latest_stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current stored profile (latest load, ties to the larger doc id)."""
    return stored_profiles(spark, folder).select("user_id", "top_products")


def duplicate_profile_docs(spark: SparkSession, folder: str) -> DataFrame:
    """User ids held by more than one stored profile document."""
    return sinks.duplicate_keys(profile_docs(spark, folder).select("user_id"), ["user_id"])


def duplicate_pair_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs listed more than once in the pair export."""
    rows = pair_rows(spark, folder).where(
        F.col("product_1").isNotNull() & (F.col("product_1") != "")
        & F.col("product_2").isNotNull() & (F.col("product_2") != ""))
    keyed = rows.select(F.col("product_1").alias("item_a"), F.col("product_2").alias("item_b"))
    return sinks.duplicate_keys(keyed, ["item_a", "item_b"], "occurrences")


def export_profiles_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Write every profile as JSON array files and read all objects back."""
    out = work_folder(spark, "profiles-json-array")
    sinks.write_json_array(A.profiles_from_log(shop_log(spark, folder, *SCORED)), out)
    return sinks.read_json_array(spark, out, PROFILE_SCHEMA)


def export_profiles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write every profile as CSV with a JSON list cell and read it back as text."""
    out = work_folder(spark, "profiles-csv")
    sinks.write_profiles_csv(A.profiles_from_log(shop_log(spark, folder, *SCORED)), out)
    return sinks.read_csv(spark, out, "user_id string, top_products string")


def write_campaign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV list per campaign flag and read the lists back."""
    out = work_folder(spark, "campaign-segments")
    campaign = campaign_rows(shop_log(spark, folder, *CARTS_AND_PURCHASES), stored_profiles(spark, folder))
    sinks.write_campaign_segments(campaign, out)
    return sinks.read_campaign_segments(spark, out)


def _rows_written(spark: SparkSession, rows: list[tuple[str, int]] | int) -> DataFrame:
    if isinstance(rows, int):
        return spark.createDataFrame([(rows,)], "rows_written bigint")
    return spark.createDataFrame(rows, "collection string, rows_written bigint")


def publish_user_profiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replace the stored profile table with every profile built from the log."""
    profiles = A.profiles_from_log(shop_log(spark, folder, *SCORED))
    rows = StoredTables(spark, store).publish({"user_profiles": profiles})
    return _rows_written(spark, rows["user_profiles"])


def publish_cooccurrence(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replace the stored co-occurrence table with every pair count from the log."""
    counts = B.pair_counts(B.session_baskets(B.purchase_events(shop_log(spark, folder, *PURCHASES))))
    pairs = counts.select(F.col("product_1").alias("item_a"), F.col("product_2").alias("item_b"),
                          "count")
    rows = StoredTables(spark, store).publish({"cooccurrence": pairs})
    return _rows_written(spark, rows["cooccurrence"])


def profile_store_load_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse the export files and replace the stored profile and pair tables together."""
    profiles = parse_profile_exports(profile_lines(spark, folder)).select("user_id", "top_products")
    pairs = parse_pair_export(pair_rows(spark, folder)).select("item_a", "item_b", "count")
    rows = StoredTables(spark, store).publish({"user_profiles": profiles, "cooccurrence": pairs})
    return _rows_written(spark, list(rows.items()))


def load_export_files(spark: SparkSession, profiles: str, pairs: str, store: str | None = None) -> DataFrame:
    """Replace both stored tables with what export files hold; returns all stored rows.

    ``profiles`` is a folder of profile exports, ``pairs`` the pair-count CSV. Any
    malformed record or repeated key leaves the stored tables as they were.
    """
    tables = StoredTables(spark, store)
    tables.publish({"user_profiles": read_profile_files(spark, profiles).select("user_id", "top_products"),
                    "cooccurrence": read_pair_files(spark, pairs)})
    stored = tables.read("user_profiles").withColumn("collection", F.lit("user_profiles")).unionByName(
        tables.read("cooccurrence").withColumn("collection", F.lit("cooccurrence")), allowMissingColumns=True)
    return stored.select("collection", "user_id", "top_products", "item_a", "item_b", "count")
