"""The whole jobs: market basket, user affinity, cart recovery and the daily refresh.

Each job reads the log once, keeps the tables several outputs share in
memory (spilling to disk) for the job's duration, writes every output with
parallel DataFrame writers, and returns its main result read back from what
it wrote. The ``*_job`` functions taking ``(spark, folder)`` run a job on a
table folder and write below the session's checkpoint root.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import recovery as V
from basketry.plans.common import shop_log, stored_profiles
from basketry.session import work_folder, written_once
from basketry.sources import sinks
from basketry.sources.profiles import PROFILE_SCHEMA
from basketry.sources.store_layout import StoredTables

from basketry.plans.affinity import USER_PROFILES_SQL, _SCORES
from basketry.plans.baskets import PAIR_COUNTS_SQL
from basketry.plans.recovery import CART_RECOVERY_JOB_SQL

PAIR_SCHEMA = "product_1 string, product_2 string, count bigint"
TOP_ROW_SCHEMA = "user_id string, product_id string, score bigint, rank int"
CAMPAIGN_SCHEMA = "user_id string, product_id string, campaign_flag string"


MARKET_BASKET_JOB_SQL = PAIR_COUNTS_SQL + " ORDER BY count DESC, product_1, product_2 LIMIT 100"
USER_AFFINITY_JOB_SQL = USER_PROFILES_SQL
CART_RECOVERY_OUTCOME_JOB_SQL = f"""
WITH campaign AS ({CART_RECOVERY_JOB_SQL}),
stops AS (
  SELECT user_id, product_id, max(event_time) AS abandoned_at FROM shop_log
  WHERE event_type = 'cart' AND session_id <> '' AND session_id NOT IN (
    SELECT session_id FROM shop_log WHERE event_type = 'purchase' AND session_id IS NOT NULL)
  GROUP BY ALL),
bought AS (
  SELECT s.user_id, s.product_id, min(p.event_time) AS recovered_at
  FROM stops s JOIN shop_log p ON p.event_type = 'purchase' AND p.user_id = s.user_id
    AND p.product_id = s.product_id AND p.event_time > s.abandoned_at
  GROUP BY ALL)
SELECT c.user_id, c.product_id, c.campaign_flag, s.abandoned_at, b.recovered_at
FROM campaign c JOIN stops s USING (user_id, product_id) LEFT JOIN bought b USING (user_id, product_id)
"""
CLICKSTREAM_REFRESH_JOB_SQL = _SCORES + """,
carts AS (
  SELECT session_id, user_id, product_id FROM log
  WHERE event_type = 'cart' AND session_id IS NOT NULL AND user_id IS NOT NULL
    AND product_id IS NOT NULL),
purchase_sessions AS (
  SELECT DISTINCT session_id FROM log WHERE event_type = 'purchase' AND session_id IS NOT NULL),
unique_ab AS (
  SELECT DISTINCT user_id, product_id FROM carts c WHERE NOT EXISTS (
    SELECT 1 FROM purchase_sessions p WHERE p.session_id = c.session_id))
SELECT u.user_id, u.product_id,
       CASE WHEN t.user_id IS NOT NULL THEN 'High_Discount' ELSE 'Standard_Reminder' END
         AS campaign_flag
FROM unique_ab u LEFT JOIN top5 t ON u.user_id = t.user_id AND u.product_id = t.product_id
"""


@contextmanager
def persisted(*frames: DataFrame):
    """Keep shared intermediate tables for the duration of a job, then release them."""
    for f in frames:
        f.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for f in frames:
            f.unpersist()


def run_market_basket(spark: SparkSession, log: DataFrame, out: str,
                      top_pair_count: int = 100, top_product_count: int = 20) -> DataFrame:
    """Baskets, pair counts and the top lists, written below ``out``.

    Writes ``pair_counts`` (Parquet, every pair), ``top_products`` (CSV and
    JSON Lines), ``top_pairs`` (CSV and a JSON array), ``stats`` (one JSON
    object) and returns the top pairs.
    """
    core = log.select("session_id", "product_id", "event_type")
    baskets = B.session_baskets(B.purchase_events(core))
    with persisted(baskets):
        top_products = B.top_basket_products(baskets, top_product_count)
        sinks.write_csv(top_products, f"{out}/top_products_csv", files=1)
        sinks.write_json_lines(top_products, f"{out}/top_products_json", files=1)
        sinks.write_parquet(B.pair_counts(baskets), f"{out}/pair_counts")
        top = B.top_pairs(spark.read.schema(PAIR_SCHEMA).parquet(f"{out}/pair_counts"), top_pair_count)
        sinks.write_csv(top, f"{out}/top_pairs_csv", files=1)
        written = sinks.read_csv(spark, f"{out}/top_pairs_csv", PAIR_SCHEMA)
        sinks.write_top_list_json_array(
            written, f"{out}/top_pairs_json",
            [-F.col("count"), F.col("product_1"), F.col("product_2")])
        sinks.write_summary(B.basket_stats(core), f"{out}/stats")
    return sinks.read_csv(spark, f"{out}/top_pairs_csv", PAIR_SCHEMA)


def run_user_affinity(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Scores, top-5 rows, profiles and the run summary, written below ``out``.

    Writes ``top5_csv``, ``profiles_json`` (JSON arrays), ``profiles_csv``,
    ``profiles_parquet`` (every profile, no cap) and ``summary`` (one JSON
    object); returns the profiles read back from Parquet.
    """
    core = log.select("session_id", "user_id", "product_id", "event_type")
    scores = A.affinity_scores(A.valid_events(A.weight_events(core)))
    with persisted(scores):
        top = A.top_products_per_user(scores)
        with persisted(top):
            sinks.write_csv(top, f"{out}/top5_csv")
            profiles = A.user_profiles(top)
            sinks.write_parquet(profiles, f"{out}/profiles_parquet")
            stored = spark.read.parquet(f"{out}/profiles_parquet")
            sinks.write_json_array(stored, f"{out}/profiles_json")
            sinks.write_profiles_csv(stored, f"{out}/profiles_csv")
            sinks.write_summary(A.affinity_summary(core), f"{out}/summary")
    return spark.read.parquet(f"{out}/profiles_parquet")


def run_cart_recovery(spark: SparkSession, log: DataFrame, profiles: DataFrame,
                      out: str) -> DataFrame:
    """Campaign rows for every abandoned (user, product), written below ``out``.

    ``profiles`` holds each user's current ``user_id, top_products``. Writes
    ``campaign_csv`` (all rows), ``segments`` (one CSV list per flag),
    ``stats`` and ``summary``; returns the campaign rows read back.
    """
    core = log.select("session_id", "user_id", "product_id", "event_type")
    abandoned = V.abandoned_carts(core)
    campaign = V.classify_abandoners(V.unique_abandonments(abandoned), profiles)
    with persisted(campaign):
        sinks.write_csv(campaign, f"{out}/campaign_csv")
        sinks.write_campaign_segments(campaign, f"{out}/segments")
        sinks.write_summary(V.abandonment_stats(core), f"{out}/stats")
        sinks.write_summary(V.campaign_summary(campaign), f"{out}/summary")
    return sinks.read_csv(spark, f"{out}/campaign_csv", CAMPAIGN_SCHEMA)


def run_recovery_outcomes(spark: SparkSession, log: DataFrame, profiles: DataFrame,
                          out: str) -> DataFrame:
    """Which abandoned carts were bought later, written below ``out``.

    Writes ``outcomes`` (all campaign rows), ``segments`` (those not recovered,
    one CSV list per flag) and ``report`` (each flag's recovered share).
    """
    sinks.write_parquet(V.recovery_outcomes(log, profiles), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    sinks.write_campaign_segments(outcomes.where(F.col("recovered_at").isNull()), f"{out}/segments")
    sinks.write_json_lines(V.recovery_report(outcomes), f"{out}/report", files=1)
    return outcomes.select("user_id", "product_id", "campaign_flag", "abandoned_at", "recovered_at")


def run_clickstream_refresh(spark: SparkSession, log: DataFrame, out: str,
                            store: str | None = None) -> DataFrame:
    """All three jobs on one read of the log, publishing full stored tables.

    Order: market basket, user affinity, publish every pair count and every
    profile (no export cap, keys checked first), then cart recovery against
    the freshly published profiles. The tables replace those of the lasting
    store unless ``store`` names another folder. Rerunning on the same log
    gives the same tables.
    """
    stored = StoredTables(spark, store)
    core = written_once(log.select("session_id", "user_id", "product_id", "event_type"), "core-log")
    run_market_basket(spark, core, f"{out}/basket")
    pairs = spark.read.schema(PAIR_SCHEMA).parquet(f"{out}/basket/pair_counts")
    profiles = run_user_affinity(spark, core, f"{out}/affinity")
    stored.publish({"cooccurrence": pairs.toDF("item_a", "item_b", "count"), "user_profiles": profiles})
    return run_cart_recovery(spark, core, stored.read("user_profiles"), f"{out}/recovery")


def market_basket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the basket job on the folder's log; returns the top 100 pairs."""
    return run_market_basket(spark, shop_log(spark, folder), work_folder(spark, "market-basket"))


def user_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the affinity job on the folder's log; returns every profile."""
    return run_user_affinity(spark, shop_log(spark, folder), work_folder(spark, "user-affinity"))


def cart_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the recovery job against the stored profiles; returns the campaign rows."""
    profiles = stored_profiles(spark, folder).select("user_id", "top_products")
    return run_cart_recovery(spark, shop_log(spark, folder), profiles,
                             work_folder(spark, "cart-recovery"))


def cart_recovery_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find which campaign rows the users bought later; returns every row with both times."""
    profiles = stored_profiles(spark, folder).select("user_id", "top_products")
    return run_recovery_outcomes(spark, shop_log(spark, folder, ("cart", "purchase")), profiles,
                                 work_folder(spark, "recovery-outcomes"))


def clickstream_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole refresh on the folder's log; returns the fresh campaign rows."""
    return run_clickstream_refresh(spark, shop_log(spark, folder),
                                   work_folder(spark, "clickstream-refresh"))
