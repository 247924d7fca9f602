"""Keeping the stored profiles and pair counts current without building them anew.

Two more tables lie beside them: every user's product scores and every session's
bought products. New events change only the users and sessions that they name, so
an update reads and writes only the parts of the tables that hold these. The time up
to which events were counted is stored in the same step as the tables: an update that
is run again, or that failed half-way, counts nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.plans.affinity import USER_PROFILES_SQL
from basketry.plans.baskets import PAIR_COUNTS_SQL
from basketry.plans.common import shop_log
from basketry.session import checkpoint_root, written_once
from basketry.sources.store_layout import KEYS, PART_ROWS, StoredTables

TABLE_KEYS = {"user_profiles": KEYS["user_profiles"], "cooccurrence": KEYS["cooccurrence"],
              "product_scores": ("user_id", "product_id"), "bought_products": ("session_id", "product_id"),
              "counted_events": ("source",)}
LAID_OUT_BY = {name: keys[0] for name, keys in TABLE_KEYS.items()}

# Events received before this time build the tables, later ones are added.
FIRST_UPDATE = datetime(2026, 12, 25, tzinfo=timezone.utc)

_EARLIER = "FROM shop_log WHERE received_at < TIMESTAMPTZ '2026-12-25 00:00:00+00')"
INCREMENTAL_REFRESH_JOB_SQL = f"""
SELECT 'user_profiles' AS collection, user_id, top_products, NULL::VARCHAR AS item_a, NULL::VARCHAR AS item_b,
       NULL::BIGINT AS count
FROM (({USER_PROFILES_SQL}) EXCEPT ({USER_PROFILES_SQL.replace('FROM shop_log)', _EARLIER)}))
UNION ALL
SELECT 'cooccurrence', NULL, NULL, product_1, product_2, count
FROM (({PAIR_COUNTS_SQL}) EXCEPT ({PAIR_COUNTS_SQL.replace('FROM shop_log)', _EARLIER)}))
"""


def _store(spark: SparkSession, store: str | None) -> StoredTables:
    # Apart from the tables that whole refreshes replace: those have no scores beside them.
    return StoredTables(spark, store or f"{checkpoint_root(spark)}/updated-store")


def _counted(before: Column) -> DataFrame:
    return SparkSession.active().range(1).select(F.lit("event_log").alias("source"), before.alias("received_before"))


def _bought(log: DataFrame) -> DataFrame:
    return B.purchase_events(log).where(F.col("session_id").isNotNull()).distinct()


def _scores(log: DataFrame) -> DataFrame:
    return A.affinity_scores(A.valid_events(A.weight_events(log)))


def build_tables(spark: SparkSession, log: DataFrame, before: datetime, store: str | None = None,
                 part_rows: int = PART_ROWS) -> dict[str, int]:
    """Replace all tables with those of the events received before a time.

    Events without an arrival time count as earlier ones.
    """
    log = log.where(F.col("received_at").isNull() | (F.col("received_at") < F.lit(before)))
    scores, bought = written_once(_scores(log), "scores"), written_once(_bought(log), "bought")
    return _store(spark, store).publish({
        "product_scores": scores,
        "bought_products": bought,
        "user_profiles": A.user_profiles(A.top_products_per_user(scores)),
        "cooccurrence": B.pair_counts(B.session_baskets(bought), "item_a", "item_b"),
        "counted_events": _counted(F.unix_micros(F.lit(before))),
    }, TABLE_KEYS, LAID_OUT_BY, part_rows)


def new_pairs(held: DataFrame, added: DataFrame) -> DataFrame:
    """``item_a, item_b, count`` of the pairs that products added to sessions form.

    ``held`` has the products that the sessions had before. Both have distinct
    ``session_id, product_id`` and share no row.
    """
    others = held.withColumn("is_new", F.lit(False)).unionByName(added.withColumn("is_new", F.lit(True)))
    joined = added.withColumnRenamed("product_id", "new").join(others, "session_id")
    # Two new products of a session meet twice.
    once = ~F.col("is_new") | (F.col("new") < F.col("product_id"))
    return (joined.where(once).groupBy(F.least("new", "product_id").alias("item_a"),
                                       F.greatest("new", "product_id").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("count")))


def add_events(spark: SparkSession, log: DataFrame, store: str | None = None,
               part_rows: int = PART_ROWS) -> DataFrame:
    """Add the log's events that the tables do not count yet; return the changed records.

    Columns: ``collection, user_id, top_products, item_a, item_b, count``, those of
    the other collection being NULL. A record is returned if it is new or differs.
    """
    tables = _store(spark, store)
    since = tables.read("counted_events").first()["received_before"]
    new = written_once(log.where(F.col("received_at") >= F.timestamp_micros(F.lit(since))).select(
        "session_id", "user_id", "product_id", "event_type", "received_at"), "new-events")

    gained = written_once(_scores(new), "gained-scores")
    users = gained.select("user_id").distinct()
    scores = written_once(
        tables.holding("product_scores", users).join(users, "user_id", "left_semi").unionByName(gained)
        .groupBy("user_id", "product_id").agg(F.sum("score").alias("score")), "scores")
    profiles = written_once(
        A.user_profiles(A.top_products_per_user(scores))
        .join(tables.holding("user_profiles", users), ["user_id", "top_products"], "left_anti"), "changed-profiles")

    bought = _bought(new)
    held = tables.holding("bought_products", bought.select("session_id"))
    added = written_once(bought.join(held, ["session_id", "product_id"], "left_anti"), "added-products")
    gain = written_once(new_pairs(held, added), "gained-pairs")
    before = tables.holding("cooccurrence", gain.select("item_a")).withColumnRenamed("count", "before")
    pairs = written_once(gain.join(before, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count")), "changed-pairs")

    counted = new.agg(F.max(F.unix_micros("received_at")).alias("last")).where("last is not null")
    tables.upsert({
        "product_scores": scores, "bought_products": added, "user_profiles": profiles, "cooccurrence": pairs,
        "counted_events": counted.select(F.lit("event_log").alias("source"), (F.col("last") + 1).alias("received_before")),
    }, TABLE_KEYS, part_rows)
    return (profiles.withColumn("collection", F.lit("user_profiles"))
            .unionByName(pairs.withColumn("collection", F.lit("cooccurrence")), allowMissingColumns=True)
            .select("collection", "user_id", "top_products", "item_a", "item_b", "count"))


def incremental_refresh_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Build the tables from the earlier events and add the later ones; returns the changed records."""
    log = shop_log(spark, folder)
    build_tables(spark, log, FIRST_UPDATE, store)
    return add_events(spark, log, store)
