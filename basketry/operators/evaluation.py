"""Measuring recommendations on what users bought later.

The log is split by time. Each strategy recommends from the part before the cutoff,
and counts as right where a user then bought a recommended product.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B

STRATEGIES = ("profile", "bought_together", "popular")


def later_purchases(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Distinct ``user_id, product_id`` bought from the cutoff on."""
    bought = log.where((F.col("event_time") >= F.lit(cutoff)) & (F.col("event_type") == "purchase"))
    return bought.select("user_id", "product_id").dropna().distinct()


def backtest_recommendations(log: DataFrame, cutoff: datetime, k: int = A.TOP_K) -> DataFrame:
    """``strategy, users, purchases, hits, hit_rate``: one row for each strategy.

    Users with a profile before the cutoff get up to ``k`` products each: those of
    their profile, the partners of its first product, or the products in most
    profiles. ``cutoff`` carries its time zone. Events without a time are left out.
    """
    history = log.where(F.col("event_time") < F.lit(cutoff))
    top = A.top_products_per_user(A.affinity_scores(A.valid_events(A.weight_events(history))), k)
    profiles = A.user_profiles(top).select(
        "user_id", F.transform("top_products", lambda e: e["product_id"]).alias("own"))
    partners = B.top_partners(B.pair_counts(B.session_baskets(B.purchase_events(history))), k).groupBy(
        F.col("product_id").alias("first")).agg(F.collect_set("other_product").alias("partners"))
    popular = A.top_profile_products(top, k).select("product_id", F.lit(True).alias("is_popular"))

    # Every purchase meets its user's lists once; all strategies are judged side by side.
    judged = (later_purchases(log, cutoff).join(profiles, "user_id")
              .withColumn("first", F.col("own")[0]).join(partners, "first", "left")
              .join(F.broadcast(popular), "product_id", "left"))  # k rows
    found = (F.array_contains("own", F.col("product_id")), F.array_contains("partners", F.col("product_id")),
             F.col("is_popular"))
    hits = [F.count_if(hit).alias(strategy) for strategy, hit in zip(STRATEGIES, found)]
    counts = judged.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("purchases"), *hits)
    rows = F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("hits")) for s in STRATEGIES])
    return counts.select("users", "purchases", F.inline(rows)).select(
        "strategy", "users", "purchases", "hits",
        F.try_divide(F.col("hits").cast("double"), F.col("purchases")).alias("hit_rate"))
