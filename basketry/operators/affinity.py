"""User affinity: weighted events, scores, per-user rankings and nested profiles.

A user's score for a product is the sum of the weights of all their events on
it (view 1, cart 3, purchase 5), over every session and with repeats counting.
A profile keeps each user's five best products in rank order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import event_weight
from basketry.operators.reports import one_row, percent
from basketry.session import written_once

TOP_K = 5


def weight_events(log: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """The core columns plus ``weight`` (exact, case-sensitive type match)."""
    return log.select("session_id", "user_id", "product_id", "event_type",
                      event_weight("event_type", weights).alias("weight"))


def valid_events(weighted: DataFrame) -> DataFrame:
    """Events with positive weight and a known user and product."""
    return weighted.where((F.col("weight") > 0)
                          & F.col("user_id").isNotNull()
                          & F.col("product_id").isNotNull())


def affinity_scores(valid: DataFrame) -> DataFrame:
    """``user_id, product_id, score``: summed weights, one row per pair."""
    return (valid.groupBy("user_id", "product_id")
            .agg(F.sum("weight").cast("bigint").alias("score")))


def _rank_window() -> Window:
    return Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))


def rank_products(scores: DataFrame) -> DataFrame:
    """Scores plus ``rank``: 1 for a user's best score; ties go to the smaller id."""
    return scores.withColumn("rank", F.row_number().over(_rank_window()))


def rank_in_blocks(scores: DataFrame) -> DataFrame:
    """The rows of :func:`rank_products`, with no user sorted by one task alone.

    All scores are dealt over tasks by ranges of user, score and product. Each range
    numbers its own rows; a user's rank is that number plus their rows in earlier ranges.
    """
    order = [F.desc("score"), F.asc("product_id")]
    # Written once, as the ranges of a second run could differ.
    dealt = written_once(scores.repartitionByRange("user_id", *order)
                         .withColumn("block", F.spark_partition_id()), "score-ranges")
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy("user_id", "block").agg(F.count("*").alias("rows"))
             .select("user_id", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("user_id", "block").orderBy(*order))
    return (dealt.withColumn("place", place).join(sizes, ["user_id", "block"])
            .select(*scores.columns, (F.col("place") + F.col("before")).cast("int").alias("rank")))


def top_products_per_user(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each user's ``k`` best rows (fewer if they scored fewer products).

    The filter on the row number becomes a per-user limit that Spark applies
    before the shuffle as well, so a very active user ships at most ``k``
    rows per task.
    """
    return (rank_products(scores).where(F.col("rank") <= k)
            .select("user_id", "product_id", "score", "rank"))


def user_profiles(top: DataFrame) -> DataFrame:
    """Nest each user's top rows into ``top_products`` in rank order."""
    nested = (top.groupBy("user_id")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "score")))
                   .alias("entries")))
    return nested.select(
        "user_id",
        F.transform("entries", lambda e: F.struct(e["product_id"].alias("product_id"),
                                                  e["score"].alias("score")))
        .alias("top_products"))


def profiles_from_log(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Profiles straight from an event log."""
    return user_profiles(top_products_per_user(affinity_scores(valid_events(weight_events(log))), k))


def profile_product_counts(top: DataFrame) -> DataFrame:
    """Number of users whose top list holds each product."""
    return top.groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))


def top_profile_products(top: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products in the most top lists, ties by id."""
    return (profile_product_counts(top)
            .orderBy(F.desc("count"), F.asc("product_id")).limit(n))


def affinity_summary(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """The affinity run report as one row.

    Columns: ``total_rows_processed, valid_events, valid_pct, unique_users,
    total_user_product_pairs, user_profiles, avg_top_products_per_user,
    top_10_products``. Ratios are unrounded and NULL on empty input.
    """
    valid = valid_events(weight_events(log))
    scores = affinity_scores(valid)
    top = top_products_per_user(scores, k)
    inputs = log.agg(
        F.count(F.lit(1)).alias("total_rows_processed"),
        F.count_if((F.col("user_id").isNotNull()) & F.col("product_id").isNotNull()
                   & (event_weight("event_type") > 0)).alias("valid_events"))
    pairs = scores.agg(F.count(F.lit(1)).alias("total_user_product_pairs"),
                       F.count_distinct("user_id").alias("unique_users"))
    per_user = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    profiles = per_user.agg(F.count(F.lit(1)).alias("user_profiles"),
                            F.avg("n").alias("avg_top_products_per_user"))
    ranked = top_profile_products(top, 10).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("k"),
                                             F.col("product_id"), F.col("count"))))
        .alias("entries"))
    top10 = ranked.select(F.transform(
        F.coalesce("entries", F.array().cast("array<struct<k:bigint,product_id:string,count:bigint>>")),
        lambda e: F.struct(e["product_id"].alias("product_id"),
                           e["count"].alias("user_count"))).alias("top_10_products"))
    merged = one_row(inputs, pairs, profiles, top10)
    return merged.select(
        F.col("total_rows_processed").cast("bigint"),
        F.col("valid_events").cast("bigint"),
        percent(F.col("valid_events"), F.col("total_rows_processed")).alias("valid_pct"),
        F.col("unique_users").cast("bigint"),
        F.col("total_user_product_pairs").cast("bigint"),
        F.col("user_profiles").cast("bigint"),
        F.col("avg_top_products_per_user").cast("double"),
        "top_10_products",
    )
