"""Incremental affinity scores and profile upserts.

Each micro-batch writes the weights it adds to every (user, product); a score is
their sum, so no batch depends on earlier ones.

Profiles use one property of the scores: weights are positive, so totals
only grow. A product outside a user's top five whose total did not change
cannot enter it, because the five above it only moved further ahead. The
new top five is therefore the top five of the stored profile's entries and
the batch's changed totals, and only users whose list changed are upserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.affinity import (
    TOP_K,
    rank_products,
    user_profiles,
    valid_events,
    weight_events,
)
from basketry.sources.profiles import PRODUCT_LIST_TYPE
from basketry.streaming.common import (
    latest_by_key,
    log_stream,
    read_batches,
    run_until_caught_up,
    summed_deltas,
    write_batch,
)

DELTA_SCHEMA = "user_id string, product_id string, delta bigint"


def _weights(log: DataFrame) -> DataFrame:
    return valid_events(weight_events(log)).select("user_id", "product_id", "weight")


def added_scores(weights: DataFrame) -> DataFrame:
    """What one micro-batch of valid events adds to each (user, product)."""
    return weights.groupBy("user_id", "product_id").agg(F.sum("weight").cast("bigint").alias("delta"))


def run_score_stream(spark: SparkSession, source: str, state: str,
                     files_per_batch: int | None = None) -> None:
    """Process every log file that has arrived in ``source``; resumable."""

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(added_scores(batch), f"{state}/score_changes", batch_id)

    run_until_caught_up(lambda: (
        _weights(log_stream(spark, source, files_per_batch)).writeStream
        .option("checkpointLocation", f"{state}/checkpoints/score-changes")
        .foreachBatch(record)))


def current_scores(spark: SparkSession, state: str) -> DataFrame:
    """The scores table: the total of every (user, product)."""
    return summed_deltas(read_batches(spark, f"{state}/score_changes", DELTA_SCHEMA),
                         ["user_id", "product_id"], name="score")


PROFILE_TABLE_SCHEMA = f"user_id string, top_products {PRODUCT_LIST_TYPE.simpleString()}"


def current_profiles(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The stored profile table: the latest upsert of every user."""
    return latest_by_key(read_batches(spark, f"{state}/profiles", PROFILE_TABLE_SCHEMA, before),
                         ["user_id"])


def _changed_scores(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """The totals that batch ``batch_id`` changed."""
    return (read_batches(spark, table, DELTA_SCHEMA, before=batch_id + 1).groupBy("user_id", "product_id")
            .agg(F.sum("delta").cast("bigint").alias("score"), F.max("batch_id").alias("newest"))
            .where(F.col("newest") == batch_id).drop("newest"))


def _merge_profiles(changed: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Profiles of users whose top list changed with a batch's new totals."""
    entries = stored.select("user_id", F.inline("top_products"))
    # Totals only grow: of a product's stored and new one, the larger is the new one.
    scores = (entries.withColumn("new", F.lit(False)).unionByName(changed.withColumn("new", F.lit(True)))
              .groupBy("user_id", "product_id").agg(F.max("score").alias("score"), F.max("new").alias("new")))
    # For the same reason a list differs from the stored one exactly if it holds a new total.
    top = rank_products(scores).where(F.col("rank") <= k)
    differing = top.withColumn("differs", F.max("new").over(Window.partitionBy("user_id"))).where("differs")
    return user_profiles(differing)


def run_profile_stream(spark: SparkSession, source: str, state: str, k: int = TOP_K,
                       files_per_batch: int | None = None) -> None:
    """Keep the stored profile table current, upserting users whose top list changed."""
    scores = f"{state}/profile_score_changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(added_scores(batch), scores, batch_id)
        stored = current_profiles(spark, state, before=batch_id)
        write_batch(_merge_profiles(_changed_scores(spark, scores, batch_id), stored, k), f"{state}/profiles", batch_id)

    run_until_caught_up(lambda: (
        _weights(log_stream(spark, source, files_per_batch)).writeStream
        .option("checkpointLocation", f"{state}/checkpoints/profile-score-changes")
        .foreachBatch(upsert)))
