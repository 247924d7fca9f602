"""Incremental co-purchased pair counts.

Each micro-batch writes its distinct purchases per session. A product that the
session had not bought in an earlier batch, possibly hours late, makes one pair with
every product the session already had and with each other new one. These pairs are
counted and written as that batch's deltas; the pair table is their sum, which equals
counting the complete baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import purchase_events
from basketry.streaming.common import (
    log_stream,
    read_batches,
    rows_so_far,
    run_until_caught_up,
    summed_deltas,
    write_batch,
)

ITEM_SCHEMA = "session_id string, product_id string"
DELTA_SCHEMA = "product_1 string, product_2 string, delta bigint"


def new_pairs(items: DataFrame, batch_id: int) -> DataFrame:
    """Pairs completed by the purchases of batch ``batch_id``, once per session.

    ``items`` has ``session_id, product_id, batch_id`` of this batch and, for its
    sessions, of all before it.
    """
    first = items.groupBy("session_id", "product_id").agg(F.min("batch_id").alias("first"))
    new = first.where(F.col("first") == batch_id).select("session_id", F.col("product_id").alias("new"))
    other = F.col("product_id")
    return (new.join(first, "session_id").where((F.col("first") < batch_id) | (F.col("new") < other))
            .select(F.least("new", other).alias("product_1"), F.greatest("new", other).alias("product_2")))


def run_pair_stream(spark: SparkSession, source: str, state: str,
                    files_per_batch: int | None = None) -> None:
    """Process every arrived log file; resumable from the checkpoint."""
    bought, table = f"{state}/bought_items", f"{state}/pair_changes"

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), bought, batch_id)
        pairs = new_pairs(rows_so_far(spark, bought, ITEM_SCHEMA, batch_id, "session_id"), batch_id)
        write_batch(pairs.groupBy("product_1", "product_2").agg(F.count(F.lit(1)).alias("delta")), table, batch_id)

    purchases = purchase_events(log_stream(spark, source, files_per_batch)).where(F.col("session_id").isNotNull())
    run_until_caught_up(lambda: (
        purchases.select("session_id", "product_id").writeStream
        .option("checkpointLocation", f"{state}/checkpoints/pair-changes")
        .foreachBatch(record)))


def current_pair_counts(spark: SparkSession, state: str) -> DataFrame:
    """The pair table: ``product_1, product_2, count``."""
    return summed_deltas(read_batches(spark, f"{state}/pair_changes", DELTA_SCHEMA),
                         ["product_1", "product_2"])
