"""Incremental cart recovery: carts are withdrawn when their session buys.

Each micro-batch writes its sessions' distinct carts, and which of them bought. A
new cart in a session without a purchase adds one to that (user, product); a purchase
arriving later, however late, takes back every cart the session added and silences
the session for good. Deltas are written per micro-batch; a (user, product)
is abandoned while its summed deltas are positive, which is exactly when
some session without a purchase holds it. Abandonments are then flagged
against the stored profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.recovery import classify_abandoners
from basketry.streaming.common import (
    log_stream,
    read_batches,
    rows_so_far,
    run_until_caught_up,
    summed_deltas,
    write_batch,
)

VISIT_SCHEMA = "session_id string, bought boolean, user_id string, product_id string"
DELTA_SCHEMA = "user_id string, product_id string, delta bigint"


def session_visits(log: DataFrame, *further: Column) -> DataFrame:
    """``session_id, bought, user_id, product_id``: carts, and purchases without saying of what."""
    bought = F.col("event_type") == "purchase"
    known = F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    named = [F.when(~bought, F.col(c)).alias(c) for c in ("user_id", "product_id")]
    return log.where(F.col("session_id").isNotNull() & (bought | ((F.col("event_type") == "cart") & known))).select(
        "session_id", bought.alias("bought"), *named, *further)


def cart_changes(visits: DataFrame, batch_id: int) -> DataFrame:
    """Per-session cart additions (+1) and withdrawals (-1) of batch ``batch_id``.

    ``visits`` has the rows of this batch and, for its sessions, of all before it.
    """
    first = visits.groupBy("session_id", "bought", "user_id", "product_id").agg(F.min("batch_id").alias("first"))
    bought_in = F.min(F.when(F.col("bought"), F.col("first"))).over(Window.partitionBy("session_id"))
    is_new = F.col("first") == batch_id
    delta = (F.when(F.col("bought_in").isNull() & is_new, 1)
             .when((F.col("bought_in") == batch_id) & ~is_new, -1))
    return (first.withColumn("bought_in", bought_in).where(~F.col("bought"))
            .select("user_id", "product_id", delta.alias("delta")).where(F.col("delta").isNotNull()))


def run_recovery_stream(spark: SparkSession, source: str, state: str,
                        files_per_batch: int | None = None) -> None:
    """Process every arrived log file; resumable from the checkpoint."""
    visits, table = f"{state}/session_visits", f"{state}/abandon_changes"

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), visits, batch_id)
        changes = cart_changes(rows_so_far(spark, visits, VISIT_SCHEMA, batch_id, "session_id"), batch_id)
        deltas = changes.groupBy("user_id", "product_id").agg(F.sum("delta").alias("delta"))
        write_batch(deltas.where(F.col("delta") != 0), table, batch_id)

    run_until_caught_up(lambda: (
        session_visits(log_stream(spark, source, files_per_batch)).writeStream
        .option("checkpointLocation", f"{state}/checkpoints/abandon-changes")
        .foreachBatch(record)))


def current_abandonments(spark: SparkSession, state: str) -> DataFrame:
    """Distinct (user, product) held by some session without a purchase."""
    sums = summed_deltas(read_batches(spark, f"{state}/abandon_changes", DELTA_SCHEMA),
                         ["user_id", "product_id"], name="open_sessions")
    return sums.where(F.col("open_sessions") > 0).select("user_id", "product_id")


def current_campaign(spark: SparkSession, state: str, profiles: DataFrame) -> DataFrame:
    """The campaign list: current abandonments flagged against ``profiles``."""
    return classify_abandoners(current_abandonments(spark, state), profiles)
