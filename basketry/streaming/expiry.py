"""Incremental cart recovery with bounded lateness: sessions are forgotten in time.

A cart is cleared by a purchase of its session that arrives at most ``LIMIT`` before
or after it: three days for late arrival and one for the visit itself. So all that is
remembered from one batch to the next are the open carts and the purchases of that
time; older ones are dropped, as nothing can clear or be cleared by them any more.
Carts that nothing cleared stay on the list.

Log files must arrive in order of ``received_at``, apart from rows at most
``DISORDER`` behind. Rows without an arrival time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.recovery import classify_abandoners
from basketry.streaming.common import (
    log_stream,
    read_batches,
    run_until_caught_up,
    summed_deltas,
    write_batch,
)
from basketry.streaming.recovery import session_visits

HOUR = 3600 * 1_000_000  # microseconds
LIMIT = 96 * HOUR
DISORDER = HOUR

CHANGE_SCHEMA = "user_id string, product_id string, delta bigint"
ARRIVAL_SCHEMA = "session_id string, bought boolean, user_id string, product_id string, at bigint"
STATE_SCHEMA = f"{ARRIVAL_SCHEMA}, delta int, held boolean"


def judged_visits(held: DataFrame, arrived: DataFrame, newest: int) -> DataFrame:
    """Remembered and newly arrived rows with ``delta`` and ``held``.

    ``delta`` is 1 for a new open cart, -1 for a remembered one that was now cleared.
    ``held`` says whether the row is to be remembered, ``newest`` being the latest arrival.
    """
    columns = arrived.columns
    rows = (held.select(*columns, F.lit(True).alias("known")).unionByName(arrived.withColumn("known", F.lit(False)))
            .groupBy(*columns).agg(F.bool_or("known").alias("known")))
    # The nearest purchases, those at the same time included.
    bought_at, session = F.when(F.col("bought"), F.col("at")), Window.partitionBy("session_id")
    before = F.max(bought_at).over(session.orderBy("at"))
    after = F.min(bought_at).over(session.orderBy(F.desc("at")))
    near = lambda gap: F.coalesce(gap <= LIMIT, F.lit(False))
    is_open = ~F.col("bought") & ~near(F.col("at") - F.col("before")) & ~near(F.col("after") - F.col("at"))
    delta = F.when(F.col("open") & ~F.col("known"), 1).when(~F.col("bought") & ~F.col("open") & F.col("known"), -1)
    recent = F.col("at") >= newest - LIMIT - DISORDER
    return (rows.withColumn("before", before).withColumn("after", after).withColumn("open", is_open)
            .select(*columns, F.coalesce(delta, F.lit(0)).alias("delta"),
                    ((F.col("open") | F.col("bought")) & recent).alias("held"))
            .where(F.col("held") | (F.col("delta") != 0)))


def _held(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    rows = read_batches(spark, f"{state}/held_visits", STATE_SCHEMA)
    return rows.where((F.col("batch_id") == batch_id) & F.col("held"))


def run_expiring_recovery_stream(spark: SparkSession, source: str, state: str,
                                 files_per_batch: int | None = None) -> int:
    """Process every arrived log file; resumable. Returns the sessions still in state."""
    arrivals, visits, table = f"{state}/visits", f"{state}/held_visits", f"{state}/open_cart_changes"

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), arrivals, batch_id)
        arrived = read_batches(spark, arrivals, ARRIVAL_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
        newest = arrived.agg(F.max("at")).first()[0] or 0
        write_batch(judged_visits(_held(spark, state, batch_id - 1), arrived, newest), visits, batch_id)
        judged = read_batches(spark, visits, STATE_SCHEMA).where(F.col("batch_id") == batch_id)
        changes = judged.groupBy("user_id", "product_id").agg(F.sum("delta").alias("delta"))
        write_batch(changes.where(F.col("delta") != 0), table, batch_id)

    log = log_stream(spark, source, files_per_batch)
    run_until_caught_up(lambda: (
        session_visits(log.where(F.col("received_at").isNotNull()), F.unix_micros("received_at").alias("at"))
        .writeStream.option("checkpointLocation", f"{state}/checkpoints/open-cart-changes")
        .foreachBatch(record)))
    last = read_batches(spark, visits, STATE_SCHEMA).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else _held(spark, state, last).select("session_id").distinct().count()


def current_open_carts(spark: SparkSession, state: str) -> DataFrame:
    """Distinct (user, product) with a cart that no purchase cleared."""
    changes = read_batches(spark, f"{state}/open_cart_changes", CHANGE_SCHEMA)
    return summed_deltas(changes, ["user_id", "product_id"]).where("count > 0").select("user_id", "product_id")


def current_expiring_campaign(spark: SparkSession, state: str, profiles: DataFrame) -> DataFrame:
    """The campaign list: current open carts flagged against ``profiles``."""
    return classify_abandoners(current_open_carts(spark, state), profiles)
