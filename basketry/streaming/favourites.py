"""Each day's most wanted products, kept current while events arrive.

A product's figure is how many users viewed, carted or bought it that day. An event
counts if it arrives at most ``LATENESS`` after it happened; later ones are set aside.
So a day is final that long after its end: a timer then drops its state.

What is remembered from one batch to the next is who wanted what on the days that are
not final yet. Files must arrive in order of ``received_at``, apart from rows at most
``DISORDER`` behind.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.streaming.common import log_stream, read_batches, run_until_caught_up, write_batch

LATENESS = "72 hours"
DISORDER = "1 hour"
TOP = 10

ARRIVAL_SCHEMA = "day date, user_id string, product_id string, received_at timestamp"
WISH_SCHEMA = "day date, user_id string, product_id string, open boolean"
LIST_SCHEMA = "day date, rank int, product_id string, users bigint"


def _in_time() -> Column:
    return F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS}")


def _wanted(log: DataFrame) -> DataFrame:
    return log.where(F.col("event_type").isin("view", "cart", "purchase") & F.col("event_time").isNotNull()
                     & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def wishes(held: DataFrame, arrived: DataFrame, newest: datetime | None) -> DataFrame:
    """``day, user_id, product_id, open``: who wanted what on the days not final before.

    ``open`` says whether the day can still change after the arrival at ``newest``.
    """
    columns = ["day", "user_id", "product_id"]
    final_at = F.date_add("day", 1).cast("timestamp") + F.expr(f"INTERVAL {LATENESS}")
    is_open = F.coalesce(final_at + F.expr(f"INTERVAL {DISORDER}") >= F.lit(newest), F.lit(True))
    return (held.select(*columns).unionByName(arrived.select(*columns)).distinct()
            .withColumn("open", is_open))


def _top_lists(counts: DataFrame) -> DataFrame:
    best = Window.partitionBy("day").orderBy(F.desc("users"), "product_id")
    return (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
            .select("day", "rank", "product_id", "users"))


def _open_wishes(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    return read_batches(spark, f"{state}/wishes", WISH_SCHEMA).where((F.col("batch_id") == batch_id) & F.col("open"))


def run_favourites_stream(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None) -> int:
    """Process every arrived log file; resumable. Returns the user-days still in state.

    Each batch writes the lists of the days that were not final before it; rows that
    came too late are kept below ``<state>/too_late``.
    """
    arrivals, table = f"{state}/wish_arrivals", f"{state}/wishes"

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(~_in_time()), f"{state}/too_late", batch_id)
        write_batch(batch.where(_in_time()).groupBy(F.to_date("event_time").alias("day"), "user_id", "product_id")
                    .agg(F.max("received_at").alias("received_at")), arrivals, batch_id)
        arrived = read_batches(spark, arrivals, ARRIVAL_SCHEMA).where(F.col("batch_id") == batch_id)
        newest = arrived.agg(F.max("received_at")).first()[0]
        write_batch(wishes(_open_wishes(spark, state, batch_id - 1), arrived, newest), table, batch_id)
        counts = (read_batches(spark, table, WISH_SCHEMA).where(F.col("batch_id") == batch_id)
                  .groupBy("day", "product_id").agg(F.count("*").alias("users")))
        write_batch(_top_lists(counts), f"{state}/favourites", batch_id)

    run_until_caught_up(lambda: (
        _wanted(log_stream(spark, source, files_per_batch)).writeStream
        .option("checkpointLocation", f"{state}/checkpoints/wishes").foreachBatch(record)))
    last = read_batches(spark, table, WISH_SCHEMA).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else _open_wishes(spark, state, last).select("day", "user_id").distinct().count()


def current_favourites(spark: SparkSession, state: str) -> DataFrame:
    """``day, rank, product_id, users``: each day's list as last written."""
    written = read_batches(spark, f"{state}/favourites", LIST_SCHEMA)
    newest = written.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, ["day", "batch_id"]).select("day", "rank", "product_id", "users")
