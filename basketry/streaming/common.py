"""Building blocks for the incremental jobs.

Every incremental job reads a folder of log files as a stream (Spark's file
source, all files that have arrived or a given number per micro-batch) and writes
what each micro-batch brings and changes to ``<table>/batch_id=<n>``. What a job has
to remember of earlier batches it reads from those folders, so its state is
joined and grouped like any table and needs no memory of its own. Writing a batch
replaces exactly that folder and reads only earlier ones, so a batch replayed after
a failure rewrites its own output and nothing else; together with the checkpointed
source offsets this makes every event count exactly once. The current table is
read from the batch folders: summed deltas, or the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from basketry.sources.event_log import event_log_from

LOG_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_agent", T.StringType()),
])


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
               schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """The arriving log files of ``source`` as a stream, bound like the batch log."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return event_log_from(reader.parquet(source))


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the output of one micro-batch; idempotent on replay."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str,
                 before: int | None = None) -> DataFrame:
    """All written batches of ``table`` (optionally only those before a batch id)."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no batch was written yet
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("batch_id") < before)


def rows_so_far(spark: SparkSession, table: str, schema: T.StructType | str, batch_id: int, key: str) -> DataFrame:
    """The rows of a batch, and those of earlier ones whose ``key`` occurs in it too."""
    rows = read_batches(spark, table, schema, before=batch_id + 1)
    present = rows.where(F.col("batch_id") == batch_id).select(key).distinct()
    return rows.join(present, key, "left_semi")


def latest_by_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest batch id per key (a per-key limit of one)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (batches.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .drop("_n", "batch_id"))


def summed_deltas(batches: DataFrame, keys: Sequence[str], delta: str = "delta",
                  name: str = "count") -> DataFrame:
    """Per-key sum of the delta column over every batch."""
    return batches.groupBy(*keys).agg(F.sum(delta).cast("bigint").alias(name))


def run_until_caught_up(writer_factory: Callable[[], object]) -> StreamingQuery:
    """Run a query that processes everything available now, and return it stopped."""
    query = writer_factory().trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
