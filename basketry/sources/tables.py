"""Locating the shop's tables inside a folder of Parquet files.

A table folder holds one ``<name>.parquet`` per table: the event log
``shop_log``, ``product_catalog``, the stored ``profile_docs``, the export
lines ``profile_lines`` and ``pair_rows``, and ``lookup_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(folder, name))
