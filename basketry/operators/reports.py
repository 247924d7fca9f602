"""Helpers for one-row run reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into one row.

    Each input is a global aggregate (always exactly one row). They are
    stacked and folded with ``first(ignorenulls)`` per column, which keeps
    the plan free of joins.
    """
    columns = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def percent(part: Column, total: Column) -> Column:
    """``100 * part / total`` as a double, NULL when ``total`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double"))
