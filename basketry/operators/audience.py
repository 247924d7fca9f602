"""Category audiences from daily summaries: who viewed, who bought, who only viewed.

A day's viewers and buyers of a category are stored as Theta sketches: fixed-size
samples of the hashed user ids. Sketches of any days can be united and subtracted,
so a question about a range of days reads a few rows per category and never the log.

Counts are exact up to ``2 ** SKETCH_SIZE_LOG2`` users; above, the standard error is
about 0.6% of all users that the range's sketches hold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE_LOG2 = 15
WINDOW_DAYS = 30


def daily_audiences(log: DataFrame) -> DataFrame:
    """``category, day, viewer_sketch, buyer_sketch`` of each category and UTC day with a view or purchase.

    Rows without a user, category or time count nowhere. Categories are compared in
    lower case with underscores for spaces. A hot category costs no more than others
    after the scan: each task ships one pair of sketches per category and day.
    """
    events = log.where(F.col("event_type").isin("view", "purchase") & F.col("event_time").isNotNull()
                       & (F.col("user_id") != "") & (F.col("category") != ""))
    users = lambda kind: F.theta_sketch_agg(F.when(F.col("event_type") == kind, F.col("user_id")), SKETCH_SIZE_LOG2)
    return (events.groupBy(F.translate(F.lower("category"), " ", "_").alias("category"),
                           F.to_date("event_time").alias("day"))
            .agg(users("view").alias("viewer_sketch"), users("purchase").alias("buyer_sketch")))


def _estimates(viewers: Column, buyers: Column) -> list[Column]:
    return [F.theta_sketch_estimate(viewers).cast("double").alias("viewers"),
            F.theta_sketch_estimate(buyers).cast("double").alias("buyers"),
            F.theta_sketch_estimate(F.theta_difference(viewers, buyers)).cast("double").alias("viewed_only")]


def _united(sketch: str) -> Column:
    return F.theta_union_agg(sketch, SKETCH_SIZE_LOG2)


def rolling_audiences(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """``category, day, viewers, buyers, viewed_only`` over each stored day and the ``days - 1`` before it."""
    window = (Window.partitionBy("category").orderBy(F.unix_date("day"))
              .rangeBetween(1 - days, Window.currentRow))
    return (summaries.select("category", "day", _united("viewer_sketch").over(window).alias("v"),
                             _united("buyer_sketch").over(window).alias("b"))
            .select("category", "day", *_estimates(F.col("v"), F.col("b"))))


def audience_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """``category, viewers, buyers, viewed_only`` from ``first`` to ``last``, both included."""
    return (summaries.where(F.col("day").between(first, last)).groupBy("category")
            .agg(_united("viewer_sketch").alias("v"), _united("buyer_sketch").alias("b"))
            .select("category", *_estimates(F.col("v"), F.col("b"))))
