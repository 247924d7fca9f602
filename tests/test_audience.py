"""Category audiences from daily sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from basketry.operators.audience import audience_between, daily_audiences, rolling_audiences


def test_estimates_stay_near_exact_counts(spark):
    # Made-up log: 90,000 users view over three days, every third of them also buys,
    # each on another day than they view, and everything is sent twice.
    users = spark.range(90_000).withColumn("user_id", F.concat(F.lit("U"), "id"))
    day = lambda n: F.timestamp_add("DAY", n, F.lit("2026-10-01 12:00:00").cast("timestamp"))
    views = users.select("user_id", F.lit("view").alias("event_type"), day(F.col("id") % 3).alias("event_time"))
    bought = users.where("id % 3 = 0").select("user_id", F.lit("purchase"), day(F.lit(2)))
    log = views.union(bought).withColumn("category", F.when(F.rand(1) < 0.5, "Pet Supplies").otherwise("pet_supplies"))
    stored = daily_audiences(log.union(log))
    last = rolling_audiences(stored).orderBy(F.desc("day")).first()
    assert (last.category, last.day) == ("pet_supplies", date(2026, 10, 3))
    for got, want in ((last.viewers, 90_000), (last.buyers, 30_000), (last.viewed_only, 60_000)):
        assert abs(got - want) <= 0.03 * 90_000
    # One day alone is small enough to be exact.
    assert audience_between(stored, date(2026, 10, 1), date(2026, 10, 1)).first()[1:] == (30_000, 0, 30_000)
    assert audience_between(stored, date(2026, 10, 4), date(2026, 10, 9)).isEmpty()
    assert rolling_audiences(daily_audiences(log.limit(0))).isEmpty()


def test_window_forgets_old_days(spark):
    rows = [("U1", "view", "2026-10-01", "toys"), ("U2", "view", "2026-10-30", "toys"),
            ("U1", "purchase", "2026-10-31", "toys"), (None, "view", "2026-10-31", "toys"), ("U3", "view", None, "toys")]
    log = spark.createDataFrame(rows, "user_id string, event_type string, event_time string, category string") \
        .withColumn("event_time", F.to_timestamp("event_time"))
    got = {r.day.isoformat(): tuple(r)[2:] for r in rolling_audiences(daily_audiences(log)).collect()}
    assert got == {"2026-10-01": (1, 0, 1), "2026-10-30": (2, 0, 2), "2026-10-31": (1, 1, 1)}
