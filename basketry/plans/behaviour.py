"""Event cleaning, sessions by inactivity and product funnels over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import behaviour
from basketry.operators.reports import one_row
from basketry.plans.common import LOG_SQL, shop_log
from basketry.session import work_folder
from basketry.sources import sinks
from basketry.sources.event_log import with_product_id
from basketry.sources.tables import load

LOG_CLEANING_JOB_SQL = """
SELECT * FROM (
  SELECT DISTINCT nullif(trim(session_id), '') AS session_id, upper(nullif(trim(user_id), '')) AS user_id,
         upper(nullif(trim(product_id), '')) AS product_id, lower(nullif(trim(event_type), '')) AS event_type,
         category, event_time, received_at, user_agent
  FROM shop_log)
WHERE event_type IN ('view', 'cart', 'purchase') AND product_id IS NOT NULL
"""
SESSION_GAPS_SQL = """
WITH events AS (
  SELECT CASE WHEN user_id <> '' THEN 'user' WHEN session_id <> '' THEN 'session'
              WHEN user_agent <> '' THEN 'agent' ELSE 'none' END AS visitor_kind,
         coalesce(nullif(user_id, ''), nullif(session_id, ''), nullif(user_agent, '')) AS visitor,
         coalesce(event_time, received_at) AS moment,
         CASE WHEN event_type = 'purchase' THEN nullif(product_id, '') END AS bought
  FROM shop_log),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY visitor_kind, visitor ORDER BY moment)
                     > INTERVAL 30 MINUTE, false)::INT AS begins FROM events),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY visitor_kind, visitor ORDER BY moment) AS n FROM marked)
SELECT visitor_kind, visitor, min(moment) AS session_start, max(moment) AS session_end, count(*)::BIGINT AS events,
       coalesce(list_sort(list(DISTINCT bought) FILTER (bought IS NOT NULL)), []) AS products
FROM numbered GROUP BY visitor_kind, visitor, n
"""
PRODUCT_FUNNEL_SQL = LOG_SQL + """,
visits AS (
  SELECT product_id, session_id, bool_or(event_type = 'view') AS viewed,
         bool_or(event_type = 'cart') AS carted, bool_or(event_type = 'purchase') AS bought
  FROM log WHERE product_id IS NOT NULL AND session_id IS NOT NULL
    AND event_type IN ('view', 'cart', 'purchase') GROUP BY ALL)
SELECT product_id, count_if(viewed)::BIGINT, count_if(carted)::BIGINT, count_if(bought)::BIGINT,
       count_if(viewed AND carted)::DOUBLE / nullif(count_if(viewed), 0),
       count_if(carted AND bought)::DOUBLE / nullif(count_if(carted), 0)
FROM visits GROUP BY product_id
"""

LAST_TOUCH_BEFORE_PURCHASE_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, product_id, event_type, event_time FROM shop_log
  WHERE user_id <> '' AND product_id <> '' AND event_time IS NOT NULL),
found AS (
  SELECT p.user_id, p.product_id, p.event_time AS purchased_at,
         max({'at': t.event_time, 'is_cart': t.event_type = 'cart'}) FILTER (t.event_time IS NOT NULL) AS touch
  FROM events p LEFT JOIN events t ON t.user_id = p.user_id AND t.product_id = p.product_id
    AND t.event_type IN ('view', 'cart') AND t.event_time < p.event_time
  WHERE p.event_type = 'purchase' GROUP BY ALL)
SELECT user_id, product_id, purchased_at,
       CASE WHEN touch.is_cart THEN 'cart' WHEN NOT touch.is_cart THEN 'view' END AS touch_type, touch.at AS touched_at
FROM found
"""

WEEKLY_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week FROM shop_log
  WHERE user_id <> '' AND event_time IS NOT NULL),
users AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM users GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN users USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""


def run_log_cleaning(raw: DataFrame, out: str) -> DataFrame:
    """Write the clean log, the rows set aside with their reasons, and the counts.

    ``out/events`` has the folders ``state=clean`` and ``state=set_aside``,
    ``out/report`` one JSON object. Returns the clean log read back.
    """
    events = behaviour.cleaned_events(raw)
    # Each folder reads the log on its own and keeps its rows only; one write of both would sort all rows by state.
    events.where(F.col("reason").isNull()).write.parquet(f"{out}/events/state=clean")
    events.where(F.col("reason").isNotNull()).write.parquet(f"{out}/events/state=set_aside")
    written = raw.sparkSession.read.schema(events.withColumn("state", F.lit("")).schema).parquet(f"{out}/events")
    counts = one_row(raw.agg(F.count(F.lit(1)).alias("rows_read")), written.agg(
        F.count_if(F.col("state") == "set_aside").alias("set_aside"),
        F.count_if(F.col("state") == "clean").alias("kept")))
    sinks.write_summary(counts.withColumn(
        "repeated", F.col("rows_read") - F.col("set_aside") - F.col("kept")), f"{out}/report")
    return written.where(F.col("state") == "clean").select(*raw.columns)


def log_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's log and set unusable events aside; returns the clean log."""
    return run_log_cleaning(with_product_id(load(spark, folder, "shop_log")),
                            work_folder(spark, "log-cleaning"))


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by 30 minutes of inactivity, for all traffic, with the products bought."""
    return behaviour.inactivity_sessions(shop_log(spark, folder))


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the sessions that viewed, carted and bought it."""
    log = shop_log(spark, folder, ("view", "cart", "purchase"), ("session_id", "product_id"))
    return behaviour.product_funnel(log)


def last_touch_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """What each purchase's user last did with the product before buying it, and when."""
    return behaviour.last_touches(shop_log(spark, folder, ("view", "cart", "purchase"), ("user_id", "product_id")))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the users first seen in each week, how many return in every later one."""
    return behaviour.weekly_retention(shop_log(spark, folder))
