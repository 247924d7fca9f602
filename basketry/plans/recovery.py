"""Cart-recovery queries over a table folder, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import recommend as R
from basketry.operators import recovery as V
from basketry.plans.baskets import _PURCHASES
from basketry.plans.common import (
    CARTS_AND_PURCHASES,
    LATEST_PROFILE_SQL,
    LOG_SQL,
    shop_log,
    stored_profiles,
)

_ABANDONED_PARTS = """
carts AS (
  SELECT session_id, user_id, product_id FROM log
  WHERE event_type = 'cart' AND session_id IS NOT NULL AND user_id IS NOT NULL
    AND product_id IS NOT NULL),
purchase_sessions AS (
  SELECT DISTINCT session_id FROM log WHERE event_type = 'purchase' AND session_id IS NOT NULL),
abandoned AS (
  SELECT * FROM carts c WHERE NOT EXISTS (
    SELECT 1 FROM purchase_sessions p WHERE p.session_id = c.session_id)),
unique_ab AS (SELECT DISTINCT user_id, product_id FROM abandoned),
""" + LATEST_PROFILE_SQL + """,
held AS (
  SELECT DISTINCT user_id, e.product_id AS product_id
  FROM (SELECT user_id, unnest(top_products) AS e FROM latest) WHERE e.product_id IS NOT NULL),
campaign AS (
  SELECT u.user_id, u.product_id,
         CASE WHEN h.user_id IS NOT NULL THEN 'High_Discount' ELSE 'Standard_Reminder' END
           AS campaign_flag
  FROM unique_ab u LEFT JOIN held h ON u.user_id = h.user_id AND u.product_id = h.product_id)
"""
_ABANDONED = LOG_SQL + "," + _ABANDONED_PARTS

CART_EVENTS_SQL = _ABANDONED + "SELECT * FROM carts"
PURCHASE_SESSIONS_SQL = _ABANDONED + "SELECT * FROM purchase_sessions"
ABANDONED_CARTS_SQL = _ABANDONED + "SELECT * FROM abandoned"
UNIQUE_ABANDONMENTS_SQL = _ABANDONED + "SELECT * FROM unique_ab"
ABANDONMENT_STATS_SQL = _ABANDONED + """
SELECT (SELECT count(*) FROM shop_log)::BIGINT AS total_rows,
       (SELECT count(*) FROM carts)::BIGINT AS cart_events,
       (SELECT count(*) FROM purchase_sessions)::BIGINT AS purchase_sessions,
       (SELECT count(*) FROM abandoned)::BIGINT AS abandoned_events,
       (SELECT count(*) FROM unique_ab)::BIGINT AS unique_abandonments
"""
CART_RECOVERY_JOB_SQL = _ABANDONED + "SELECT * FROM campaign"
HIGH_DISCOUNT_SEGMENT_SQL = _ABANDONED + (
    "SELECT * FROM campaign WHERE campaign_flag = 'High_Discount'")
STANDARD_REMINDER_SEGMENT_SQL = _ABANDONED + (
    "SELECT * FROM campaign WHERE campaign_flag = 'Standard_Reminder'")
CAMPAIGN_SUMMARY_SQL = _ABANDONED + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE campaign_flag = 'High_Discount')::BIGINT AS high_discount,
       100.0 * count(*) FILTER (WHERE campaign_flag = 'High_Discount') / nullif(count(*), 0)
         AS high_discount_pct,
       count(*) FILTER (WHERE campaign_flag = 'Standard_Reminder')::BIGINT AS standard_reminder,
       100.0 * count(*) FILTER (WHERE campaign_flag = 'Standard_Reminder') / nullif(count(*), 0)
         AS standard_reminder_pct
FROM campaign
"""
TOP_ABANDONED_PRODUCTS_SQL = _ABANDONED + """
SELECT product_id, count(DISTINCT user_id)::BIGINT AS users FROM unique_ab
GROUP BY product_id ORDER BY users DESC, product_id LIMIT 20
"""
APPROX_UNIQUE_ABANDONMENTS_SQL = _ABANDONED + (
    "SELECT count(*)::DOUBLE AS abandonments FROM unique_ab")
CAMPAIGN_RECOMMENDATIONS_SQL = _ABANDONED + """,
kept AS (
  SELECT user_id, list_filter(top_products, lambda e: e.product_id IS NOT NULL) AS entries FROM latest)
SELECT c.user_id, c.product_id, c.campaign_flag, u.pos::INTEGER AS rank,
       u.e.product_id AS recommended, u.e.score AS score
FROM campaign c JOIN (
  SELECT user_id, unnest(entries) AS e, unnest(range(1, len(entries) + 1)) AS pos FROM kept) u
  ON c.user_id = u.user_id
"""

# Top partners per product from the log's own pair counts.
PARTNERS_FROM_LOG_SQL = """,
pair_counts AS (SELECT product_1, product_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL),
directed AS (
  SELECT product_1 AS product_id, product_2 AS other_product, count FROM pair_counts
  UNION ALL SELECT product_2, product_1, count FROM pair_counts),
partners AS (
  SELECT * FROM (
    SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY count DESC, other_product))::INTEGER AS rank
    FROM directed) WHERE rank <= 5)
"""
ABANDONED_CART_CROSS_SELL_SQL = _PURCHASES + "," + _ABANDONED_PARTS + PARTNERS_FROM_LOG_SQL + """
SELECT u.user_id, u.product_id, p.rank, p.other_product, p.count
FROM unique_ab u JOIN partners p ON u.product_id = p.product_id
"""


def campaign_rows(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct abandoned (user, product) flagged against current profiles."""
    return V.classify_abandoners(V.unique_abandonments(V.abandoned_carts(log)), profiles)


def campaign_of(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_rows(shop_log(spark, folder, *CARTS_AND_PURCHASES), stored_profiles(spark, folder))


def cart_events(spark: SparkSession, folder: str) -> DataFrame:
    """Add-to-cart events with session, user and product known."""
    return V.cart_events(shop_log(spark, folder, ("cart",), ("session_id", "user_id", "product_id")))


def purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with any purchase."""
    return V.purchase_sessions(shop_log(spark, folder, ("purchase",), ("session_id",)))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Cart events of sessions without any purchase."""
    return V.abandoned_carts(shop_log(spark, folder, *CARTS_AND_PURCHASES))


def unique_abandonments(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned carts collapsed to one row per user and product."""
    return V.unique_abandonments(V.abandoned_carts(shop_log(spark, folder, *CARTS_AND_PURCHASES)))


def abandonment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The recovery job's row counts in one row."""
    return V.abandonment_stats(shop_log(spark, folder))


def campaign_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows against the stored profiles, without writing anything."""
    return campaign_of(spark, folder)


def high_discount_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows flagged for a high discount."""
    return V.high_discount_segment(campaign_of(spark, folder))


def standard_reminder_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows flagged for a standard reminder."""
    return V.standard_reminder_segment(campaign_of(spark, folder))


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size and share of each campaign segment."""
    return V.campaign_summary(campaign_of(spark, folder))


def top_abandoned_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products abandoned by the most distinct users."""
    return V.top_abandoned_products(
        V.unique_abandonments(V.abandoned_carts(shop_log(spark, folder, *CARTS_AND_PURCHASES))), 20)


def abandoned_cart_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Each abandoned (user, product) with the five products most bought with it."""
    log = shop_log(spark, folder, *CARTS_AND_PURCHASES)
    partners = B.top_partners(B.pair_counts(B.session_baskets(B.purchase_events(log))), 5)
    return V.abandoned_cart_cross_sell(V.unique_abandonments(V.abandoned_carts(log)), partners)


def approx_unique_abandonments(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct abandoned (user, product) pairs (HyperLogLog++).

    Counts straight from the abandoned events: no shuffle for a distinct.
    """
    abandoned = V.abandoned_carts(shop_log(spark, folder, *CARTS_AND_PURCHASES))
    return abandoned.agg(F.approx_count_distinct(F.struct("user_id", "product_id"), 0.005)
                         .cast("double").alias("abandonments"))


def campaign_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign rows with the user's stored products attached as recommendations."""
    return R.campaign_recommendations(campaign_of(spark, folder), stored_profiles(spark, folder))
