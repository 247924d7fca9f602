"""Jobs for the people who run campaigns: category audiences and messages to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import HIGH_DISCOUNT, STANDARD_REMINDER
from basketry.operators.audience import daily_audiences, rolling_audiences
from basketry.operators.messages import campaign_messages
from basketry.operators.recovery import recovery_outcomes
from basketry.plans.common import LATEST_PROFILE_SQL, product_catalog, shop_log, stored_profiles
from basketry.plans.jobs import CART_RECOVERY_OUTCOME_JOB_SQL
from basketry.session import work_folder, written_once

# Exact counts; the sketches give the same up to 32,768 users.
CATEGORY_AUDIENCE_JOB_SQL = """
WITH events AS (
  SELECT DISTINCT replace(lower(category), ' ', '_') AS category, event_time::DATE AS day, user_id, event_type
  FROM shop_log
  WHERE event_type IN ('view', 'purchase') AND event_time IS NOT NULL AND user_id <> '' AND category <> ''),
users AS (
  SELECT d.category, d.day, e.user_id, bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'purchase') AS bought
  FROM (SELECT DISTINCT category, day FROM events) d
  JOIN events e ON e.category = d.category AND e.day BETWEEN d.day - 29 AND d.day
  GROUP BY ALL)
SELECT category, day, count_if(viewed)::DOUBLE, count_if(bought)::DOUBLE, count_if(viewed AND NOT bought)::DOUBLE
FROM users GROUP BY category, day
"""
CAMPAIGN_MESSAGE_JOB_SQL = f"""
WITH outcomes AS ({CART_RECOVERY_OUTCOME_JOB_SQL}),
{LATEST_PROFILE_SQL},
kept AS (
  SELECT o.user_id, o.campaign_flag, c.product_id, c.title, c.price
  FROM outcomes o JOIN product_catalog c ON c.product_id = o.product_id AND c.is_active
  WHERE o.recovered_at IS NULL),
liked AS (
  SELECT user_id, e.product_id AS product_id, min(place) AS place
  FROM (SELECT user_id, unnest(top_products) AS e, generate_subscripts(top_products, 1) AS place FROM latest)
  GROUP BY ALL),
offers AS (
  SELECT l.user_id, list({{'product_id': c.product_id, 'title': c.title, 'price': c.price}} ORDER BY l.place) AS offers
  FROM liked l JOIN product_catalog c ON c.product_id = l.product_id AND c.is_active
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = l.user_id AND k.product_id = l.product_id)
  GROUP BY l.user_id)
SELECT k.user_id, min(k.campaign_flag) AS campaign_flag,
       list({{'product_id': k.product_id, 'title': k.title, 'price': k.price, 'campaign_flag': k.campaign_flag}}
            ORDER BY k.product_id) AS carts,
       coalesce(any_value(o.offers), []) AS suggestions
FROM kept k LEFT JOIN offers o ON o.user_id = k.user_id GROUP BY k.user_id
"""


def category_audience_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per category and day; returns each day's audience of the last 30 days.

    The answer is made from the stored summaries alone.
    """
    log = shop_log(spark, folder, ("view", "purchase"), ("user_id", "category"))
    return rolling_audiences(written_once(daily_audiences(log), "category-days"))


def run_campaign_messages(log: DataFrame, profiles: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write one JSON Lines list of messages per campaign flag below ``out``; returns all messages."""
    outcomes = written_once(recovery_outcomes(log, profiles), "recovery-outcomes")
    messages = written_once(campaign_messages(outcomes, profiles, catalog), "campaign-messages")
    for flag in (HIGH_DISCOUNT, STANDARD_REMINDER):
        (messages.where(F.col("campaign_flag") == flag)
         .write.option("ignoreNullFields", False).json(f"{out}/{flag}"))
    return messages


def campaign_message_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hand the recovery campaign over as messages; returns one row per user."""
    profiles = stored_profiles(spark, folder).select("user_id", "top_products")
    return run_campaign_messages(shop_log(spark, folder, ("cart", "purchase")), profiles,
                                 product_catalog(spark, folder), work_folder(spark, "messages"))
