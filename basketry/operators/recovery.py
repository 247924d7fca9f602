"""Cart recovery: abandoned carts and the campaign each abandonment gets.

A cart is abandoned when its session shows no purchase at all, of any
product, by anyone, at any time. Each distinct abandoned (user, product)
gets a high discount when the product is among the user's top products,
otherwise a standard reminder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import (
    HIGH_DISCOUNT,
    STANDARD_REMINDER,
    campaign_flag,
    known_products,
)
from basketry.operators.reports import one_row, percent


def cart_events(log: DataFrame) -> DataFrame:
    """Cart rows with session, user and product all known; repeats kept."""
    return (log.where((F.col("event_type") == "cart")
                      & F.col("session_id").isNotNull()
                      & F.col("user_id").isNotNull()
                      & F.col("product_id").isNotNull())
            .select("session_id", "user_id", "product_id"))


def purchase_sessions(log: DataFrame) -> DataFrame:
    """Distinct known sessions with any purchase, even of an unnamed product."""
    return (log.where((F.col("event_type") == "purchase") & F.col("session_id").isNotNull())
            .select("session_id").distinct())


def abandoned_carts(log: DataFrame) -> DataFrame:
    """Cart events whose session has no purchase; repeated events all kept.

    An anti join on the session: the purchase side is distinct sessions, and
    adaptive execution splits a hot session's partition if one appears.
    """
    return cart_events(log).join(purchase_sessions(log), "session_id", "left_anti")


def unique_abandonments(abandoned: DataFrame) -> DataFrame:
    """One row per abandoned (user, product) across all sessions."""
    return abandoned.select("user_id", "product_id").distinct()


def profile_entries(profiles: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` held in profiles, NULL ids dropped."""
    return (profiles.select("user_id", F.explode(known_products("top_products")).alias("e"))
            .select("user_id", F.col("e.product_id").alias("product_id"))
            .distinct())


def classify_abandoners(abandonments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Flag each abandoned (user, product) against the users' profiles.

    ``profiles`` holds one current ``user_id, top_products`` row per user.
    Users without a profile get the standard reminder; further columns are kept. The match is an equi
    join on both user and product, which spreads a very active user's rows
    over many tasks.
    """
    held = profile_entries(profiles).withColumn("_held", F.lit(True))
    return (abandonments.join(held, ["user_id", "product_id"], "left")
            .select("user_id", "product_id",
                    campaign_flag(F.col("_held").isNotNull()).alias("campaign_flag"),
                    *[c for c in abandonments.columns if c not in ("user_id", "product_id")]))


def campaign_segment(campaign: DataFrame, flag: str) -> DataFrame:
    """The campaign rows of one flag."""
    return campaign.where(F.col("campaign_flag") == flag)


def high_discount_segment(campaign: DataFrame) -> DataFrame:
    return campaign_segment(campaign, HIGH_DISCOUNT)


def standard_reminder_segment(campaign: DataFrame) -> DataFrame:
    return campaign_segment(campaign, STANDARD_REMINDER)


def abandonment_stats(log: DataFrame) -> DataFrame:
    """One row of the recovery job's counts; zeros on an empty log.

    One join of the carts with the purchase sessions gives all cart figures.
    """
    bought = purchase_sessions(log)
    pairs = (cart_events(log).join(bought.withColumn("bought", F.lit(True)), "session_id", "left")
             .groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("carts"), F.count_if(F.col("bought").isNull()).alias("open")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    return one_row(
        log.agg(F.count(F.lit(1)).alias("total_rows")),
        bought.agg(F.count(F.lit(1)).alias("purchase_sessions")),
        pairs.agg(total("carts").alias("cart_events"), total("open").alias("abandoned_events"),
                  F.count_if(F.col("open") > 0).alias("unique_abandonments")),
    ).select("total_rows", "cart_events", "purchase_sessions", "abandoned_events", "unique_abandonments")


def recovery_outcomes(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Campaign rows with when the cart was last abandoned and bought after that.

    ``recovered_at`` is the user's first purchase of the product later than
    ``abandoned_at``, in any session; NULL while there is none. Rows without an
    ``event_time`` date nothing.
    """
    keys = ["user_id", "product_id"]
    carts = log.where((F.col("event_type") == "cart") & F.col("session_id").isNotNull()
                      & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    left = (carts.join(purchase_sessions(log), "session_id", "left_anti")
            .groupBy(*keys).agg(F.max("event_time").alias("abandoned_at")))
    bought = log.where(F.col("event_type") == "purchase").select(*keys, "event_time").distinct()
    recovered = (bought.join(left, keys).where("event_time > abandoned_at")
                 .groupBy(*keys).agg(F.min("event_time").alias("recovered_at")))
    return classify_abandoners(left, profiles).join(recovered, keys, "left")


def recovery_report(outcomes: DataFrame) -> DataFrame:
    """Rows, recovered rows and recovered share of each campaign flag."""
    return (outcomes.groupBy("campaign_flag")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("recovered_at").alias("recovered"))
            .withColumn("recovered_share", F.col("recovered") / F.col("rows")))


def campaign_summary(campaign: DataFrame) -> DataFrame:
    """Size and percentage of each segment; percentages NULL with no rows."""
    counts = campaign.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("campaign_flag") == HIGH_DISCOUNT).alias("high_discount"),
        F.count_if(F.col("campaign_flag") == STANDARD_REMINDER).alias("standard_reminder"))
    return counts.select(
        "total", "high_discount",
        percent(F.col("high_discount"), F.col("total")).alias("high_discount_pct"),
        "standard_reminder",
        percent(F.col("standard_reminder"), F.col("total")).alias("standard_reminder_pct"))


def top_abandoned_products(abandonments: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products of the most rows of :func:`unique_abandonments`, ties by id."""
    return (abandonments.groupBy("product_id").agg(F.count("user_id").alias("users"))
            .orderBy(F.desc("users"), F.asc("product_id")).limit(n))


def abandoned_cart_cross_sell(abandonments: DataFrame, partners: DataFrame) -> DataFrame:
    """Each abandoned (user, product) with the product's top partners.

    ``partners`` is :func:`basketry.operators.baskets.top_partners` output.
    """
    return (abandonments.join(partners, "product_id")
            .select("user_id", "product_id", "rank", "other_product", "count"))
