"""How visitors move through the shop: cleaned events, sessions by inactivity, funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import EVENT_WEIGHTS, blank_as_null


def cleaned_events(raw: DataFrame) -> DataFrame:
    """The log's distinct events with repaired ids and types, and why a row is unusable.

    Outer spaces go from the four core columns, ids of users and products
    become upper case and event types lower case. Rows that are equal
    afterwards are client retries of one event. ``reason`` names the column that
    makes a row unusable: an ``event_type`` without a weight, or no ``product_id``.

    Few rows repeat, so they are dealt out before equal ones are looked for: grouping
    within the tasks that read the log would hold nearly all rows for nothing. Rows of
    one visit travel together, as they have much in common and so take less space.
    """
    core = {name: blank_as_null(F.trim(name)) for name in
            ("session_id", "user_id", "product_id", "event_type")}
    repaired = raw.withColumns(core | {
        "user_id": F.upper(core["user_id"]), "product_id": F.upper(core["product_id"]),
        "event_type": F.lower(core["event_type"])})
    repaired = repaired.repartition("session_id", "user_id").distinct()
    known = F.coalesce(F.col("event_type").isin(*EVENT_WEIGHTS), F.lit(False))
    return repaired.withColumn("reason", F.when(~known, "event_type").when(
        F.col("product_id").isNull(), "product_id"))


def inactivity_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions that end when a visitor is inactive for more than ``gap_minutes``.

    A visitor is a user, else a session id, else a client's ``user_agent``;
    events without any share one visitor. Events in one slot of
    ``gap_minutes`` always belong together, so they are first aggregated by slot
    and only the slots are put in order: a visitor with a third of all events
    leaves at most one row per slot.
    """
    gap = gap_minutes * 60_000_000
    agent = blank_as_null("user_agent")
    kind = (F.when(F.col("user_id").isNotNull(), "user").when(F.col("session_id").isNotNull(), "session")
            .when(agent.isNotNull(), "agent").otherwise("none"))
    events = log.select(kind.alias("visitor_kind"), F.coalesce("user_id", "session_id", agent).alias("visitor"),
                        F.coalesce("event_time", "received_at").alias("at"),
                        F.when(F.col("event_type") == "purchase", F.col("product_id")).alias("bought"))
    visitor = ["visitor_kind", "visitor"]
    slots = (events.groupBy(*visitor, F.floor(F.unix_micros("at") / gap).alias("slot"))
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("held"),
                  F.collect_set("bought").alias("bought")))
    in_order = Window.partitionBy(*visitor).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (slots.withColumn("begins", F.coalesce((pause > gap).cast("int"), F.lit(0)))
            .withColumn("session", F.sum("begins").over(in_order))
            .groupBy(*visitor, "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("held").alias("events"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("bought")))).alias("products"))
            .drop("session"))


def product_funnel(log: DataFrame) -> DataFrame:
    """Sessions that viewed, carted and bought each product, with the rates between steps.

    Events collapse to one row per product and session before the shuffle, so
    the most popular product is spread by session.
    """
    did = {kind: F.max(F.col("event_type") == kind).alias(kind) for kind in EVENT_WEIGHTS}
    visits = (log.where(F.col("event_type").isin(*EVENT_WEIGHTS) & F.col("session_id").isNotNull()
                        & F.col("product_id").isNotNull())
              .groupBy("product_id", "session_id").agg(*did.values()))
    counts = visits.groupBy("product_id").agg(
        F.count_if("view").alias("viewed_sessions"), F.count_if("cart").alias("carted_sessions"),
        F.count_if("purchase").alias("purchased_sessions"),
        F.count_if(F.col("view") & F.col("cart")).alias("view_cart"),
        F.count_if(F.col("cart") & F.col("purchase")).alias("cart_purchase"))
    rate = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return counts.select(
        "product_id", "viewed_sessions", "carted_sessions", "purchased_sessions",
        rate("view_cart", "viewed_sessions").alias("view_to_cart_rate"),
        rate("cart_purchase", "carted_sessions").alias("cart_to_purchase_rate"))


def last_touches(log: DataFrame) -> DataFrame:
    """Each purchase with the user's last view or cart of the product before it.

    ``user_id, product_id, purchased_at, touch_type, touched_at``, one row for each
    distinct purchase time; the touch may be any time back, and a cart wins over a
    view at the same time. Events without user, product or time are left out.

    Events are put in order within a day only; what was the last touch is then
    carried over from day to day. So a user's many events of one product are
    spread over tasks too.
    """
    at = F.unix_micros("event_time")
    touched = F.when(F.col("event_type").isin("view", "cart"), F.struct(at.alias("at"), F.col("event_type") == "cart"))
    moments = (log.where(F.col("event_type").isin("view", "cart", "purchase"))
               .dropna(subset=["user_id", "product_id", "event_time"])
               .groupBy("user_id", "product_id", at.alias("at"))
               .agg(F.max(touched.cast("struct<at:bigint,cart:boolean>")).alias("touch"),
                    F.bool_or(F.col("event_type") == "purchase").alias("bought"))
               .withColumn("day", F.floor(F.col("at") / (24 * 3600 * 1_000_000))))
    product, before = ["user_id", "product_id"], (Window.unboundedPreceding, -1)
    days = moments.groupBy(*product, "day").agg(F.max("touch").alias("last")).select(
        *product, "day", F.max("last").over(
            Window.partitionBy(*product).orderBy("day").rowsBetween(*before)).alias("carried"))
    same_day = F.max("touch").over(Window.partitionBy(*product, "day").orderBy("at").rowsBetween(*before))
    found = moments.withColumn("same_day", same_day).where("bought").join(days, [*product, "day"]).withColumn(
        "touch", F.coalesce("same_day", "carried"))
    return found.select(*product, F.timestamp_micros("at").alias("purchased_at"),
                        F.when(F.col("touch.cart"), "cart").when(~F.col("touch.cart"), "view").alias("touch_type"),
                        F.timestamp_micros("touch.at").alias("touched_at"))


def weekly_retention(log: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, cohort_users, active_users, retention``.

    A cohort is the users first seen in one week, from Monday 00:00 UTC. There is a row
    for each later week in which some of them have events, and for the first.
    """
    # Weeks since Monday, 5 January 1970.
    week = F.floor((F.unix_seconds("event_time") - 4 * 86400) / (7 * 86400)).cast("int")
    weeks = (log.where((F.col("user_id") != "") & F.col("event_time").isNotNull())
             .groupBy("user_id").agg(F.collect_set(week).alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
              .groupBy("first", "week").agg(F.count(F.lit(1)).alias("active_users")))
    # All users of a cohort are active in its own week.
    cohort = F.max(F.when(F.col("week") == F.col("first"), F.col("active_users"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_users", cohort).select(
        F.date_add(F.lit("1970-01-05").cast("date"), F.col("first") * 7).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"), "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
