"""Orders in which many users buy products over time.

Sequences grow by one product a round. For each user and sequence, only the earliest
time at which it can be complete is kept: whatever can follow a later one can follow
this one. A longer sequence is looked for only if it is frequent without its first and
without its last product, so rounds shrink quickly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import written_once


def dated_purchases(log: DataFrame) -> DataFrame:
    """Distinct ``user_id, product_id, event_time`` of purchases that have all three."""
    return log.where((F.col("event_type") == "purchase") & (F.col("user_id") != "") & (F.col("product_id") != "")
                     & F.col("event_time").isNotNull()).select("user_id", "product_id", "event_time").distinct()


def frequent_sequences(purchases: DataFrame, least: int) -> DataFrame:
    """``products, users`` of all sequences of two or more products that ``least`` users follow.

    ``purchases`` has distinct ``user_id, product_id, event_time``. A user follows a
    sequence by buying its products in this order, each later than the one before;
    other purchases may lie between. A product may occur again.
    """
    popular = (purchases.groupBy("product_id").agg(F.count_distinct("user_id").alias("users"))
               .where(F.col("users") >= least).select("product_id"))
    bought = written_once(purchases.join(popular, "product_id").select(
        "user_id", F.col("product_id").alias("next"), "event_time"), "popular-purchases")
    followed = bought.groupBy("user_id", F.array("next").alias("products")).agg(F.min("event_time").alias("at"))
    found = None
    while True:
        later = F.col("event_time") > F.col("at")
        if found is None:
            grown = followed.join(bought, "user_id").where(later)
        else:
            # Each sequence with the products that end another one which overlaps it.
            tails = level.select(F.expr("slice(products, 1, size(products) - 1)").alias("shared"),
                                 F.element_at("products", -1).alias("next"))
            longer = level.withColumn("shared", F.expr("slice(products, 2, size(products) - 1)")).join(
                tails, "shared").select("products", "next")
            grown = followed.join(longer, "products").join(bought, ["user_id", "next"]).where(later)
        reached = written_once(
            grown.groupBy("user_id", F.concat("products", F.array("next")).alias("products"))
            .agg(F.min("event_time").alias("at")), "followed-sequences")
        level = written_once(reached.groupBy("products").agg(F.count(F.lit(1)).alias("users"))
                             .where(F.col("users") >= least), "frequent-sequences")
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            return found
        followed = reached.join(level.select("products"), "products", "left_semi")
