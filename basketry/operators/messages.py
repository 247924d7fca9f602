"""Campaign messages: what to write to each user about the carts they left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import HIGH_DISCOUNT, STANDARD_REMINDER


def campaign_messages(outcomes: DataFrame, profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, campaign_flag, carts, suggestions``: one row per user with something to recover.

    ``outcomes`` is :func:`basketry.operators.recovery.recovery_outcomes` output. Carts
    bought since and products no longer active in ``catalog`` are left out. A user gets
    the high discount if any of their carts does. ``suggestions`` are the other active
    products of the user's profile, in its order.

    All matching is done on rows of one user and product, which spreads a very active
    user; only the finished lists are gathered by user.
    """
    sold = catalog.where("is_active").select("product_id", "title", "price")
    left = outcomes.where(F.col("recovered_at").isNull()).select("user_id", "product_id", "campaign_flag")
    kept = left.join(sold, "product_id")
    carts = kept.groupBy("user_id").agg(
        F.when(F.bool_or(F.col("campaign_flag") == HIGH_DISCOUNT), HIGH_DISCOUNT)
        .otherwise(STANDARD_REMINDER).alias("campaign_flag"),
        F.array_sort(F.collect_list(F.struct("product_id", "title", "price", "campaign_flag"))).alias("carts"))
    liked = (profiles.select("user_id", F.posexplode("top_products").alias("place", "entry"))
             .groupBy("user_id", F.col("entry.product_id").alias("product_id")).agg(F.min("place").alias("place")))
    # Without those in the message: a cart left out of it holds nothing that is sold.
    offered = liked.join(left, ["user_id", "product_id"], "left_anti").join(sold, "product_id")
    suggestions = offered.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "product_id", "title", "price"))).alias("offers"))
    nothing = F.array().cast("array<struct<product_id:string,title:string,price:double>>")
    offers = F.transform("offers", lambda o: F.struct(*[o[c].alias(c) for c in ("product_id", "title", "price")]))
    return (carts.join(suggestions, "user_id", "left")
            .select("user_id", "campaign_flag", "carts", F.coalesce(offers, nothing).alias("suggestions")))
