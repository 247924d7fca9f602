"""Recommendation lookups answered for whole tables of requests at once.

Every lookup is a join of a request table against a precomputed answer
table (profiles, top partners, top interested users), so one key and a whole
customer base run the same plan. Per-key top-k tables are built with window
limits that Spark also applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import campaign_flag, known_products, normalized_kind

TOP_K = 5


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests whose kind, trimmed and lower-cased, equals ``kind``."""
    return requests.where(normalized_kind("kind") == F.lit(kind))


def user_recommendations(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's user profile, one row per stored entry, numbered from 1.

    ``profiles`` has one current ``user_id, top_products`` per user.
    Unknown users give no rows.
    """
    return (requests.select("request_id", "user_id")
            .join(profiles.select("user_id", "top_products"), "user_id")
            .select("request_id", "user_id",
                    F.posexplode("top_products").alias("pos", "e"))
            .select("request_id", "user_id",
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.product_id").alias("product_id"),
                    F.col("e.score").alias("score")))


def discount_eligibility(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """A campaign verdict per request: high discount, standard reminder or NULL.

    NULL when the user has no profile or the request names no product.
    """
    held = profiles.select("user_id",
                           F.transform(known_products("top_products"),
                                       lambda e: e["product_id"]).alias("_ids"),
                           F.lit(True).alias("_known"))
    joined = requests.select("request_id", "user_id", "product_id").join(held, "user_id", "left")
    verdict = F.when(F.col("_known").isNull() | F.col("product_id").isNull(), F.lit(None)) \
        .otherwise(campaign_flag(F.array_contains("_ids", F.col("product_id"))))
    return joined.select("request_id", "user_id", "product_id",
                         verdict.cast("string").alias("campaign_flag"))


def bought_together(partners: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's top partners: ``request_id, product_id, rank, other_product, count``.

    ``partners`` is a per-product top-k table
    (:func:`basketry.operators.baskets.top_partners`).
    """
    return (requests.select("request_id", "product_id").join(partners, "product_id")
            .select("request_id", "product_id", "rank", "other_product", "count"))


def product_holders(profiles: DataFrame) -> DataFrame:
    """``product_id, user_id, score``: who holds each product, with their best score."""
    return (profiles.select("user_id", F.explode("top_products").alias("e"))
            .where(F.col("e.product_id").isNotNull())
            .groupBy(F.col("e.product_id").alias("product_id"), "user_id")
            .agg(F.max("e.score").alias("score")))


def top_holders(holders: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each product's ``k`` holders by score (NULL last), ties by user id."""
    w = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("score"), F.asc("user_id"))
    return (holders.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("product_id", "rank", "user_id", "score"))


def interested_users(profiles: DataFrame, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each request's top ``k`` interested users: ``request_id, product_id, rank, user_id, score``.

    Only holders of requested products are ranked.
    """
    held = product_holders(profiles).join(requests.select("product_id").distinct(), "product_id", "left_semi")
    return fans_of_requested(top_holders(held, k), requests)


def fans_of_requested(fans: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of a :func:`top_holders` table for each request's product."""
    return (requests.select("request_id", "product_id").join(fans, "product_id")
            .select("request_id", "product_id", "rank", "user_id", "score"))


def lookup_answers(profiles: DataFrame, partners: DataFrame, requests: DataFrame,
                   k: int = TOP_K, fans: DataFrame | None = None) -> DataFrame:
    """All four request kinds in one table: ``request_id, rank, answer, value, campaign_flag``.

    ``fans`` is a :func:`top_holders` table; without it, it is made from ``profiles``.

    Profile entries with a NULL product id are dropped before numbering.
    Kinds other than the four give no rows.
    """
    kind = normalized_kind("kind")
    reqs = requests.select("request_id", "user_id", "product_id", kind.alias("k"))
    clean = profiles.select("user_id", known_products("top_products").alias("top_products"))

    recommend = user_recommendations(clean, reqs.where(F.col("k") == "recommend")).select(
        "request_id", "rank", F.col("product_id").alias("answer"),
        F.col("score").alias("value"), F.lit(None).cast("string").alias("campaign_flag"))
    discount = discount_eligibility(clean, reqs.where(F.col("k") == "discount")).select(
        "request_id", F.lit(1).cast("int").alias("rank"), F.col("product_id").alias("answer"),
        F.lit(None).cast("bigint").alias("value"), "campaign_flag")
    together = bought_together(partners, reqs.where(F.col("k") == "bought_together")).select(
        "request_id", "rank", F.col("other_product").alias("answer"),
        F.col("count").alias("value"), F.lit(None).cast("string").alias("campaign_flag"))
    curious = reqs.where(F.col("k") == "interested_users")
    found = interested_users(clean, curious, k) if fans is None else fans_of_requested(fans, curious)
    interested = found.select(
        "request_id", "rank", F.col("user_id").alias("answer"),
        F.col("score").alias("value"), F.lit(None).cast("string").alias("campaign_flag"))
    return recommend.unionByName(discount).unionByName(together).unionByName(interested)


def catalog_top_holders(catalog: DataFrame, top_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every catalog product, up to ``k`` users ranking it in their top list."""
    holders = top_rows.select("product_id", "user_id", "score")
    top = top_holders(holders, k)
    return (top.join(catalog.select("product_id"), "product_id", "left_semi")
            .select("product_id", "rank", "user_id", "score"))


def catalog_partners(catalog: DataFrame, partners: DataFrame) -> DataFrame:
    """Top partners for every catalog product; ids must match exactly."""
    return (partners.join(catalog.select("product_id"), "product_id", "left_semi")
            .select("product_id", "rank", "other_product", "count"))


def profile_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Users present in both profile tables whose product sets differ.

    Sets ignore order, scores, repeats and NULL ids. Returns ``user_id,
    stored_only, fresh_only`` with sorted distinct ids.
    """
    def ids(df: DataFrame, name: str) -> DataFrame:
        return df.select("user_id", F.array_distinct(F.transform(
            known_products("top_products"), lambda e: e["product_id"])).alias(name))

    both = ids(stored, "s").join(ids(fresh, "f"), "user_id")
    out = both.select("user_id",
                      F.sort_array(F.array_except("s", "f")).alias("stored_only"),
                      F.sort_array(F.array_except("f", "s")).alias("fresh_only"))
    return out.where((F.size("stored_only") > 0) | (F.size("fresh_only") > 0))


def campaign_recommendations(campaign: DataFrame, profiles: DataFrame) -> DataFrame:
    """Campaign rows with the user's stored products as numbered recommendations."""
    kept = profiles.select("user_id", known_products("top_products").alias("entries"))
    return (campaign.join(kept, "user_id")
            .select("user_id", "product_id", "campaign_flag",
                    F.posexplode("entries").alias("pos", "e"))
            .select("user_id", "product_id", "campaign_flag",
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.product_id").alias("recommended"),
                    F.col("e.score").alias("score")))
