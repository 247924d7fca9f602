"""Top co-purchased pairs with A-Priori pruning.

Counting every pair is quadratic in basket size and ships every distinct
pair through a shuffle. For the ``n`` most frequent pairs most of that work
is wasted: a pair bought together ``c`` times needs both products in at
least ``c`` baskets (the A-Priori property, Agrawal and Srikant, 1994).

The plan first finds a lower bound ``L`` on the ``n``-th highest count from
pairs among a few of the most frequent products, whose counts are exact.
At least ``n`` pairs reach ``L``, so every pair of the true top ``n`` does,
and its products all have frequency ``L`` or more. Pairs are then counted
only over those products. The result is exact; the pruning only removes
pairs that cannot enter the top ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.baskets import pair_counts, session_baskets, top_pairs
from basketry.session import written_once


def _support(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))


def pruned_top_pairs(baskets: DataFrame, n: int = 100, seed_products: int | None = None) -> DataFrame:
    """The ``n`` most frequent pairs of ``baskets``, exactly, with A-Priori pruning.

    ``seed_products`` (default ``2 n``, at least 64) is the number of most
    frequent products whose pairs set the bound. The baskets are written once
    and cut down to these products in place.
    """
    seed_products = seed_products or max(2 * n, 64)
    known = written_once(baskets.where(F.col("session_id").isNotNull()), "baskets")
    items = known.select("session_id", F.explode("products").alias("product_id"))
    support = written_once(_support(items), "support")
    seeds = support.orderBy(F.desc("support"), F.asc("product_id")).limit(seed_products).collect()
    seeds = F.array(*[F.lit(row["product_id"]) for row in seeds]).cast(known.schema["products"].dataType)
    seed_counts = pair_counts(known.withColumn("products", F.array_intersect("products", seeds)))
    bound_row = (top_pairs(seed_counts, n)
                 .agg(F.count(F.lit(1)).alias("pairs"), F.min("count").alias("low"))
                 .first())
    bound = int(bound_row["low"]) if bound_row["pairs"] >= n else 1
    frequent = support.where(F.col("support") >= bound).select("product_id")
    kept = session_baskets(items.join(frequent, "product_id", "left_semi"))
    return top_pairs(pair_counts(kept).where(F.col("count") >= bound), n)
