"""Market-basket operators: purchase baskets, co-purchased pairs and their counts.

A basket is the set of distinct products bought in one session. All
purchases without a session form one basket of their own: it counts toward
product frequency but, having no real session, yields no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import written_once

# Positions of a basket that one row expands into pairs.
PAIR_BLOCK = 64


def purchase_events(log: DataFrame) -> DataFrame:
    """Purchase rows that name a product: ``session_id, product_id``.

    Repeated rows and NULL sessions are kept.
    """
    return (log.where((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
            .select("session_id", "product_id"))


def session_baskets(purchases: DataFrame, min_items: int = 2,
                    session: str = "session_id", item: str = "product_id") -> DataFrame:
    """Each session's distinct items, sorted, for sessions with ``min_items`` or more.

    Output columns are ``session_id, products``. Collecting a set is a
    partial aggregation: repeats collapse before the shuffle.
    """
    return (purchases.groupBy(F.col(session).alias("session_id"))
            .agg(F.sort_array(F.collect_set(item)).alias("products"))
            .where(F.size("products") >= min_items))


def basket_items(baskets: DataFrame) -> DataFrame:
    """One row per basket and product: ``session_id, product_id``."""
    return baskets.select("session_id", F.explode("products").alias("product_id"))


def product_frequency(baskets: DataFrame) -> DataFrame:
    """Number of multi-item baskets holding each product (not a sales count)."""
    return basket_items(baskets).groupBy("product_id").agg(F.count(F.lit(1)).alias("count"))


def product_pairs(baskets: DataFrame, left: str = "product_1",
                  right: str = "product_2") -> DataFrame:
    """Every unordered pair of distinct products per basket, smaller id first.

    The NULL-session basket gives no pairs. Pairs are generated inside the
    sorted basket without a self-join: each position is paired with the
    items after it. A basket is shipped whole, once per block of positions,
    and expands after the shuffle: a usual basket travels once, and a huge
    one is expanded by many tasks.
    """
    size = F.size("products")
    blocks = (baskets.where(F.col("session_id").isNotNull() & (size > 1))
              .select("session_id", "products", F.explode(F.sequence(
                  F.lit(0), F.floor((size - 2) / PAIR_BLOCK).cast("int"))).alias("block"))
              .repartition("session_id", "block"))
    first = F.col("block") * PAIR_BLOCK
    anchors = blocks.select("products", F.explode(F.sequence(
        first, F.least(first + PAIR_BLOCK, size - 1) - 1)).alias("pos"))
    return anchors.select(
        F.get("products", F.col("pos")).alias(left),
        F.explode(F.slice("products", F.col("pos") + 2, size - F.col("pos") - 1)).alias(right))


def pair_counts(baskets: DataFrame, left: str = "product_1", right: str = "product_2") -> DataFrame:
    """Number of baskets holding each pair; no minimum support."""
    return (product_pairs(baskets, left=left, right=right)
            .groupBy(left, right).agg(F.count(F.lit(1)).alias("count")))


def top_basket_products(baskets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products in the most multi-item baskets, ties by id."""
    return product_frequency(baskets).orderBy(F.desc("count"), F.asc("product_id")).limit(n)


def top_pairs(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent pairs of a pair-count table, ties by ids."""
    return counts.orderBy(F.desc("count"), F.asc("product_1"), F.asc("product_2")).limit(n)


def both_directions(pairs: DataFrame, a: str, b: str, count: str = "count") -> DataFrame:
    """An undirected pair table as ``product_id, other_product, count`` in both directions."""
    there = F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product"),
                     F.col(count).alias("count"))
    back = F.struct(F.col(b).alias("product_id"), F.col(a).alias("other_product"),
                    F.col(count).alias("count"))
    # A pair of a product with itself has one direction only.
    return pairs.select(F.inline(F.when(F.col(a) == F.col(b), F.array(there))
                                 .otherwise(F.array(there, back))))


def top_partners(pairs: DataFrame, k: int = 5, a: str = "product_1", b: str = "product_2") -> DataFrame:
    """Each product's ``k`` most frequent partners: ``product_id, rank, other_product, count``.

    Ties go to the smaller partner id. The rank filter becomes a per-group
    limit that Spark also applies before the shuffle, so a product paired
    with most of the catalog ships only ``k`` rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("product_id").orderBy(F.desc("count"), F.asc("other_product"))
    return (both_directions(pairs, a, b)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("product_id", "rank", "other_product", "count"))


def basket_links(baskets: DataFrame) -> DataFrame:
    """Each basket's first product with each of its others.

    These links connect the same products as all pairs do, with one row fewer
    than the basket has products.
    """
    return baskets.where(F.col("session_id").isNotNull()).select(
        F.get("products", F.lit(0)).alias("product_1"),
        F.explode(F.slice("products", 2, F.greatest(F.size("products") - 1, F.lit(0)))).alias("product_2"))


def association_rules(baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every ordered pair of products bought together.

    Columns: ``antecedent, consequent, count, support, confidence, lift``. The
    baskets are written once and read for the total, the product frequencies
    and the pairs.
    """
    known = written_once(baskets.where(F.col("session_id").isNotNull()), "baskets")
    total = F.lit(float(known.count()))
    frequency = product_frequency(known)
    of = lambda role: frequency.select(F.col("product_id").alias(role), F.col("count").alias(f"{role}_count"))
    confidence = F.col("count") / F.col("antecedent_count")
    return (both_directions(pair_counts(known), "product_1", "product_2")
            .withColumnsRenamed({"product_id": "antecedent", "other_product": "consequent"})
            .join(of("antecedent"), "antecedent").join(of("consequent"), "consequent")
            .select("antecedent", "consequent", "count", (F.col("count") / total).alias("support"),
                    confidence.alias("confidence"),
                    (confidence / (F.col("consequent_count") / total)).alias("lift")))


def basket_stats(log: DataFrame) -> DataFrame:
    """One row: ``total_rows, purchase_events, multi_item_sessions``; zeros when empty."""
    from basketry.operators.reports import one_row

    purchases = purchase_events(log)
    counts = log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
        .alias("purchase_events"))
    baskets = session_baskets(purchases).agg(F.count(F.lit(1)).alias("multi_item_sessions"))
    return one_row(counts, baskets)
