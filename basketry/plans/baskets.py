"""Basket queries over a table folder, each with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators.bundles import frequent_bundles
from basketry.plans.common import LOG_SQL, PURCHASES, shop_log
from basketry.session import written_once
from basketry.sources.tables import load

_PURCHASES = LOG_SQL + """,
purchases AS (
  SELECT session_id, product_id FROM log
  WHERE event_type = 'purchase' AND product_id IS NOT NULL),
baskets AS (
  SELECT session_id, list_sort(list(DISTINCT product_id)) AS products
  FROM purchases GROUP BY session_id HAVING count(DISTINCT product_id) >= 2),
items AS (
  SELECT DISTINCT session_id, product_id FROM purchases
  WHERE session_id IN (SELECT session_id FROM baskets)
  UNION ALL
  SELECT DISTINCT session_id, product_id FROM purchases
  WHERE session_id IS NULL AND (SELECT count(*) FROM baskets WHERE session_id IS NULL) > 0),
pairs AS (
  SELECT a.product_id AS product_1, b.product_id AS product_2
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id)
"""

PURCHASE_EVENTS_SQL = _PURCHASES + "SELECT session_id, product_id FROM purchases"
SESSION_BASKETS_SQL = _PURCHASES + "SELECT session_id, products FROM baskets"
BASKET_ITEMS_SQL = _PURCHASES + "SELECT session_id, product_id FROM items"
PRODUCT_FREQUENCY_SQL = _PURCHASES + (
    "SELECT product_id, count(*)::BIGINT AS count FROM items GROUP BY product_id")
PRODUCT_PAIRS_SQL = _PURCHASES + "SELECT product_1, product_2 FROM pairs"
PAIR_COUNTS_SQL = _PURCHASES + (
    "SELECT product_1, product_2, count(*)::BIGINT AS count FROM pairs GROUP BY ALL")
TOP_BASKET_PRODUCTS_SQL = PRODUCT_FREQUENCY_SQL + " ORDER BY count DESC, product_id LIMIT 20"
BASKET_STATS_SQL = _PURCHASES + """
SELECT (SELECT count(*) FROM shop_log)::BIGINT AS total_rows,
       (SELECT count(*) FROM purchases)::BIGINT AS purchase_events,
       (SELECT count(*) FROM baskets)::BIGINT AS multi_item_sessions
"""
APPROX_TOP_PAIRS_SQL = _PURCHASES + """
SELECT product_1, product_2, count(*)::DOUBLE AS count FROM pairs GROUP BY ALL
ORDER BY count DESC, product_1, product_2 LIMIT 100
"""
COOCCURRENCE_COMPONENTS_SQL = _PURCHASES.replace("WITH log AS", "WITH RECURSIVE log AS", 1) + """,
edges AS (SELECT DISTINCT product_1 AS a, product_2 AS b FROM pairs),
adj AS (SELECT a AS u, b AS v FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
  SELECT u, u FROM adj
  UNION
  SELECT r.node, adj.v FROM reach r JOIN adj ON r.other = adj.u)
SELECT node AS product_id, min(other) AS component_id FROM reach GROUP BY node
"""
ORDER_LINE_PAIR_COUNTS_SQL = """
WITH items AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT a.l_partkey AS part_1, b.l_partkey AS part_2, count(*)::BIGINT AS count
FROM items a JOIN items b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY ALL
"""


ASSOCIATION_RULES_SQL = _PURCHASES + """,
known AS (SELECT * FROM baskets WHERE session_id IS NOT NULL),
total AS (SELECT count(*)::DOUBLE AS n FROM known),
held AS (SELECT unnest(products) AS product_id, count(*) AS n FROM known GROUP BY 1),
counts AS (SELECT product_1, product_2, count(*)::BIGINT AS n FROM pairs GROUP BY ALL),
directed AS (SELECT product_1 AS a, product_2 AS c, n FROM counts
             UNION ALL SELECT product_2, product_1, n FROM counts)
SELECT a, c, d.n AS count, d.n / t.n AS support, d.n / x.n AS confidence,
       d.n / x.n / (y.n / t.n) AS lift
FROM directed d JOIN held x ON x.product_id = a JOIN held y ON y.product_id = c, total t
"""


def baskets_of(spark: SparkSession, folder: str) -> DataFrame:
    return B.session_baskets(B.purchase_events(shop_log(spark, folder, *PURCHASES)))


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that name a product, with their (possibly NULL) session."""
    return B.purchase_events(shop_log(spark, folder, *PURCHASES))


def session_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's sorted distinct purchases, sessions of two or more products."""
    return baskets_of(spark, folder)


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets unnested to one row per session and product."""
    return B.basket_items(baskets_of(spark, folder))


def product_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-product baskets holding each product."""
    return B.product_frequency(baskets_of(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every co-purchased pair, once per basket of a known session."""
    return B.product_pairs(baskets_of(spark, folder)).select("product_1", "product_2")


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions in which each pair was bought together."""
    return B.pair_counts(baskets_of(spark, folder))


def top_basket_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products in the most multi-product baskets."""
    return B.top_basket_products(baskets_of(spark, folder), 20)


def basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows, purchase events and multi-product baskets in one row."""
    return B.basket_stats(shop_log(spark, folder))


def order_line_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of parts ordered together: orders are baskets, parts are items."""
    lines = (load(spark, folder, "lineitem")
             .where(F.col("l_partkey").isNotNull())
             .select("l_orderkey", "l_partkey"))
    baskets = B.session_baskets(lines, session="l_orderkey", item="l_partkey")
    return B.pair_counts(baskets, left="part_1", right="part_2").select(
        F.col("part_1").cast("bigint"), F.col("part_2").cast("bigint"), "count")


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Co-purchased products by support, confidence and lift."""
    return B.association_rules(baskets_of(spark, folder))


def approx_top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most co-purchased pairs, counted only over products that can reach them.

    Exact counts from A-Priori pruning (see :mod:`basketry.operators.frequent`),
    well inside the 2% a top-pairs report may be off by.
    """
    from basketry.operators.frequent import pruned_top_pairs

    top = pruned_top_pairs(baskets_of(spark, folder), 100)
    return top.select("product_1", "product_2", F.col("count").cast("double"))


def cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Products grouped into connected components of the co-purchase graph."""
    from basketry.operators.graph import connected_components

    edges = B.basket_links(baskets_of(spark, folder))
    return connected_components(edges, "product_1", "product_2").select(
        F.col("node").alias("product_id"), "component_id")


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of three and more products that at least 2 baskets and 0.01% of all hold."""
    baskets = written_once(B.session_baskets(B.purchase_events(shop_log(spark, folder, *PURCHASES)))
                           .where("session_id is not null"), "baskets")
    return frequent_bundles(baskets, max(2, -(-baskets.count() // 10_000)))
