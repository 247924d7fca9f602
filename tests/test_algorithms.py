"""Operators without a SQL statement, checked against brute force or by their defining property."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators.frequent import pruned_top_pairs
from basketry.operators.graph import connected_components
from basketry.plans.common import shop_log
from table_checks import data_root


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(40)]
    edges += [("x", "x")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component_id"] for r in connected_components(df, "a", "b").collect()}
    assert got == _union_find(edges)


def test_pruned_top_pairs_is_exact(spark):
    log = shop_log(spark, os.path.join(data_root(), "sf0.01"))
    baskets = B.session_baskets(B.purchase_events(log))
    for n in (1, 10, 100, 5000):
        exact = B.top_pairs(B.pair_counts(baskets), n).collect()
        assert pruned_top_pairs(baskets, n).collect() == exact


def test_pairs_equal_self_join(spark):
    log = shop_log(spark, os.path.join(data_root(), "sf0.01"))
    baskets = B.session_baskets(B.purchase_events(log))
    items = B.basket_items(baskets).where(F.col("session_id").isNotNull())
    a, b = items.alias("a"), items.alias("b")
    joined = (a.join(b, (F.col("a.session_id") == F.col("b.session_id"))
                     & (F.col("a.product_id") < F.col("b.product_id")))
              .select(F.col("a.product_id").alias("product_1"), F.col("b.product_id").alias("product_2")))
    pairs = B.product_pairs(baskets)
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, joined.collect()))
    sizes = [len(r["products"]) for r in baskets.where(F.col("session_id").isNotNull()).collect()]
    counts = B.pair_counts(baskets).agg(F.sum("count")).first()[0]
    assert counts == sum(n * (n - 1) // 2 for n in sizes)


def test_results_do_not_depend_on_partitioning(spark):
    log = shop_log(spark, os.path.join(data_root(), "sf0.001"))
    one, many = log.coalesce(1), log.repartition(13)
    for build in (lambda l: A.profiles_from_log(l),
                  lambda l: B.top_pairs(B.pair_counts(B.session_baskets(B.purchase_events(l))), 50)):
        assert sorted(map(tuple, build(one).collect())) == sorted(map(tuple, build(many).collect()))


def test_scores_sum_to_valid_weight(spark):
    log = shop_log(spark, os.path.join(data_root(), "sf0.01"))
    valid = A.valid_events(A.weight_events(log))
    assert (A.affinity_scores(valid).agg(F.sum("score")).first()[0]
            == valid.agg(F.sum("weight")).first()[0])


def test_pairs_of_a_basket_are_all_pairs(spark):
    items = sorted(f"p{i:02d}" for i in range(12))
    df = spark.createDataFrame([("s", items)], "session_id string, products array<string>")
    pairs = sorted(map(tuple, B.product_pairs(df).collect()))
    assert pairs == sorted(combinations(items, 2))


def test_hot_user_is_ranked_by_several_tasks(spark):
    # Made-up scores with many ties: one user holds nearly all rows.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 100 == 0, F.concat(F.lit("u"), F.col("id") % 700)).otherwise("hot").alias("user_id"),
        F.concat(F.lit("p"), "id").alias("product_id"), (F.col("id") % 7).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = A.rank_in_blocks(rows)
        want = A.rank_products(rows)
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).isEmpty() and got.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
