"""Physical plan shape: filters reach the scan, per-group limits, no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from basketry.plans import baskets, lookups, recovery
from basketry.operators.affinity import affinity_summary
from basketry.operators.behaviour import cleaned_events
from basketry.plans.common import shop_log
from table_checks import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("query", [
    baskets.pair_counts, baskets.product_frequency,
    recovery.abandoned_carts, recovery.campaign_summary, lookups.interested_users,
    lookups.catalog_bought_together, lambda spark, folder: affinity_summary(shop_log(spark, folder)),
])
def test_no_python_evaluation(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_log_scan(spark, folder):
    plan = _plan(baskets.pair_counts(spark, folder))
    assert "EqualTo(event_type,purchase)" in plan
    assert "ReadSchema: struct<session_id:string,product_id:string,event_type:string>" in plan


def test_partner_lists_limit_per_product(spark, folder):
    assert "WindowGroupLimit" in _plan(lookups.catalog_bought_together(spark, folder))


def test_pairs_ship_whole_baskets(spark, folder):
    plan = _plan(baskets.product_pairs(spark, folder))
    shipped = plan[plan.index("REPARTITION_BY_COL"):]
    assert "slice(" not in shipped and "slice(" in plan


def test_events_are_dealt_out_before_repeats_are_grouped(spark):
    # Made-up events: the first two are equal once their ids are repaired, the last has no product.
    log = spark.createDataFrame([("s1", "u1", "a ", "View"), ("s1", "U1", "A", "view"), (None, "u1", None, "view")],
                                "session_id string, user_id string, product_id string, event_type string")
    events = cleaned_events(log)
    plan = _plan(events)
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    assert sorted(map(tuple, events.collect()), key=str) == [
        ("s1", "U1", "A", "view", None), (None, "U1", None, "view", "product_id")]
