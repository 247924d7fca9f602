"""The whole jobs write every output they promise, and reruns rewrite the same tables."""

from __future__ import annotations

import glob
import json
import os

import pytest

from basketry.plans.common import shop_log, stored_profiles
from basketry.plans.jobs import (
    clickstream_refresh_job,
    run_cart_recovery,
    run_clickstream_refresh,
    run_market_basket,
    run_user_affinity,
)
from basketry.sources.store_layout import StoredTables
from table_checks import data_root


@pytest.fixture(scope="module")
def log(spark):
    return shop_log(spark, os.path.join(data_root(), "sf0.001"))


def _json_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]


def test_market_basket_outputs(spark, log, tmp_path):
    out = str(tmp_path / "basket")
    top = [tuple(r) for r in run_market_basket(spark, log, out).collect()]
    assert 0 < len(top) <= 100
    assert top == sorted(top, key=lambda r: (-r[2], r[0], r[1]))
    (array_file,) = _json_files(f"{out}/top_pairs_json")
    with open(array_file, encoding="utf-8") as f:
        records = json.load(f)
    assert [(r["product_1"], r["product_2"], r["count"]) for r in records] == top
    products = spark.read.json(f"{out}/top_products_json").count()
    assert 0 < products <= 20
    stats = spark.read.json(f"{out}/stats").first()
    assert stats["total_rows"] == log.count()


def test_user_affinity_outputs(spark, log, tmp_path):
    out = str(tmp_path / "affinity")
    profiles = run_user_affinity(spark, log, out)
    n = profiles.count()
    arrays = 0
    for path in _json_files(f"{out}/profiles_json"):
        with open(path, encoding="utf-8") as f:
            arrays += len(json.load(f))
    assert arrays == n
    assert spark.read.option("header", True).csv(f"{out}/profiles_csv").count() == n
    summary = spark.read.json(f"{out}/summary").first()
    assert summary["user_profiles"] == n and len(summary["top_10_products"]) <= 10
    top5 = spark.read.option("header", True).csv(f"{out}/top5_csv")
    assert top5.columns == ["user_id", "product_id", "score", "rank"]


def test_cart_recovery_outputs(spark, log, tmp_path):
    out = str(tmp_path / "recovery")
    profiles = stored_profiles(spark, os.path.join(data_root(), "sf0.001"))
    campaign = run_cart_recovery(spark, log, profiles.select("user_id", "top_products"), out)
    n = campaign.count()
    segments = spark.read.option("header", True).csv(f"{out}/segments")
    assert segments.count() == n
    assert segments.where("segment != campaign_flag").count() == 0
    summary = spark.read.json(f"{out}/summary").first()
    assert summary["total"] == n == summary["high_discount"] + summary["standard_reminder"]


def test_refresh_is_repeatable(spark, log, tmp_path):
    store = str(tmp_path / "store")
    refresh = lambda name: sorted(map(tuple, run_clickstream_refresh(spark, log, str(tmp_path / name), store).collect()))
    stored = lambda: [sorted(map(str, StoredTables(spark, store).read(n).collect()))
                      for n in ("user_profiles", "cooccurrence")]
    first = refresh("a")
    tables = stored()
    assert refresh("b") == first and first
    assert stored() == tables and all(tables)
    stored = StoredTables(spark, store).read("user_profiles")
    assert stored.count() == stored.select("user_id").distinct().count()


def test_refresh_publishes_to_the_lasting_store(spark, folder_small):
    campaign = clickstream_refresh_job(spark, folder_small)
    tables = StoredTables(spark)
    assert tables.read("user_profiles").count() > 0 and tables.read("cooccurrence").count() > 0
    assert campaign.count() > 0
