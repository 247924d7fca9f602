"""Updated tables against tables built from the whole log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.plans.incremental import add_events, build_tables
from basketry.sources import store_layout
from basketry.sources.store_layout import StoredTables


def rows_of(table):
    return sorted(map(str, table.select(*sorted(table.columns)).collect()))


def test_updates_equal_a_rebuild(spark, tmp_path):
    pick = random.Random(3)
    start = datetime(2026, 10, 1, tzinfo=timezone.utc)
    # Made-up events of five days; sessions and users span days, some values are missing.
    rows = [(pick.choice(["s1", None] + [f"s{n}" for n in range(60)]), pick.choice([None] + [f"u{n}" for n in range(40)]),
             pick.choice([None] + [f"p{n}" for n in range(15)]), pick.choice(["view", "cart", "purchase", "purchase", "x"]),
             start + timedelta(hours=n // 5)) for n in range(600)]
    rows += rows[100:110] + [("s1", "u1", "p1", "purchase", None)]
    log = spark.createDataFrame(
        rows, "session_id string, user_id string, product_id string, event_type string, received_at timestamp")
    store = str(tmp_path / "store")
    tables = StoredTables(spark, store)
    build_tables(spark, log, start + timedelta(days=1), store, part_rows=100)
    for day in (2, 9):
        before = {name: set(rows_of(tables.read(name))) for name in ("user_profiles", "cooccurrence")}
        known = log.where(F.col("received_at").isNull() | (F.col("received_at") < F.lit(start + timedelta(days=day))))
        changed = add_events(spark, known, store, part_rows=100)
        want = {"user_profiles": A.profiles_from_log(known),
                "cooccurrence": B.pair_counts(B.session_baskets(B.purchase_events(known)), "item_a", "item_b")}
        for name, table in want.items():
            assert rows_of(tables.read(name)) == rows_of(table)
            records = changed.where(F.col("collection") == name).select(*table.columns)
            assert rows_of(records) == sorted(set(rows_of(table)) - before[name])
            assert records.count()
    # Nothing new: nothing is counted again.
    assert add_events(spark, log, store).count() == 0
    assert rows_of(tables.read("user_profiles")) == rows_of(want["user_profiles"])


def test_an_update_leaves_other_parts_where_they_are(spark, tmp_path, monkeypatch):
    tables = StoredTables(spark, str(tmp_path / "store"))
    keys = {"numbers": ("key",)}
    rows = spark.range(100).select(F.col("id").cast("string").alias("key"), F.col("id").alias("value"))
    tables.publish({"numbers": rows}, keys, {"numbers": "key"}, part_rows=10)
    files = lambda: {r[0] for r in tables.read("numbers").select(F.input_file_name()).distinct().collect()}
    first = files()
    changed = spark.createDataFrame([("7", -7), ("new", 1)], "key string, value long")
    assert tables.upsert({"numbers": changed}, keys) == {"numbers": 2}
    assert len(first & files()) >= len(first) - 2
    got = {r.key: r.value for r in tables.read("numbers").collect()}
    assert got == {str(n): n for n in range(100)} | {"7": -7, "new": 1}
    held = tables.holding("numbers", spark.createDataFrame([("7",)], "key string"))
    assert {r.value for r in held.where("key = '7'").collect()} == {-7}
    # With enough updates over each other, the table is written as one again.
    monkeypatch.setattr(store_layout, "LAYERS", 1)
    tables.upsert({"numbers": spark.createDataFrame([("8", -8)], "key string, value long")}, keys, part_rows=10)
    assert not first & files()
    assert {r.key: r.value for r in tables.read("numbers").collect()} == got | {"8": -8}
