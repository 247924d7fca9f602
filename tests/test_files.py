"""Reading and writing files: logs, profile exports, pair exports, publishing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.sources import (
    DuplicateKeyError,
    PROFILE_SCHEMA,
    latest_profiles,
    read_campaign_segments,
    read_csv,
    read_event_log,
    read_json_array,
    read_pair_export,
    read_profile_exports,
    read_stored_profiles,
    write_campaign_segments,
    write_json_array,
    write_profiles_csv,
)

from basketry.sources.store_layout import StoredTables


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_log_binds_by_name_and_keeps_spaces(spark, tmp_path):
    path = _write(tmp_path / "log.csv",
                  "event_type,product_id,user_id,session_id,extra\n"
                  "view,A,u1,s1,x\n"
                  'cart,,u1,s1,y\n'
                  'cart,"",u1,s1,y\n'
                  "cart, ,u1,s1,y\n"
                  "purchase,B,u2\n")
    log = read_event_log(spark, str(path))
    assert log.columns[:4] == ["session_id", "user_id", "product_id", "event_type"]
    rows = [tuple(r) for r in log.select("session_id", "user_id", "product_id", "event_type").collect()]
    assert rows == [("s1", "u1", "A", "view"), ("s1", "u1", None, "cart"),
                    ("s1", "u1", None, "cart"), ("s1", "u1", " ", "cart"),
                    (None, "u2", "B", "purchase")]
    assert "extra" in log.columns


def test_item_id_header_and_missing_column(spark, tmp_path):
    path = _write(tmp_path / "items.csv", "session_id,user_id,item_id,event_type\ns1,u1,A,view\n")
    assert read_event_log(spark, str(path)).select("product_id").first()[0] == "A"
    bad = _write(tmp_path / "bad.csv", "session_id,user_id,event_type\ns1,u1,view\n")
    with pytest.raises(ValueError):
        read_event_log(spark, str(bad))


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items()
            for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "export_file string, line_no long, line string")


# Made-up profile export files in both layouts.
ARRAY_FILE = """\t[
  {
    "user_id": "u1",
    "top_products": [
      {"product_id": "A", "score": 9},
      {"score": 3, "product_id": "B\\u00e9"}
    ],
    "segment": "x"
  },
  {"top_products": null, "user_id": "u2"}
]"""
LINES_FILE = ('\n{"user_id": "u3", "top_products": [{"product_id": "C", "score": 1}]}\r\n'
              '   \n  {"user_id": "u4", "note": "n"}  \n\n')


def test_profile_exports_both_layouts(spark):
    parsed = read_profile_exports(_lines(spark, {"a.json": ARRAY_FILE, "b.json": LINES_FILE}))
    got = sorted((r["export_file"], r["user_id"],
                  [(e["product_id"], e["score"]) for e in r["top_products"]])
                 for r in parsed.collect())
    assert got == [("a.json", "u1", [("A", 9), ("Bé", 3)]), ("a.json", "u2", []),
                   ("b.json", "u3", [("C", 1)]), ("b.json", "u4", [])]


@pytest.mark.parametrize("text, message", [
    ('{"user_id": "u1", "top_products": [}', "MALFORMED_RECORD"),
    ('{"user_id": "u1"} {"user_id": "u2"}', "MALFORMED_RECORD|not one JSON value"),
    ('{"user_id": "u1"} x', "MALFORMED_RECORD|not one JSON value"),
    ('[{"user_id": "u1"}] x', "MALFORMED_RECORD|not one JSON value"),
    ('{"top_products": []}', "without user_id"),
    ('[null]', "without user_id"),
])
def test_malformed_export_fails(spark, text, message):
    # Deliberately broken export text.
    with pytest.raises(Exception, match=message):
        read_profile_exports(_lines(spark, {"c.json": text})).collect()


def test_pair_export_is_strict(spark):
    rows = spark.createDataFrame(
        [("A", "B", " 05 "), ("A", "", "3"), (None, None, None), ("C", "D", "7")],
        "product_1 string, product_2 string, count string")
    got = sorted(tuple(r) for r in read_pair_export(rows).collect())
    assert got == [("A", "B", 5), ("C", "D", 7)]
    bad = spark.createDataFrame([("A", "B", "1.5")], "product_1 string, product_2 string, count string")
    with pytest.raises(Exception, match="not a whole number"):
        read_pair_export(bad).collect()


def test_stored_profiles_and_latest(spark):
    docs = spark.createDataFrame(
        [(1, "u1", None, "2026-01-01 00:00:00"),
         (2, "u1", [("A", 5)], "2026-02-01 00:00:00"),
         (3, "u2", [("B", 1)], "2026-01-01 00:00:00"),
         (4, "u2", [("C", 2)], "2026-01-01 00:00:00")],
        "doc_id long, user_id string, top_products array<struct<product_id:string,score:bigint>>, "
        "loaded_at string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    scanned = {r["doc_id"]: r["top_products"] for r in read_stored_profiles(docs).collect()}
    assert scanned[1] == []
    latest = {r["user_id"]: (r["doc_id"], [e["product_id"] for e in r["top_products"]])
              for r in latest_profiles(docs).collect()}
    assert latest == {"u1": (2, ["A"]), "u2": (4, ["C"])}


@pytest.fixture(scope="module")
def profiles(spark):
    # Made-up log with ids that need quoting and escaping in exports.
    rows = [("s1", 'u"1', "A,1", "purchase"), ("s1", 'u"1', "B ", "view"),
            ("s2", "u2", "Ç", "cart"), ("s2", "u2", "A,1", "view")]
    log = spark.createDataFrame(rows, "session_id string, user_id string, product_id string, "
                                      "event_type string")
    return A.profiles_from_log(log)


def test_json_array_files_round_trip(spark, profiles, tmp_path):
    out = str(tmp_path / "arr")
    write_json_array(profiles, out, files=2, key="user_id")
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            assert isinstance(json.load(fh), list)
    back = read_json_array(spark, out, PROFILE_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, profiles.collect()))


def test_profiles_csv_round_trip(spark, profiles, tmp_path):
    out = str(tmp_path / "csv")
    write_profiles_csv(profiles, out)
    back = {r["user_id"]: r["top_products"]
            for r in read_csv(spark, out, "user_id string, top_products string").collect()}
    assert back['u"1'] == '[{"product_id":"A,1","score":5},{"product_id":"B ","score":1}]'


def test_campaign_segments_round_trip(spark, tmp_path):
    campaign = spark.createDataFrame(
        [("u1", "A", "High_Discount"), ("u2", " B", "Standard_Reminder"), ("u3", "C", "High_Discount")],
        "user_id string, product_id string, campaign_flag string")
    out = str(tmp_path / "seg")
    write_campaign_segments(campaign, out)
    back = read_campaign_segments(spark, out)
    assert sorted(map(tuple, back.collect())) == [
        ("High_Discount", "u1", "A", "High_Discount"), ("High_Discount", "u3", "C", "High_Discount"),
        ("Standard_Reminder", "u2", " B", "Standard_Reminder")]


def test_failed_publish_keeps_both_tables(spark, tmp_path):
    stored = StoredTables(spark, str(tmp_path / "store"))
    # Made-up tables; the second and third publish must fail.
    profiles = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    rows = spark.createDataFrame([("A", "B", " 03")], "product_1 string, product_2 string, count string")
    pairs = read_pair_export(rows)
    assert stored.publish({"user_profiles": profiles, "cooccurrence": pairs}) == {
        "user_profiles": 2, "cooccurrence": 1}
    other = profiles.where("user_id = 'u1'")
    with pytest.raises(DuplicateKeyError, match="repeated user_id"):
        stored.publish({"cooccurrence": pairs.limit(0), "user_profiles": other.unionAll(other)})
    with pytest.raises(Exception, match="not a whole number: x"):
        stored.publish({"user_profiles": other, "cooccurrence": read_pair_export(
            rows.withColumn("count", F.lit("x")))})
    assert stored.read("user_profiles").count() == 2
    assert stored.read("cooccurrence").count() == 1
    stored.publish({"user_profiles": other})
    assert stored.read("user_profiles").count() == 1
    assert stored.read("cooccurrence").count() == 1


def test_pair_check_runs_without_the_count_column(spark):
    rows = spark.createDataFrame([("A", "B", "x")], "product_1 string, product_2 string, count string")
    with pytest.raises(Exception, match="not a whole number: x"):
        read_pair_export(rows).count()


def test_lazy_key_guard_fails_on_repeats(spark):
    from basketry.sources import unique_on

    pairs = spark.createDataFrame([("A", "B", 1), ("A", "B", 2), ("A", "C", 3)],
                                  "item_a string, item_b string, count long")
    with pytest.raises(Exception, match="repeated pair key"):
        unique_on(pairs, ["item_a", "item_b"], "pair").collect()
    fine = unique_on(pairs.where("count != 2"), ["item_a", "item_b"], "pair")
    assert sorted(map(tuple, fine.collect())) == [("A", "B", 1), ("A", "C", 3)]
