"""Large quoted files read in many splits, against Python's own parsers. All contents are made up."""

from __future__ import annotations

import csv
import json
import random

import pytest

from basketry.plans.store import load_export_files
from basketry.sources import read_event_log, read_profile_files, read_quoted_csv
from basketry.sources.splits import file_pieces, json_array_objects
from basketry.sources.store_layout import StoredTables


@pytest.fixture
def small_splits(spark):
    """Splits of 700 bytes, so that small files are read by many tasks."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(key) for key in keys]
    spark.conf.set(keys[0], 700)
    spark.conf.set(keys[1], 1)
    yield
    for key, value in zip(keys, before):
        spark.conf.set(key, value)


def profiles(count):
    pick = random.Random(1)
    notes = ['}', '{"', '\\', '\\"}', 'a\nb', '[{]', 'é𝄞', '", "', ""]
    return [{"note": pick.choice(notes), "user_id": f"u{n}{pick.choice(notes)}",
             "top_products": [{"product_id": pick.choice(notes), "score": k} for k in range(pick.randint(0, 3))]}
            for n in range(count)]


def expected(held):
    return sorted((p["user_id"], [(e["product_id"], e["score"]) for e in p["top_products"]]) for p in held)


def test_profile_files_in_both_layouts(spark, small_splits, tmp_path):
    held = profiles(250)
    (tmp_path / "pretty.json").write_text(json.dumps(held[:80], indent=2, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "one_line.json").write_text(f"\n {json.dumps(held[80:160])} \n", encoding="utf-8")
    lines = "\r\n \n".join(map(json.dumps, held[160:]))
    (tmp_path / "lines.json").write_text(lines, encoding="utf-8")
    (tmp_path / "none.json").write_text("[ ]\n", encoding="utf-8")
    (tmp_path / "blank.json").write_text(" \n", encoding="utf-8")
    got = read_profile_files(spark, str(tmp_path)).collect()
    assert sorted((r.user_id, [tuple(e) for e in r.top_products]) for r in got) == expected(held)
    one_line = file_pieces(spark, str(tmp_path / "one_line.json"), "}")
    assert one_line.rdd.getNumPartitions() > 5


@pytest.mark.parametrize("text", [
    '[{"user_id": "a"}', '[{"user_id": "a"', '[{"user_id": "a"} {"user_id": "b"}]', '[{"user_id": "a"},]',
    '[{"user_id": "a"}]]', '[{"user_id": "a"}]}', '[{"user_id": "a"}, null]', '[{"user_id": "a}]', '[,{"user_id": "a"}]',
    '[{"user_id": "a"}] x', '[[{"user_id": "a"}]]', '[{"user_id": {"b"}]', "[",
    '{"user_id": "a"} {"user_id": "b"}', '{"user_id": "a"', '{"user_id":\n"a"}', '{"note": 1}', "null",
])
def test_malformed_profile_files_fail(spark, tmp_path, text):
    (tmp_path / "a.json").write_text(text)
    with pytest.raises(Exception, match="(?i)malformed|not one JSON value|without user_id"):
        read_profile_files(spark, str(tmp_path)).collect()


def test_array_objects_keep_their_text(spark, small_splits, tmp_path):
    held = profiles(60)
    (tmp_path / "a.json").write_text(json.dumps(held))
    texts = [r.text for r in json_array_objects(spark, str(tmp_path)).collect()]
    assert sorted(texts) == sorted(map(json.dumps, held))


@pytest.mark.parametrize("wrapped", [True, False])
def test_csv_records_across_lines_and_splits(spark, small_splits, tmp_path, wrapped):
    pick = random.Random(2)
    values = ["", " a ", 'say "hi"', "a,b", "é", "\\", '"'] + ["x\ny", "\n\n", '"\n"'] * wrapped
    rows = [[str(n), pick.choice(values), pick.choice(values)] for n in range(400)]
    for name, order in (("a.csv", (0, 1, 2)), ("b.csv", (2, 0, 1))):  # bound by each file's own header
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow([("n", "one", "two")[k] for k in order])
            writer.writerows([row[k] for k in order] for row in rows)
            file.write("\n")
    table = read_quoted_csv(spark, str(tmp_path))
    got = sorted(tuple(v or "" for v in (r.n, r.one, r.two)) for r in table.collect())
    assert got == sorted(map(tuple, rows + rows))


def test_a_large_log_is_read_by_many_tasks(spark, small_splits, tmp_path):
    rows = "".join(f"s{n},u{n},p{n},view\n" for n in range(500))
    (tmp_path / "log.csv").write_text(f"session_id,user_id,product_id,event_type\n{rows}")
    log = read_event_log(spark, str(tmp_path / "log.csv"))
    assert log.count() == 500
    assert log.rdd.getNumPartitions() > 5


def test_a_bad_file_leaves_both_tables(spark, tmp_path):
    exports, pairs, store = tmp_path / "exports", tmp_path / "pairs.csv", str(tmp_path / "store")
    exports.mkdir()
    good_profile, good_pairs = '{"user_id": "u1"}', "count,product_2,product_1,x\n 07,B,A,\n3,,C,\n"
    (exports / "p.json").write_text(good_profile)
    pairs.write_text(good_pairs)
    stored = load_export_files(spark, str(exports), str(pairs), store)
    assert sorted(map(tuple, stored.collect())) == [
        ("cooccurrence", None, None, "A", "B", 7), ("user_profiles", "u1", [], None, None, None)]
    for profile, pair in (('{"user_id": "u2"}\n{"user_id": "u2"}', good_pairs), ('{"user_id": "u2"', good_pairs),
                          ('{"user_id": "u2"}', good_pairs + "1.5,E,D,\n"), ('{"user_id": "u2"}', good_pairs + "7,B,A,\n")):
        (exports / "p.json").write_text(profile)
        pairs.write_text(pair)
        with pytest.raises(Exception):
            load_export_files(spark, str(exports), str(pairs), store)
        tables = StoredTables(spark, store)
        assert [r.user_id for r in tables.read("user_profiles").collect()] == ["u1"]
        assert tables.read("cooccurrence").count() == 1
