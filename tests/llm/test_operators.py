"""The training-data operators against brute force, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from basketry.llm import (mixing, near_duplicates, neighbours, packing, quality, repeats, sharding,
                          toxicity, url_rules, warc)
from basketry.llm.words import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose of few words, copies, edited copies, shared passages and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{n}" for n in range(400)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    rows = [prose(pick.randint(1, 300)) for _ in range(60)]
    passage = prose(60)
    rows += [rows[3], rows[3], f"{prose(20)}\n{passage} {prose(9)}", f"{passage}\t{prose(30)}"]
    edited = rows[5].split()
    for at in range(0, len(edited), 40):
        edited[at] = "changed"
    rows += [" ".join(edited), None, "", " \n", "é", "a b", "A B", "x " * 300, "\x1cq r it's <|endoftext|>",
             "#* one | two\n#* one | two\n \n#* one | two", prose(9000)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, i) for i, t in texts],
                                 "doc_id long, text string, source string, score long").repartition(3)


def test_repeats_match_windows(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), [w for at, w in enumerate(words) if at not in gone])
    for frequent in (50_000, 1):
        got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or ""))
               for r in repeats.remove_repeats(docs, frequent=frequent).collect()}
        assert got == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_one_passage_in_every_text(spark):
    # Made-up texts: a shared passage amid words of their own, one text in each batch.
    passage = " ".join(f"p{n}" for n in range(40))
    rows = [(i, f"{' '.join(f'a{i}x{n}' for n in range(30))} {passage} b{i}")
            for i in random.Random(1).sample(range(50), 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 1)
    try:
        got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs, frequent=1).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {i: 40 * (i > 0) for i in range(50)}


def test_texts_with_missing_or_shared_ids_are_told_apart(spark):
    words = [f"w{n}" for n in range(400)]
    alone, passage = " ".join(words[:100]), " ".join(words[100:130])
    # Made-up rows: only `passage` occurs in two texts, and one row is repeated.
    held = [alone, f"{passage} {' '.join(words[130:160])}", f"{' '.join(words[160:260])} {passage}"]
    for i in (None, 7):
        rows = [(i, t) for t in [*held, alone]] + [(1, " ".join(words[260:]))]
        got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(r.n_words for r in got) == [60, 100, 100, 130, 140]
        assert sorted(r.n_removed for r in got) == [0, 0, 0, 0, 30]
        left = collections.Counter(w for r in got for w in r.text.split())
        assert set(left) == set(words)
        assert all(n == 1 + (w in words[:100]) for w, n in left.items())


def test_near_duplicates_leave_one_row_of_each_group(spark, docs, texts):
    groups = near_duplicates.near_duplicate_components(docs, width=2).where("kept")
    kept = near_duplicates.drop_near_duplicates(docs, width=2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in groups.collect())
    # Made-up rows: repeated ones, copies without an id, and two texts under one id.
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "e f g"), (None, "e f g"),
            (6, "h i j"), (6, "k l m"), (8, ""), (8, ""), (None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in near_duplicates.drop_near_duplicates(data, width=2).collect()]
    assert sorted(got, key=str) == sorted(
        [(5, "a b c d"), (None, "e f g"), (6, "h i j"), (6, "k l m"), (8, ""), (None, None)], key=str)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicate_components(docs, width=2).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_quality_statistics(docs, texts):
    got = {r.doc_id: r for r in quality.text_statistics(docs).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        phrases = list(zip(words, words[1:], words[2:]))
        count = collections.Counter(phrases)
        covered = {at + k for at, p in enumerate(phrases) if count[p] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines,
                got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_order_keeps_verdicts(docs):
    rows = quality.text_statistics(docs)
    ordered = quality.order_rules(rows, quality.TEXT_RULES)
    assert set(ordered) == set(quality.TEXT_RULES)
    kept = [rows.where(quality.cascade(list(rules)).isNull()).count()
            for rules in (ordered, quality.TEXT_RULES)]
    assert kept[0] == kept[1]


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in rows}
    want = {}
    for i, text in texts:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            held = np.array(ids[at:at + 512], dtype="<u4")
            want[i, piece] = (at, len(held), zlib.crc32(held.tobytes()), held.tolist())
    assert got == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == [0, *itertools.accumulate(n for _, n in sorted(held))][:-1]
        assert sum(n for _, n in held) <= 512


def test_packing_fills_sequences(spark, monkeypatch):
    # Made-up short texts; small groups leave many part-empty sequences to pack again.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('ab ', cast(5 + id % 25 as int)) text").repartition(3)
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 8)
    rows = packing.pack_documents(docs, path, capacity=512).drop("ids").collect()
    assert len(rows) == 3000
    sequences = collections.defaultdict(int)
    for r in rows:
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= 1.03 * sum(sequences.values()) / 512 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_ids_of_combining_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    # The first two have an order among marks only since recent Unicode versions.
    for word in ("a\u09fe\u0320", "\u0c3c\u0323b", "e\u0301", "\u1e69", "s\u0307\u0323", "\uac01", "\u1100\u1161"):
        assert tokenizer.encode_word(word) == tokenizer.whole.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, np.array([100.0, 3, 10_000]), np.ones(3), rule)
    for own in np.unique(sequence):
        held = lengths[sequence == own]
        assert held.sum() <= 100 and len(held) <= 3 and (held ** 2).sum() <= 10_000


def test_minimax_cuts_are_optimal():
    pick = random.Random(2)
    for _ in range(100):
        sizes = np.array([pick.randint(0, 9) for _ in range(pick.randint(1, 9))])
        shards = pick.randint(1, 4)
        largest = lambda cuts: max(int(p.sum()) for p in np.split(sizes, sorted(cuts)))
        best = min(largest(c) for c in itertools.product(range(len(sizes) + 1), repeat=shards - 1))
        assert largest(sharding.minimax_cuts(sizes, shards)) == best


def test_shards_keep_copies_together(docs, texts):
    rows = sharding.shard_by_size(docs, 5).collect()
    assert len(rows) == len(texts)
    slots, places = collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[dict(texts)[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs.withColumn("size", word_count("text"))).collect()
    held = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        held[r.source].append(r)
    total = sum(r.size for r in rows)
    assert sum(h[0].target for h in held.values()) == pytest.approx(1.5 * total)
    for own in held.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)


def test_url_rules(spark):
    rules = tuple(url_rules.UrlRule(*r) for r in (
        ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "a.org/x*z/")))
    # Made-up addresses.
    want = {"HTTP://WWW.Example.COM/en/x?y": ("allow", "www.example.com/en/"),
            "https://b.example.com/en/": ("block", "example.com/en/"), "http://badexample.com/en/": ("allow", "com/"),
            "http://com": ("allow", None), "http://a.org/x1/yz/": ("block", "a.org/x*z/"),
            "no address": ("allow", None), None: ("allow", None)}
    pages = spark.createDataFrame([(u, 1) for u in want] * 2, "url string, rule int")
    rows = url_rules.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(want)
    assert {r.url: (r.verdict, r.rule) for r in rows} == want


def test_archives_round_trip(spark, tmp_path):
    # Made-up payloads; some hold what looks like a record.
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    payloads = [None, "", "y" * 200, "y" * 200, f"q {fake}", f"\r\n\r\n{fake}WARC/", "é\r\n\r\r\n", "y" * 200]
    pages = spark.createDataFrame([(i, f"u{i}\r\nX: y", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string").coalesce(2)
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {int(r.headers["warc-record-id"][10:-1]): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert sorted(got) == list(range(len(payloads)))
    for i, payload in enumerate(payloads):
        copy = i in (3, 7)
        assert got[i].headers["warc-type"] == ("revisit" if copy else "response")
        assert bytes(got[i].payload) == (b"" if copy else (payload or "").encode())
        assert got[i].payload_digest == hashlib.sha256(bytes(got[i].payload)).hexdigest()


@pytest.mark.parametrize("keep_payload", [True, False])
def test_archives_keep_records_whose_url_holds_the_magic(spark, tmp_path, keep_payload):
    # Made-up addresses.
    urls = ["http://a/", "http://a/WARC/", "http://a/WARC/1.1", "http://a/WARC/1.WARC/x?é", "http://b/"]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {r.headers["warc-target-uri"]: r for r in
           warc.read_archives(spark, str(tmp_path / "w"), keep_payload).collect()}
    assert sorted(got) == sorted(urls)
    for i, url in enumerate(urls):
        body = f"page {i}".encode()
        assert got[url].payload_digest == hashlib.sha256(body).hexdigest()
        assert got[url].payload == (body if keep_payload else None)


def test_broken_archives_are_refused(spark, tmp_path):
    # Made-up records; the second states a wrong length.
    record = "WARC/1.1\r\nContent-Length: {}\r\n\r\nabc\r\n\r\n"
    (tmp_path / "a.warc").write_bytes("".join(map(record.format, (3, 2, 3))).encode())
    with pytest.raises(ValueError, match="a.warc"):
        warc.read_archives(spark, str(tmp_path / "a.warc"))


def test_neighbours_recall(spark):
    points = np.random.default_rng(3).normal(size=(700, 16)).round(6)
    points[600:] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    index = neighbours.build_index(vectors, keep=11, shard_vectors=250)
    found = collections.defaultdict(list)
    for r in neighbours.search_index(index, vectors.where("vec_id % 100 = 0"), 10).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in (q for q in found if q != 900):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits += len(set(np.argsort(far, kind="stable")[:10]) & set(found[query]))
    assert len(found) == 7 and hits >= 0.9 * 70


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(4)
    # Made-up texts; "vile..." words stand for toxic ones.
    prose = lambda bad: " ".join(pick.choices([f"w{n}" for n in range(200)], k=50)
                                 + [f"vile{pick.randint(0, 9)}" for _ in range(3 * bad)])
    rows = [(i, prose(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)] + [(9001, None, None), (9002, "", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.learned_scores(data.select("doc_id", "text"), data.select("doc_id", "toxic"), "doc_id % 3 <> 1")
    truth = {i: t for i, _, t in rows}
    held = [(r.score >= 0.7) == bool(truth[r.doc_id]) for r in scored.collect() if r.doc_id % 3 == 1]
    assert sum(held) >= 0.95 * len(held)


def test_toxicity_needs_unlabelled_texts(spark):
    toxic = spark.createDataFrame([("vile words",)], "text string")  # made up
    with pytest.raises(ValueError, match="unlabelled"):
        toxicity.train(toxic, toxic.limit(0), 0.1)


def test_neighbours_meet_shards_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(neighbours, "TASK_BLOCKS", 2)
    random = np.random.default_rng(2)
    points = random.normal(size=(600, 8))
    vectors = spark.createDataFrame([(n, p.tolist()) for n, p in enumerate(points)],
                                    "vec_id long, embedding array<double>")
    found = neighbours.search_index(neighbours.build_index(vectors, 4, shard_vectors=100),
                                    vectors.where("vec_id % 5 = 0"), 3)
    got = collections.defaultdict(set)
    for row in found.collect():
        got[row.query_id].add(row.vec_id)
    far = ((points[::5, None] - points) ** 2).sum(axis=2)
    want = {5 * n: set(np.argsort(row)[1:4].tolist()) for n, row in enumerate(far)}
    assert set(got) == set(want) and all(len(near) == 3 for near in got.values())
    assert sum(len(got[q] & want[q]) for q in want) >= 0.98 * 3 * len(want)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    # Made-up texts: half shout, so both rules reject the same rows.
    docs = spark.createDataFrame([(n, ("LOUD " if n % 2 else "calm ") * 300) for n in range(300)],
                                 "doc_id long, text string")
    cheap = quality.Rule("z_cheap", "doc_id % 2 = 1")
    slow = quality.Rule("a_slow", "regexp_count(text, '[A-Z]') > 0.5 * word_chars")
    never = quality.Rule("never", "n_words < 0")
    for _ in range(2):
        assert quality.order_rules(docs, (never, slow, cheap)) == [cheap, slow, never]
    assert quality.order_rules(docs.limit(0), (slow, cheap)) == [slow, cheap]
