"""Fingerprints and the links between them against plain loops over all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pytest
import xxhash

from basketry.llm import fingerprints


def components(codes, most=3):
    """The smallest member that each code reaches over close codes."""
    codes = sorted(set(codes))
    label = {c: c for c in codes}
    for a, b in itertools.combinations(codes, 2):
        if (a ^ b).bit_count() <= most and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {c: low if held == high else held for c, held in label.items()}
    return label


def plain_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def some_codes():
    """Random codes, chains of single changes, and a crowd that differs in every fourth bit of one half only."""
    pick = random.Random(8)
    codes = [pick.getrandbits(64) for _ in range(150)] + [0, (1 << 64) - 1, 1 << 63]
    for start in codes[:20]:
        for _ in range(6):
            for bit in pick.sample(range(64), pick.choice((1, 3, 4))):
                start ^= 1 << bit
            codes.append(start)
    return codes + [codes[30] ^ pick.getrandbits(64) & 0x11111111 for _ in range(120)]


# Small groups are dealt anew by more blocks.
@pytest.mark.parametrize("group_codes", [20_000, 60])
def test_close_codes_connect_what_all_pairs_connect(spark, group_codes):
    codes = some_codes()
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    table = spark.createDataFrame([(signed(c),) for c in sorted(set(codes))], "code long").repartition(3)
    pairs = [(r.a % (1 << 64), r.b % (1 << 64))
             for r in fingerprints.close_codes(table, group_codes=group_codes).collect()]
    want = components(codes)
    label = {c: c for c in want}
    for a, b in pairs:
        assert want[a] == want[b]
        low, high = sorted((label[a], label[b]))
        label = {c: low if held == high else held for c, held in label.items()}
    assert label == want


def test_documents_follow_their_fingerprints(spark):
    pick = random.Random(3)
    prose = lambda n: " ".join(pick.choices([f"w{k}" for k in range(300)], k=n))
    texts = [prose(pick.randint(1, 400)) for _ in range(40)]
    texts += [f"{t} once more" for t in texts[:20]] + [texts[0].upper(), texts[1].replace(" ", "\r\n")]
    texts += [None, "", " \t", "é", "a b", "a \x1c b \x85 c", "x " * 300]
    rows = [(i, t) for i, t in enumerate(texts, 5)] + [(None, texts[2]), (None, "alone here it stands"), (7, texts[2])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, code int").repartition(3)
    got = fingerprints.fingerprint_components(docs, width=3).collect()
    codes = [plain_fingerprint(t, 3) for _, t in rows]
    label = components(codes)
    first = {}
    for (i, _), code in zip(rows, codes):
        if i is not None:
            first[label[code]] = min(i, first.get(label[code], i))
    assert sorted((str(r.doc_id), r.code % (1 << 64), str(r.component_id)) for r in got) == sorted(
        (str(i), code, str(first.get(label[code]))) for (i, _), code in zip(rows, codes))
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{n % 91}" for n in range(1000))
    whole = fingerprints.simhash(text, 3, 42)
    monkeypatch.setattr(fingerprints, "BLOCK_WORDS", 7)
    assert fingerprints.simhash(text, 3, 42) == whole
    assert whole % (1 << 64) == plain_fingerprint(text, 3)
