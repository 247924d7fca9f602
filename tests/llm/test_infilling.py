"""Fill-in-the-middle texts against slices of Python strings."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from basketry.llm.infilling import BLOCK, Markers, fill_in_middle, restore_text

# Made-up texts: none, empty, of several scripts, longer than a block, and holding markers.
TEXTS = [None, "", "x", "ab", "é\r\n𝄞́ $1 \\2 ", "𝄞" * (2 * BLOCK), "line\n" * 60_000, "a<P>b", "<", "<S",
         "<" * 50, "x<M>", *(f"text {n} ends <" for n in range(60))]


def expected(doc_id, text, markers=("<P>", "<S>", "<M>")):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    if not text or any(m in text for m in markers) or draw[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    first, last = sorted(d % (len(text) + 1) for d in draw[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    p, s, m = markers
    if draw[3] % 100 < 20:
        return len(text), "spm", first, last - first, s + suffix + p + prefix + m + middle
    return len(text), "psm", first, last - first, p + prefix + s + suffix + m + middle


def test_texts_are_cut_and_restored(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept"), (3, "ab", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").withColumn("first", F.lit(1))
    for markers in (Markers(), Markers("[$1]", "\\s", "^m")):
        cut = fill_in_middle(docs, markers=markers)
        assert cut.columns == ["doc_id", "text", "first", "n", "form", "prefix_chars", "middle_chars", "infilling"]
        held = cut.withColumn("again", restore_text(F.col("infilling"), F.col("form"), markers)).collect()
        names = (markers.prefix, markers.suffix, markers.middle)
        assert sorted(map(str, ((r.doc_id, *r[3:8]) for r in held))) == sorted(
            str((i, *expected(i, t, names))) for i, t, _ in rows)
        assert all(r.again == (r.text or "") for r in held)
        assert {r.form for r in held} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
