"""Repeated passages, found with suffix trees over prefix-partitioned suffixes.

A passage counts as repeated if its words, at least ``width`` of them, also start
at an earlier place: in a document with a smaller id, or earlier in the same one.
Different texts under one id are different documents, in the order of a hash.

Indexing every suffix of a corpus would ship each word ``width`` times. Instead,
every window of ``width`` words is filed under its anchor, the phrase of a few
words in it with the least hash, so neighbouring windows mostly share one and
travel as one run of words:

1. Anchors that occur once in the corpus cannot start a repeat and are dropped.
2. The suffixes around the others are partitioned by the anchor's words; very
   frequent ones by their whole first ``width`` words, so that groups stay small
   enough for memory. What is repeated within one batch is settled there, and a
   task remembers the earliest place of frequent ones: a passage that a third of
   all documents share is shipped a few times per task, not once per document.
3. Each group sorts its suffixes into the order of their tree's leaves. Leaves
   below an internal node of depth ``width`` share that many words; all but the
   earliest are repeats. Neighbouring ones join into maximal spans.

Defined cases: a NULL text has no words; ids have to be integers, a NULL id comes
last; repeated rows are the same place, so they do not remove each other; an
empty table gives no rows; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import staged
from basketry.llm.words import WordReader, Words, mix64, slices

ANCHOR_WORDS = 6
FREQUENT = 50_000
# Frequent windows whose earliest place a task remembers between batches.
REMEMBERED = 200_000
GROUP_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
NO_ID = np.iinfo(np.int64).max
PLACE = np.uint64((1 << 20) - 1)

SPANS = "array<struct<begin:int,end:int>>"


def phrase_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for the ``width`` words from each position on, by doubling."""
    total, done, block, size = None, 0, codes, 1
    while True:
        if width & size:
            if total is None:
                total = block
            else:
                ahead = block[done:]
                total = mix64(total[:len(ahead)] * np.uint64(0x9E3779B97F4A7C15) + ahead)
            done += size
        if done == width:
            return total[:max(len(codes) - width + 1, 0)]
        ahead = block[size:]
        block = mix64(block[:len(ahead)] * np.uint64(0xC2B2AE3D27D4EB4F) + ahead)
        size *= 2


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest < len(values) else values[:0]


def runs(at: np.ndarray, *routes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive positions with the same routes begin, and their lengths."""
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = np.diff(at) != 1
    for route in routes:
        fresh[1:] |= route[1:] != route[:-1]
    begins = np.flatnonzero(fresh)
    return begins, np.diff(np.append(begins, len(at)))


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``begin, begin + 1, ...`` of the given lengths."""
    ends = np.cumsum(counts)
    return np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _key(id_col: str, text_col: str) -> list[Column]:
    """``doc, text_hash``: ids order documents, but only both together name one."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("doc"),
            F.xxhash64(text_col).alias("text_hash")]


def _word_docs(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """``doc, text_hash, begin, windows, anchor``: runs of windows that share an anchor."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for part in (s for batch in batches for s in slices(batch)):
            words = reader.read(part["text"])
            doc = _word_docs(words)
            phrase = phrase_hashes(words.codes, min(ANCHOR_WORDS, width))
            # Low bits tell places apart: a phrase met twice makes two runs.
            place = np.arange(len(phrase), dtype=np.uint64) & PLACE
            anchor = least_of_next(phrase & ~PLACE | place, width - min(ANCHOR_WORDS, width) + 1)
            at = np.flatnonzero(words.first[1:][doc[:len(anchor)]] - np.arange(len(anchor)) >= width)
            first, count = runs(at, anchor[at])
            at = at[first]
            yield pa.RecordBatch.from_arrays(
                [part["doc"].take(pa.array(doc[at])), part["text_hash"].take(pa.array(doc[at])),
                 pa.array((at - words.first[doc[at]]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array((anchor[at] & ~PLACE).view(np.int64))],
                ["doc", "text_hash", "begin", "windows", "anchor"])

    return docs.mapInArrow(find, "doc long, text_hash long, begin int, windows int, anchor long")


def _compressed(docs: DataFrame) -> DataFrame:
    """Texts as ``held``, the form in which they travel to the places found in them."""
    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            held = [None if t is None else codec.compress(t) for t in
                    batch["text"].cast(pa.binary()).to_pylist()]
            yield batch.drop_columns(["text"]).append_column("held", pa.array(held, pa.binary()))

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(press, ", ".join([*kept, "held binary"]))


def _texts(held: pa.Array) -> pa.Array:
    codec = zstandard.ZstdDecompressor()
    return pa.array([None if h is None else codec.decompress(h) for h in held.to_pylist()],
                    pa.binary()).cast(pa.string())


def _suffixes(marked: DataFrame, width: int, groups: int) -> DataFrame:
    """Runs of suffixes with their words, packed by group; settled ones without words."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, codec = WordReader(), zstandard.ZstdCompressor(level=1)
        nothing = [np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3]
        earliest = nothing
        for batch in batches:
            batch = batch.append_column("text", _texts(batch["held"]))
            for part in slices(batch, limit=BATCH_BYTES):
                words = reader.read(part["text"])
                marks = part["marks"].flatten()
                doc = np.repeat(np.arange(part.num_rows),
                                pa.compute.list_value_length(part["marks"]).to_numpy())
                begin, count, anchor = (marks.field(n).to_numpy(zero_copy_only=False)
                                        for n in ("begin", "windows", "anchor"))
                frequent = marks.field("frequent").to_numpy(zero_copy_only=False)
                at = spread(words.first[doc] + begin, count.astype(np.int64))
                whole = phrase_hashes(words.codes, width)[at]
                route = np.where(np.repeat(frequent, count), whole,
                                 np.repeat(anchor.view(np.uint64), count))
                owner = np.repeat(doc, count)
                ids, hashes = (part[n].to_numpy()[owner] for n in ("doc", "text_hash"))
                place = at - words.first[owner]

                # Settle repeats of what this task has seen; the earliest travels on.
                met = [np.concatenate(both) for both in zip(earliest, (whole, ids, hashes, place))]
                order = np.lexsort(met[::-1])
                later = np.zeros(len(order), dtype=bool)
                later[order] = _later(met[0][order][:, None], *(column[order] for column in met[1:]))
                known = len(earliest[0])
                settled = later[known:]
                keep = ~later & np.append(np.ones(known, dtype=bool), np.repeat(frequent, count))
                earliest = [column[keep] for column in met] if keep.sum() <= REMEMBERED else nothing
                for kind in (True, False):
                    held = np.flatnonzero(settled == kind)
                    held = held[np.argsort(at[held], kind="stable")]
                    first, length = runs(at[held], route[held] * np.uint64(not kind))
                    if not len(first):
                        continue
                    lead = held[first]
                    group = (mix64(route[lead] if not kind else ids[lead].astype(np.uint64))
                             % np.uint64(groups)).astype(np.int32)
                    by_group = np.argsort(group, kind="stable")
                    edges = np.flatnonzero(np.diff(group[by_group], prepend=-1))
                    rows = []
                    for pick in np.split(by_group, edges[1:]):
                        codes = b"" if kind else (words.codes[spread(
                            at[lead[pick]], length[pick] + width - 1)] >> np.uint64(32)).astype(">u4")
                        rows.append((int(group[pick[0]]), *(codec.compress(x) for x in (
                            ids[lead[pick]], hashes[lead[pick]], place[lead[pick]].astype(np.int32),
                            length[pick].astype(np.int32), codes))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                        ["group", "ids", "hashes", "places", "lengths", "codes"])

    return marked.mapInArrow(
        gather, "group int, ids binary, hashes binary, places binary, lengths binary, codes binary")


def _later(leaves: np.ndarray, ids: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which sorted leaves share all their words with one at an earlier place."""
    if not len(leaves):
        return np.zeros(0, dtype=bool)
    node = np.ones(len(leaves), dtype=bool)
    node[1:] = (leaves[1:] != leaves[:-1]).any(axis=1)
    first = np.flatnonzero(node)[np.cumsum(node) - 1]
    return (ids != ids[first]) | (hashes != hashes[first]) | (places != places[first])


def _subtree_repeats(group: pa.Table, width: int) -> pa.Table:
    """``doc, text_hash, begin, end`` of what one group of suffixes repeats."""
    codec = zstandard.ZstdDecompressor()
    found: list[tuple[np.ndarray, ...]] = []
    ids, hashes, places, leaves = [], [], [], []
    for row in group.select(["ids", "hashes", "places", "lengths", "codes"]).to_pylist():
        doc, text_hash, place, length, codes = (
            np.frombuffer(codec.decompress(row[name]), dtype=kind)
            for name, kind in (("ids", np.int64), ("hashes", np.int64), ("places", np.int32),
                               ("lengths", np.int32), ("codes", ">u4")))
        if not len(codes):
            found.append((doc, text_hash, place, place + length + width - 1))
            continue
        length = length.astype(np.int64)
        begins = np.cumsum(length + width - 1) - (length + width - 1)
        leaves.append(np.lib.stride_tricks.sliding_window_view(codes, width)[spread(begins, length)])
        ids.append(np.repeat(doc, length))
        hashes.append(np.repeat(text_hash, length))
        places.append(spread(place.astype(np.int64), length))
    if leaves:
        leaves, ids, hashes, places = map(np.concatenate, (leaves, ids, hashes, places))
        early = np.lexsort((places, hashes, ids))
        leaves, ids, hashes, places = leaves[early], ids[early], hashes[early], places[early]
        # Big-endian words compare as bytes in the order of the tree's leaves.
        order = np.argsort(leaves.view(f"V{4 * width}").ravel(), kind="stable")
        later = np.zeros(len(order), dtype=bool)
        later[order] = _later(leaves[order], ids[order], hashes[order], places[order])
        ids, hashes, places = ids[later], hashes[later], places[later]
        first, length = runs(places, ids, hashes)
        found.append((ids[first], hashes[first], places[first], places[first] + length + width - 1))
    doc, text_hash, begin, end = map(np.concatenate, zip(*found))
    return pa.table({"doc": pa.array(doc, pa.int64()), "text_hash": pa.array(text_hash, pa.int64()),
                     "begin": pa.array(begin.astype(np.int32)), "end": pa.array(end.astype(np.int32))})


def repeated_spans(docs: DataFrame, width: int = 20, frequent: int = FREQUENT) -> DataFrame:
    """``doc, text_hash, spans``: the word ranges of each document that repeat earlier words.

    ``docs`` holds ``doc_id, text``; only documents with repeats have a row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 1
    docs = docs.select(*_key("doc_id", "text"), "text")
    anchors = _anchors(docs, width)
    # Written first: only a join of two plain shuffles lets Spark split a hot anchor.
    shared = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                    .select("anchor", (F.col("n") > frequent).alias("frequent")), "shared-anchors")
    marks = (anchors.join(shared, "anchor").groupBy("doc", "text_hash")
             .agg(F.collect_list(F.struct("begin", "windows", "anchor", "frequent")).alias("marks")))
    marked = _compressed(docs).join(marks, ["doc", "text_hash"])
    return (_suffixes(marked, width, groups).groupBy("group")
            .applyInArrow(lambda group: _subtree_repeats(group, width),
                          "doc long, text_hash long, begin int, end int")
            .groupBy("doc", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, width: int = 20, frequent: int = FREQUENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without repeated passages, and ``n_words, n_removed`` of each.

    A text keeps its layout around what is cut; one without repeats is unchanged.
    """
    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = repeated_spans(kept, width, frequent)
    added = {text_col, "n_words", "n_removed"}
    others = [c for c in docs.columns if c not in added]
    packed = _compressed(docs.select(F.struct(*[docs[c] for c in others]).alias("row"),
                                     *_key(id_col, text_col), docs[text_col].alias("text")))
    joined = packed.join(spans, ["doc", "text_hash"], "left").select("row", "held", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for part in (
                s for batch in batches
                for s in slices(batch.append_column("text", _texts(batch["held"])))):
            words = reader.read(part["text"])
            texts = part["text"].to_pylist()
            count = np.diff(words.first)
            removed = np.zeros(part.num_rows, dtype=np.int64)
            for doc, spans in enumerate(part["spans"].to_pylist()):
                if not spans:
                    continue
                gone = np.zeros(count[doc] + 1, dtype=np.int64)
                for span in spans:
                    gone[min(span["begin"], count[doc])] += 1
                    gone[min(span["end"], count[doc])] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                removed[doc] = gone.sum()
                change = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                text = texts[doc].encode()
                at = np.append(words.starts[words.first[doc]:words.first[doc + 1]], -1)
                # Byte positions within this text.
                at = at - (words.starts[words.first[doc]] - len(text) + len(text.lstrip(b" \t\n\v\f\r")))
                at[-1] = len(text)
                pieces, last = [], 0
                for begin, end in change.reshape(-1, 2):
                    pieces.append(text[last:at[begin]])
                    last = at[end]
                texts[doc] = b"".join([*pieces, text[last:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array(texts, pa.string()), pa.array(count.astype(np.int64)),
                 pa.array(removed)], ["row", "text", "n_words", "n_removed"])

    schema = f"row {joined.schema['row'].dataType.simpleString()}, text string, n_words long, n_removed long"
    done = joined.mapInArrow(cut, schema)
    order = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
             for c in docs.columns if c not in added or c == text_col]
    return done.select(*order, "n_words", "n_removed")
