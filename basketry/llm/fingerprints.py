"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of the
document's word shingles set it, so similar texts differ in few bits. All pairs
of fingerprints that differ in at most a few bits are found as follows:

- The bits are cut into blocks, one more than bits may differ. Two linked
  fingerprints agree in at least one whole block, so each fingerprint goes to one
  group for each block. Groups with too many members are dealt anew by more and
  smaller blocks, of which linked fingerprints agree in several at once: such
  groups are much smaller, and still no link can be missed.
- A group is an index: its fingerprints are sorted by Gray rank, which puts those
  with equal bit patterns side by side. The bits that a run of them shares are
  factored out into a node above, level by level.
- A search adds up the differences to the shared bits on its way down and leaves
  out a whole run once they are too many, or once it is known to be connected.

Only distinct fingerprints are compared, and groups give out who is connected with
whom, never all pairs.

Defined cases: a text with fewer words than a shingle is one shingle; NULL and
wordless texts have the fingerprint zero and are linked like others; repeated rows
are copies; documents with a NULL id get the component of their fingerprint; an
empty table gives no rows; further columns are ignored, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import staged
from basketry.operators.graph import connected_components

BITS = 64
FANOUT = 8
GROUP_CODES = 20_000
# Codes searched together in a task, queries between updates, and pairs looked at at once.
BUFFER_CODES = 1 << 17
BLOCK_QUERIES = 1 << 13
PIECE = 1 << 18
# Words hashed at once, to bound memory on very long texts.
BLOCK_WORDS = 1 << 16


def simhash(text: str | None, width: int, seed: int) -> int:
    """The fingerprint of a text; A-Z count as a-z."""
    words = (text or "").encode().lower().split()
    last = max(len(words) - width + 1, min(len(words), 1))
    ones = np.zeros(BITS, dtype=np.int64)
    for begin in range(0, last, BLOCK_WORDS):
        held = words[begin:min(begin + BLOCK_WORDS, last) + width - 1]
        shingles = zip(*(held[k:] for k in range(min(width, len(words)))))
        codes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), dtype="<u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, code``: the fingerprint of each ``text`` as a signed 64-bit number."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(text.as_py(), width, seed) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.int64())],
                                             ["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of some groups, searched for each other."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        self.codes, groups = codes[order], groups[order]
        count = len(codes)
        begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        place = np.arange(count) - np.repeat(begins, np.diff(np.append(begins, count)))
        # Levels from the fingerprints themselves up to one node for each group.
        self.starts, shared = [np.arange(count)], [np.full(count, ~np.uint64(0))]
        self.patterns, run = [self.codes], FANOUT
        while len(self.starts[-1]) > len(begins):
            starts = np.flatnonzero(place % run == 0)
            every, some = (f.reduceat(self.codes, starts) for f in (np.bitwise_and, np.bitwise_or))
            self.starts.append(starts)
            self.patterns.append(every)
            shared.append(~(every ^ some))
            run *= FANOUT
        # A node holds the bits that its codes share and the node above does not.
        self.children, self.own = [], shared
        for level in range(len(shared) - 1):
            first = np.searchsorted(self.starts[level], self.starts[level + 1])
            self.children.append((first, np.diff(np.append(first, len(self.starts[level])))))
            self.own[level] = shared[level] & ~np.repeat(shared[level + 1], self.children[-1][1])
        self.ends = [np.append(starts[1:], count) for starts in self.starts]
        self.label = np.arange(count)

    def connect(self, most: int) -> np.ndarray:
        """For each code the first one connected with it over at most ``most`` different bits."""
        top = len(self.starts) - 1
        for begin in range(0, len(self.codes), BLOCK_QUERIES):
            query = np.arange(begin, min(begin + BLOCK_QUERIES, len(self.codes)))
            low = [np.minimum.reduceat(self.label, starts) for starts in self.starts]
            high = [np.maximum.reduceat(self.label, starts) for starts in self.starts]
            node = np.searchsorted(self.starts[top], query, side="right") - 1
            open_ = [(top, query, node, np.zeros(len(query), dtype=np.uint8))]
            while open_:
                level, query, node, apart = open_.pop()
                if len(query) > PIECE:
                    open_ += [(level, query[s], node[s], apart[s])
                              for s in (slice(PIECE), slice(PIECE, None))]
                    continue
                apart = apart + np.bitwise_count(
                    (self.codes[query] ^ self.patterns[level][node]) & self.own[level][node])
                mine = self.label[query]
                known = (low[level][node] == mine) & (high[level][node] == mine)
                go = np.flatnonzero((apart <= most) & (self.ends[level][node] > query + 1) & ~known)
                query, node, apart = query[go], node[go], apart[go]
                if level:
                    first, size = (x[node] for x in self.children[level - 1])
                    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    open_.append((level - 1, np.repeat(query, size), np.repeat(first, size) + within,
                                  np.repeat(apart, size)))
                elif len(query):
                    self._join(query, node)
        return self.label

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            if (x == y).all():
                return
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (self.label != (further := self.label[self.label])).any():
                self.label = further


def _connected(keyed: DataFrame, most: int) -> DataFrame:
    """Pairs ``a, b`` that connect the close codes of each ``key``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
            index = GrayIndex(codes.view(np.uint64), keys)
            centre = index.connect(most)
            found = np.flatnonzero(centre != np.arange(len(centre)))
            ends = (index.codes[found], index.codes[centre[found]])
            return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["a", "b"])

        codes = keys = np.empty(0, dtype=np.int64)
        for batch in batches:
            codes, keys = (np.append(x, batch[n].to_numpy()) for x, n in ((codes, "code"), (keys, "key")))
            if len(codes) >= BUFFER_CODES:
                # The last group may go on in the next batch.
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield linked(codes[:whole], keys[:whole])
                codes, keys = codes[whole:], keys[whole:]
        if len(codes):
            yield linked(codes, keys)

    return (keyed.select("key", "code").repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, "a long, b long"))


def close_codes(codes: DataFrame, most: int = 3, group_codes: int = GROUP_CODES) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct ``code`` values at most ``most`` bits apart.

    Whoever can be reached over such links can be reached over the pairs given out.
    """
    pairs, blocks = None, most + 1
    while True:
        edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
        block = [(1 << end) - (1 << begin) for begin, end in zip(edges, edges[1:])]
        masks = [sum(agreed) for agreed in combinations(block, blocks - most)]
        signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
        # Should two keys have the same hash, their codes are compared too: no harm.
        keys = F.array(*[F.xxhash64(F.lit(k), F.col("code").bitwiseAND(F.lit(mask)))
                         for k, mask in enumerate(signed)])
        keyed = codes.select("code", F.explode(keys).alias("key"))
        large = staged(keyed.groupBy("key").count().where(F.col("count") > group_codes).select("key"),
                       "large-groups")
        done = large.isEmpty()
        found = staged(_connected(keyed if done else keyed.join(large, "key", "left_anti"), most),
                       "close-fingerprints")
        pairs = found if pairs is None else pairs.unionByName(found)
        if done:
            return pairs
        codes = staged(keyed.join(large, "key", "left_semi").select("code").distinct(), "crowded-codes")
        blocks += 1


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = 5, most: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id, code, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached over fingerprints with
    at most ``most`` different bits.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(fingerprints(docs, width, seed), "fingerprints")
    codes = staged(signed.groupBy("code").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
                   "distinct-fingerprints")
    found = connected_components(close_codes(codes.select("code"), most), "a", "b")
    placed = staged(codes.join(found, codes["code"] == found["node"], "left").select(
        "code", "first", "copies", F.coalesce("component_id", "code").alias("component")), "components")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = staged(placed.join(smallest, "component").select("code", "copies", "component_id"),
                   "named-fingerprints")

    # A fingerprint with a thousandth of all documents is joined apart from the
    # others. There are a thousand of these at most, few enough to broadcast.
    share = signed.count() / 1000
    common = F.broadcast(named.where(F.col("copies") >= share).drop("copies"))
    return signed.join(common, "code").unionByName(
        signed.join(common, "code", "left_anti").join(
            named.where(F.col("copies") < share).drop("copies"), "code")).select(
        "doc_id", "code", "component_id")
