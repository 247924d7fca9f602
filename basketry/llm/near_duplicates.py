"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its distinct word shingles. Two random permutations make
the whole signature: the first scatters the shingles, the second is shifted
circularly by one place for each further coordinate. Documents that agree in a
band of coordinates are compared on their full sets; links are pairs whose
Jaccard similarity reaches the threshold, and components follow links.

Documents with equal sets form one class, represented by its smallest id, so
groups of copies never expand into pairs. In a bucket every class is first
compared with the bucket's centre only; pairs within the bucket that are
still in different components afterwards are compared too, so no pair that a
band proposes is left undecided.

Defined cases: NULL texts and texts without words have an empty set, are linked
with nothing and are their own component; texts with fewer words than a shingle
form one shingle; repeated rows count as copies; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import staged
from basketry.llm.words import WordReader, mix64, slices
from basketry.operators.graph import connected_components

UNIVERSE_BITS = 20
BLOCK_DOCS = 2000


def shingle_sets(texts: pa.Array, reader: WordReader, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of every text."""
    words = reader.read(texts)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        codes = words.codes[begin:end]
        last = max(len(codes) - width + 1, min(len(codes), 1))
        total = np.full(last, min(len(codes), width), dtype=np.uint64)
        for place in range(min(width, len(codes))):
            total = mix64(total * np.uint64(0x9E3779B97F4A7C15) + codes[place:place + last])
        yield np.unique(total)


class CirculantMinHash:
    """``size`` MinHash coordinates from two permutations of a hashed universe."""

    def __init__(self, size: int, seed: int = 7):
        places = 1 << UNIVERSE_BITS
        ring = np.random.default_rng(seed).permutation(places).astype(np.uint32)
        ring = np.append(ring, ring[:size])
        # Row s holds the second permutation's values from place s on: one value
        # for every shift.
        self.shifted = np.lib.stride_tricks.sliding_window_view(ring, size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        scattered = np.unique(mix64(shingles) >> np.uint64(64 - UNIVERSE_BITS))
        best = self.shifted[scattered[0]].copy()
        for begin in range(0, len(scattered), 512):
            np.minimum(best, self.shifted[scattered[begin:begin + 512]].min(axis=0), out=best)
        return best


def signatures(docs: DataFrame, width: int, lower: bool, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``: one key for each band."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, minhash = WordReader(lower), CirculantMinHash(bands * rows)
        band = np.arange(bands, dtype=np.uint64)
        for part in (s for batch in batches for s in slices(batch)):
            sizes, ids, keys = [], [], []
            for held in shingle_sets(part["text"], reader, width):
                sizes.append(len(held))
                if not len(held):
                    ids.append(None)
                    keys.append(None)
                    continue
                ids.append(xxhash.xxh3_128_digest(held.tobytes()))
                key = band + np.uint64(1)
                for column in minhash.signature(held).reshape(bands, rows).T:
                    key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + column)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(sign, f"doc_id {kind}, n_shingles long, set_id binary, bands array<long>")


def _full_sets(docs: DataFrame, width: int, lower: bool) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower)
        for part in (s for batch in batches for s in slices(batch)):
            held = [s.tobytes() for s in shingle_sets(part["text"], reader, width)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(held, pa.binary())],
                                             ["doc_id", "shingles"])

    return docs.mapInArrow(sets, f"doc_id {kind}, shingles binary")


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets have at least ``percent`` similarity."""
    kind = pairs.schema["a"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["set_a"], batch["set_b"]):
                x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
                y = np.frombuffer(y.as_buffer(), dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"set_{end}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def _links_around_centres(side: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one centre that lie in different components.

    Large groups are dealt over blocks, and a task compares two blocks: it counts
    common shingles through lists of the documents that hold each, and gives out
    links only.
    """
    split = (side.groupBy("centre").agg(F.count("*").alias("held"), F.min("component_id").alias("low"),
                                        F.max("component_id").alias("high")).where("low < high")
             .select("centre", F.ceil(F.col("held") / BLOCK_DOCS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (side.join(split, "centre").withColumn("block", block)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
             .join(sets, "doc_id").select("centre", "x", "y", "block", "doc_id", "component_id", "shingles"))
    kind = side.schema["doc_id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        ids, component = group["doc_id"].to_numpy(), group["component_id"].to_numpy()
        block, x, y = (group[name].to_numpy() for name in ("block", "x", "y"))
        held = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
        size = np.array([len(s) for s in held])
        _, shingle = np.unique(np.concatenate(held), return_inverse=True)
        holders = np.repeat(np.arange(len(held)), size)[np.argsort(shingle, kind="stable")]
        ends = np.cumsum(np.bincount(shingle))
        begins = np.append(0, ends[:-1])
        a, b = [], []
        largest = np.bincount(np.unique(component, return_inverse=True)[1]).argmax()
        main = component == np.unique(component)[largest]
        for doc, mine in enumerate(np.split(shingle, np.cumsum(size)[:-1])):
            if main[doc]:  # met from the other side
                continue
            both = np.bincount(np.concatenate([holders[begins[s]:ends[s]] for s in mine]),
                               minlength=len(held))
            linked = ((100 * both >= percent * (size + size[doc] - both)) & (component != component[doc])
                      & ((x == y) | (block != block[doc])))
            a += [ids[doc]] * int(linked.sum())
            b += ids[linked].tolist()
        return pa.table({"a": pa.array(a, group.schema.field("doc_id").type),
                         "b": pa.array(b, group.schema.field("doc_id").type)})

    return dealt.groupBy("centre", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              width: int = 5, percent: int = 80, lower: bool = True,
                              bands: int = 40, rows: int = 6) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id reachable over links. With 40 bands of 6
    coordinates a pair at similarity 0.8 escapes every band with a probability
    of 5 in a million, more similar ones less often still.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(signatures(docs, width, lower, bands, rows), "signatures")

    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first"))
    classes = classes.where("first is not null").select("first.*")
    bucket = Window.partitionBy("key")
    buckets = staged(classes.select("doc_id", "n_shingles", F.explode("bands").alias("key"))
                     .withColumn("held", F.count("*").over(bucket)).where("held > 1"), "buckets")
    # The original of many edited copies meets more documents than they do: it
    # makes the best centre, as all of them are linked to it.
    meets = buckets.groupBy("doc_id").agg(F.sum("held").alias("meets"))
    lead = F.max(F.struct("meets", F.struct("doc_id").alias("at"))).over(bucket)
    buckets = staged(buckets.join(meets, "doc_id").withColumn("centre", lead["at"]["doc_id"])
                     .select("doc_id", "n_shingles", "key", "centre"), "centred-buckets")
    met = buckets.select("doc_id").distinct()
    sets = staged(_full_sets(docs.join(met, "doc_id", "left_semi"), width, lower)
                  .dropDuplicates(["doc_id"]), "shingle-sets")

    stars = buckets.where("doc_id <> centre").select(
        F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    links = staged(verified_links(stars, sets, percent), "star-links")
    found = staged(connected_components(links, "a", "b"), "star-components")

    # What shares a centre but is not connected yet is compared with each other.
    side = (buckets.where("doc_id <> centre").select("centre", "doc_id").distinct()
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    more = staged(_links_around_centres(side, sets, percent), "side-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more), "a", "b")

    # Copies follow the first document of their class.
    first = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = first.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("set_id").alias("class"), F.coalesce("component_id", "first").alias("component"))
    return (signed.join(named, F.col("set_id") == F.col("class"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """One document of each group: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be NULL
    (those come last). Rows without words are copies only if they share an id.
    """
    rows = staged(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "numbered-documents")
    named = rows.select("row", F.col("doc")[id_col].alias("id"))
    found = near_duplicate_components(rows.select("row", F.col("doc")[text_col].alias("text")),
                                      "row", "text", **options)
    wordless = F.col("n_shingles") == 0
    groups = found.withColumnRenamed("doc_id", "row").join(named, "row").groupBy(
        F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("id")),
        F.when(wordless & F.col("id").isNull(), F.col("row")))
    first = groups.agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
