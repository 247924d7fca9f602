"""Cutting a corpus into contiguous shards whose largest is as small as possible.

Documents are ordered by a hash of their text, so equal texts lie together and
stay together. The order's 65,536 equal hash ranges are the atomic groups: their
sizes, a table of fixed length, go to the caller's process, which searches the
smallest capacity for which a greedy fill needs no more than the wanted shards.

Defined cases: a NULL text counts as an empty one; repeated rows are counted and
placed each; an empty table gives no rows; with fewer groups than shards some
shards stay empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import staged

RANGE_BITS = 16
SLOT_RANGES = 1024


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard but the first begins, for the least possible largest shard.

    Binary search over capacities; a capacity is feasible if filling shards
    greedily up to it reaches the end. Among the cuts that keep the capacity
    found, each is the one nearest to equal sizes.
    """
    ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
    total, last = int(ends[-1]), len(sizes)

    def furthest(begin: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[begin] + capacity, side="right")) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = furthest(at, capacity)
        return at == last

    low = max(int(sizes.max(initial=0)), -(-total // shards))
    high = low + int(sizes.max(initial=0))
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)

    # The earliest begin of each shard from which the rest still fits.
    earliest = [last]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, side="left")))
    cuts, at = [], 0
    for shard in range(1, shards):
        even = int(np.searchsorted(ends, total * shard / shards))
        if even and total * shard / shards - ends[even - 1] < ends[even] - total * shard / shards:
            even -= 1
        at = min(max(even, earliest[shards - shard], at), furthest(at, low))
        cuts.append(at)
    return cuts


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; ``slot`` numbers a
    shard's documents from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("order")), "shard-rows")
    rows = rows.withColumn("range", F.shiftrightunsigned("order", 64 - RANGE_BITS).cast("int"))

    sizes = np.zeros(1 << RANGE_BITS, dtype=np.int64)
    for part in rows.groupBy("range").agg(F.sum("size").alias("size")).collect():
        sizes[part["range"]] = part["size"]
    cuts = minimax_cuts(sizes, shards)
    shard = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<int>"),
                            lambda cut: cut <= F.col("range")))

    # Slots: documents are numbered within small hash groups of each shard, after
    # all documents of the groups before.
    placed = rows.withColumn("shard", shard).withColumn(
        "slots", F.pmod(F.xxhash64("doc_id", "order"), F.lit(SLOT_RANGES)))
    counts = placed.groupBy("shard", "slots").agg(F.count("*").alias("held"))
    counts = counts.select("shard", "slots", (F.sum("held").over(
        Window.partitionBy("shard").orderBy("slots")) - F.col("held")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slots").orderBy("doc_id", "order"))
    return (placed.withColumn("within", within).join(counts, ["shard", "slots"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within") - 1).cast("long").alias("slot")))
