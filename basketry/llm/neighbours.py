"""Approximate nearest neighbours from robust-pruned directed graphs.

Vectors are dealt over shards. A shard's graph grows in rounds: greedy searches
from a central vector propose neighbours for a batch of vectors, and relaxed
distance pruning keeps those that no kept neighbour is much closer to, so edges
lead in diverse directions. A query searches every shard with a beam; exact
distances on the original vectors rank what all shards found. Shards grow with the
square root of the table, as long as they fit in memory, so that a table of a hundred
times the size has ten times the shards to search.

Equal vectors enter a graph once and carry the smallest of their ids, as many as
any answer can need, so a vector shared by a third of all rows is no hot spot.

Defined cases: vectors that are NULL, empty, all zero or hold a NULL or a value
that is not finite take no part; vectors are compared with those of the same
length only; repeated rows are candidates each; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import staged

# Vectors in a shard per square root of all, and the bytes of a shard's vectors.
SHARD_GROWTH = 25
SHARD_BYTES = 256 << 20
# Queries that are searched together, and such blocks that one task may get for a shard.
BLOCK_QUERIES = 500
TASK_BLOCKS = 64


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest vectors found for each query, with squared distances.

    Each round follows the edges of the ``step`` closest vectors not yet looked at.
    """
    count, row = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf, dtype=np.float32)
    ids[:, 0], far[:, 0] = start, ((vectors[start] - queries) ** 2).sum(axis=1)
    open_ = np.zeros((count, beam), dtype=bool)
    open_[:, 0] = True
    seen = np.zeros((count, len(vectors) + 1), dtype=bool)
    seen[:, start] = seen[:, -1] = True
    norms = (vectors ** 2).sum(axis=1)
    own = (queries ** 2).sum(axis=1)[:, None]
    while open_.any():
        pick = np.argsort(np.where(open_, far, np.inf), axis=1, kind="stable")[:, :step]
        live = np.take_along_axis(open_, pick, axis=1)
        np.put_along_axis(open_, pick, False, axis=1)
        near = np.where(live[:, :, None], edges[np.take_along_axis(ids, pick, axis=1)], -1)
        near = np.sort(near.reshape(count, -1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[row, near]] = -1
        seen[row, near] = True
        gap = own + norms[near] - 2 * np.einsum("qnd,qd->qn", vectors[near], queries)
        gap[near < 0] = np.inf
        ids, far = np.hstack([ids, near]), np.hstack([far, gap])
        open_ = np.hstack([open_, near >= 0])
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        ids, far, open_ = (np.take_along_axis(x, best, axis=1) for x in (ids, far, open_))
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int,
                 relax: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours of each node out of those proposed.

    The closest is kept, and whatever is ``relax`` times closer to it than to the
    node goes; then the next closest is kept, and so on. -1 fills free places.
    """
    row = np.arange(len(nodes))
    points = vectors[proposed]
    far = np.sqrt(((points - vectors[nodes][:, None]) ** 2).sum(axis=2))
    far[(proposed < 0) | (proposed == nodes[:, None])] = np.inf
    kept = np.full((len(nodes), degree), -1)
    for place in range(degree):
        pick = far.argmin(axis=1)
        live = np.isfinite(far[row, pick])
        if not live.any():
            break
        kept[live, place] = proposed[row, pick][live]
        between = np.sqrt(((points - points[row, pick][:, None]) ** 2).sum(axis=2))
        far[relax * between <= far] = np.inf
        far[row, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2,
                batch: int = 256) -> tuple[np.ndarray, int]:
    """Edges of every vector and the vector that searches start from."""
    count, places = len(vectors), 2 * degree
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    random = np.random.default_rng(count)
    edges = np.full((count, places), -1)
    edges[:, :degree // 2] = random.integers(0, count, (count, degree // 2))
    order = random.permutation(count)
    for begin in range(0, count, batch):
        nodes = order[begin:begin + batch]
        found, _ = beam_search(vectors, edges, start, vectors[nodes], min(beam, count))
        edges[nodes, degree:] = -1
        edges[nodes, :degree] = robust_prune(vectors, nodes, np.hstack([found, edges[nodes]]),
                                             degree, relax)
        # Edges back, so that new vectors can be reached.
        to, back = edges[nodes, :degree].ravel(), np.repeat(nodes, degree)
        to, back = to[to >= 0], back[to >= 0]
        by = np.argsort(to, kind="stable")
        to, back = to[by], back[by]
        ends, first = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        more = np.full((len(ends), batch), -1)
        more[np.searchsorted(ends, to), place] = back
        held = np.hstack([edges[ends], more])
        size = (held >= 0).sum(axis=1)
        held = np.take_along_axis(held, np.argsort(held < 0, axis=1, kind="stable"), axis=1)
        held, full = held[:, :max(size.max(initial=0), places)], size > places
        edges[ends] = held[:, :places]
        for some in np.array_split(np.flatnonzero(full), full.sum() // batch + 1):
            edges[ends[some], degree:] = -1
            edges[ends[some], :degree] = robust_prune(vectors, ends[some], held[some], degree, relax)
    return edges, start


def build_index(vectors: DataFrame, keep: int, shard_vectors: int | None = None) -> DataFrame:
    """Graph shards of ``vec_id, embedding``, each a row; ids of equal vectors up to ``keep``.

    ``shard_vectors`` sets how many vectors a shard has, about; by default it follows
    from the size of the table.
    """
    ranked = vectors.withColumn("place", F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("place") <= keep)
    distinct = staged(ranked.groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    count, values = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("embedding")), F.lit(0))).first()
    if shard_vectors:
        shards = -(-count // shard_vectors) or 1
    else:
        shards = max(math.ceil(math.sqrt(count) / SHARD_GROWTH), -(-8 * values // SHARD_BYTES), 1)

    def build(table: pa.Table) -> pa.Table:
        points = np.stack(table["embedding"].to_numpy()).astype(np.float64)
        edges, start = build_graph(points.astype(np.float32))
        return pa.table({"length": pa.array([points.shape[1]], pa.int32()),
                         "shard": table["shard"][:1], "start": pa.array([start], pa.int32()),
                         "points": pa.array([points.tobytes()], pa.binary()),
                         "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary()),
                         "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return staged(
        distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
        .repartition(shards, "shard")  # a graph takes long to build: no merging of small partitions
        .groupBy("shard", F.size("embedding").alias("length")).applyInArrow(
            build, "length int, shard int, start int, points binary, edges binary, ids array<array<long>>"),
        "graph-shards")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = 128) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found, the query's own id left out."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"length": [points.shape[1]], "load": [rows["block"].iloc[0] // TASK_BLOCKS],
                             "query_ids": [rows["vec_id"].to_numpy()], "asked": [points.tobytes()]})

    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .groupBy("block", F.size("embedding"))
              .applyInPandas(pack, "length int, load int, query_ids array<long>, asked binary"))
    # Each load of query blocks meets each shard in a task of its own.
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    loads = -(-blocks // TASK_BLOCKS)
    key = ["length", "shard", "load"]
    dealt = (index.withColumn("load", F.explode(F.sequence(F.lit(0), F.lit(loads - 1))))
             .repartition(shards * loads, *key))
    asking = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            points = np.frombuffer(row["points"]).reshape(-1, row["length"])
            asked = np.frombuffer(row["asked"]).reshape(-1, row["length"])
            edges = np.frombuffer(row["edges"], dtype=np.int32).reshape(len(points), -1)
            found, _ = beam_search(points.astype(np.float32), edges, row["start"],
                                   asked.astype(np.float32), max(min(beam, len(points)), 1))
            # One more than k, as the query's own vector may be among them.
            found = found[:, :k + 1]
            score = np.sqrt(((points[found] - asked[:, None]) ** 2).sum(axis=2))
            answers = [(query, member, s) for query, near, far in
                       zip(row["query_ids"], found.tolist(), score.tolist())
                       for at, s in zip(near, far) if at >= 0
                       for member in row["ids"][at] if member != query]
            query, member, s = zip(*answers) if answers else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int64()), pa.array(member, pa.int64()), pa.array(s, pa.float64())],
                ["query_id", "vec_id", "score"])

    found = dealt.join(asking, key).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part."""
    return rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding")).where(
        "vec_id is not null and coalesce(forall(embedding, x -> x is not null and not isnan(x) "
        "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0), false)")
