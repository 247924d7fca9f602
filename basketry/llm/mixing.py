"""Mixing sources to target weights with exact budgets.

Every document gets a hash-random key. Within each source, documents in key
order with the running sum of their sizes decide what is taken: all of them as
often as whole epochs fit the source's budget, then those up to the exact cut.

Sums run over ranges of keys: one aggregation sums each range, and only the
range that holds a source's cut is looked at row by row. A source with most of
the rows is thereby spread over all tasks.

Defined cases: NULL is a source of its own, ranked last; a size of NULL counts
as 0; repeated rows at a cut share what is left of the budget equally; an empty
table gives no rows; a source without any size has the target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import staged

KEY_BITS = 12


def _key(id_col: str, size: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), size)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Each source's target from ``source, source_size``, one row per source.

    Sources in code point order take the weights in turn, repeating, and share
    ``share`` times the total size. A target stops at ``max_epochs`` times the
    source's size; the excess goes to the others by weight. So a source's target
    is the smaller of its cap and ``level * weight``, with one level for all.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_rank = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_rank) - 1) % len(weights)
    ranked = (sizes.withColumn("weight", F.element_at(
                  F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    from_here = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    smaller = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = ((budget - F.coalesce(F.sum("cap").over(smaller), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    levelled = ranked.withColumn("level", level)
    # The level that holds is that of the first source that it does not cap.
    holds = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))) \
        .over(everything)["level"]
    return levelled.select("source", "source_size", F.least(
        "cap", F.coalesce(holds * F.col("weight"), F.col("cap"))).alias("target"))


def source_cuts(docs: DataFrame, id_col: str, size_col: str, source_col: str,
                seed: int, **recipe) -> DataFrame:
    """One row per source: its size, target, whole epochs and where it is cut."""
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(source_col).alias("source"), size.alias("size"),
                       _key(id_col, size, seed).alias("key"))
    rows = rows.withColumn("range", F.shiftright("key", 64 - KEY_BITS))
    ranges = staged(rows.groupBy("source", "range").agg(F.sum("size").alias("held")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")),
                             **recipe)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    targets = staged(targets.withColumn("epochs", epochs.cast("long"))
                     .withColumn("rest", budget - F.col("epochs") * F.col("source_size")),
                     "mix-targets")

    in_order = Window.partitionBy("source").orderBy("range")
    before = F.sum("held").over(in_order) - F.col("held")
    cut_range = (ranges.withColumn("before", before)
                 .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                 .where((F.col("before") <= F.col("rest"))
                        & (F.col("rest") < F.col("before") + F.col("held")))
                 .select("s", F.col("range").alias("r"), "before", "rest"))
    keys = (rows.join(cut_range, F.col("source").eqNullSafe(F.col("s"))
                      & (F.col("range") == F.col("r")))
            .groupBy("source", "range", "before", "rest", "key")
            .agg(F.sum("size").alias("held"), F.count("*").alias("copies")))
    start = (F.col("before") - F.col("held")
             + F.sum("held").over(Window.partitionBy("source", "range").orderBy("key")))
    cut = (keys.withColumn("start", start)
           .where((F.col("start") <= F.col("rest"))
                  & (F.col("rest") < F.col("start") + F.col("held")))
           .select(F.col("source").alias("s"), F.col("key").alias("cut_key"),
                   F.floor((F.col("rest") - F.col("start")) / F.col("copies")).alias("cut_size")))
    return targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source",
                id_col: str = "doc_id", seed: int = 17, **recipe) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` is how much of its size the mix takes, repeats counted: whole
    epochs, plus all of it before its source's cut, plus the part up to the
    budget for the document at the cut. ``recipe`` goes to ``source_targets``.
    """
    cuts = staged(source_cuts(docs, id_col, size_col, source_col, seed, **recipe), "mix-cuts") \
        .select(*[F.col(c).alias(f"mix_{c}") for c in
                  ("source", "source_size", "target", "epochs", "cut_key", "cut_size")])
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    key = _key(id_col, size, seed)
    part = (F.when(key < F.col("mix_cut_key"), size)
            .when(key == F.col("mix_cut_key"), F.col("mix_cut_size")).otherwise(0))
    return (docs.join(cuts, F.col(source_col).eqNullSafe(F.col("mix_source")), "left")
            .select(*[docs[c] for c in docs.columns],
                    F.col("mix_source_size").alias("source_size"),
                    F.col("mix_target").alias("target"),
                    (size * F.col("mix_epochs") + part).cast("long").alias("taken")))
