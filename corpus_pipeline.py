"""The training corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import mixing, near_duplicates, packing, repeats, toxicity
from basketry.llm.queries import tokenizer_file
from basketry.llm.storage import staged
from basketry.llm.words import word_count
from basketry.sources.tables import load

TOXIC_FROM = 0.7
PASSAGE_WORDS = 50


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that score as toxic."""
    scored = toxicity.learned_scores(docs, load(spark, folder, "labels"))
    return scored.where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already holds."""
    cut = repeats.remove_repeats(docs, width=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its target, repeating documents for further epochs.

    Documents stay whole: the one at a source's cut is taken. One without words
    costs nothing and is taken once.
    """
    mixed = mixing.mix_sources(docs.withColumn("mix_words", word_count("text")), size_col="mix_words")
    times = F.when(F.col("mix_words") > 0, F.ceil(F.col("taken") / F.col("mix_words"))).otherwise(1)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(
        *docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in pieces, and the training sequence each piece lies in."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
