"""Each operator applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (fingerprints, infilling, mixing, near_duplicates, neighbours, packing, quality,
                          repeats, sharding, toxicity, url_rules, warc)
from basketry.llm.storage import staged
from basketry.llm.words import GAP_PATTERN, word_count
from basketry.session import work_folder
from basketry.sources.tables import load

HOST_RULES = tuple(url_rules.UrlRule(verdict, pattern) for verdict, pattern in (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
))

# Labels of every third document stay out of training, to measure it on.
FOLD = "crc32(cast(doc_id as string)) % 3"


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, equal payloads stored once."""
    path = work_folder(spark, "archives")
    warc.write_archives(load(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, keep_payload=False)
    number = lambda name: F.regexp_extract(F.col("headers")[name], r"(-?\d+)>$", 1).try_cast("long")
    records = staged(records.select(
        number("warc-record-id").alias("page_id"), F.col("headers")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"), "payload_bytes", "payload_digest"), "records")
    first = (records.join(records.select(F.col("refers_to").alias("page_id")).distinct(), "page_id",
                          "left_semi")
             .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
                     F.col("payload_digest").alias("full_digest")))
    return records.join(first, "refers_to", "left").select(
        "page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"),
        "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without words of repeated 20-word windows."""
    done = repeats.remove_repeats(load(spark, folder, "documents"), width=20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP_PATTERN, " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL under the host rules."""
    return url_rules.judge_urls(load(spark, folder, "pages").select("page_id", "url"), HOST_RULES) \
        .drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two thirds of them."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.learned_scores(docs, load(spark, folder, "labels"), f"{FOLD} <> 1")
    return scored.select("doc_id", F.expr(f"{FOLD} = 1").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    vectors = neighbours.usable_vectors(load(spark, folder, "embeddings"))
    index = neighbours.build_index(vectors, keep=11)
    return neighbours.search_index(index, vectors.where("vec_id % 100 = 0"), k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of nearly equal size, equal texts together."""
    return sharding.shard_by_size(load(spark, folder, "documents"), 24).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    sized = load(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(staged(sized, "sized")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% similar."""
    return near_duplicates.near_duplicate_components(load(spark, folder, "documents"), width=2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    rules = quality.order_rules(docs, quality.TEXT_RULES)
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = quality.text_statistics(docs).withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), False).otherwise(quality.cascade(rules).isNull())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", kept.alias("kept"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece lies when all documents are packed into sequences of at most 4096 tokens."""
    packed = packing.pack_documents(load(spark, folder, "documents"), tokenizer_file(), capacity=4096)
    return packed.drop("ids")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, and a check that its text can be rebuilt."""
    cut = infilling.fill_in_middle(load(spark, folder, "documents").select("doc_id", "text"))
    restored = infilling.restore_text(F.col("infilling"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("infilling", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in at most 3 bits."""
    found = fingerprints.fingerprint_components(load(spark, folder, "documents"), width=3, most=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        "component_id")
