"""Reading user profiles: export files and the stored profile documents.

A profile is a user id plus up to five ``(product_id, score)`` entries in rank
order. Profiles reach the store as export files (one JSON array per file, or
JSON Lines) and live there as documents that may be reloaded, so one user can
own several documents; the latest load wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.splits import file_pieces, first_pieces, json_array_objects

ENTRY_TYPE = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("score", T.LongType()),
])
PRODUCT_LIST_TYPE = T.ArrayType(ENTRY_TYPE)
PROFILE_OBJECT_TYPE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("top_products", PRODUCT_LIST_TYPE),
])
PROFILE_SCHEMA = PROFILE_OBJECT_TYPE

_FAIL_FAST = {"mode": "FAILFAST"}
_BLANK_LINE = r"^\s*$"
_ARRAY_START = r"^\s*\["


def empty_product_list() -> Column:
    return F.array().cast(PRODUCT_LIST_TYPE)


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, empty_product_list())


def _only(text: Column, kind: T.DataType) -> Column:
    """The one JSON value a text holds; more text before or after it fails the job.

    Spark's parser stops after the first value. Inside brackets, whatever
    follows makes a malformed array or a second element.
    """
    held = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(kind), _FAIL_FAST)
    return F.when(F.size(held) == 1, held[0]).otherwise(
        F.raise_error(F.concat(F.lit("profile export: not one JSON value: "), F.left(text, F.lit(80)))))


def read_profile_exports(lines: DataFrame) -> DataFrame:
    """Parse export files given as ``(export_file, line_no, line)`` rows.

    A file whose first non-blank line starts with ``[`` is one JSON array of
    profile objects; any other file is JSON Lines, where every line that is
    not blank is one object (carriage returns and padding are white space).
    Returns ``export_file, user_id, top_products``, one row per object, with a
    missing or null list read as empty. A malformed record fails the job.

    JSON Lines are parsed line by line in parallel. An array file is parsed
    as one document, the same granularity as Spark's own multi-line JSON
    reader: its lines are gathered and ordered inside one task.
    """
    text = lines.where(~F.regexp_like(F.col("line"), F.lit(_BLANK_LINE)))
    layout = (text.groupBy("export_file")
              .agg(F.min_by(F.col("line"), F.col("line_no")).alias("first_line"))
              .select("export_file",
                      F.regexp_like(F.col("first_line"), F.lit(_ARRAY_START)).alias("is_array")))
    tagged = text.join(layout, "export_file")

    from_lines = (tagged.where(~F.col("is_array"))
                  .select("export_file",
                          _only(F.col("line"), PROFILE_OBJECT_TYPE).alias("p")))
    arrays = (tagged.where(F.col("is_array"))
              .groupBy("export_file")
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
              .select("export_file",
                      F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("doc")))
    from_arrays = arrays.select(
        "export_file",
        F.explode(_only(F.col("doc"), T.ArrayType(PROFILE_OBJECT_TYPE))).alias("p"))
    return _checked_profiles(from_lines.unionByName(from_arrays))


def _checked_profiles(objects: DataFrame) -> DataFrame:
    return objects.select(
        "export_file",
        F.coalesce(F.col("p.user_id"), F.raise_error(F.concat(
            F.lit("profile export: record without user_id in "), F.col("export_file")))).alias("user_id"),
        _or_empty(F.col("p.top_products")).alias("top_products"),
    )


def read_profile_files(spark: SparkSession, path: str) -> DataFrame:
    """The profiles of export files read by path: ``export_file, user_id, top_products``.

    The layouts and rules are those of :func:`read_profile_exports`. Both kinds of
    file are read by as many tasks as they have splits, however large a file is.
    """
    layouts = first_pieces(file_pieces(spark, path, "}")).select(
        "file", F.regexp_like("first", F.lit(_ARRAY_START)).alias("is_array")).collect()
    arrays = [row.file for row in layouts if row.is_array]
    others = [row.file for row in layouts if not row.is_array]
    parsed = lambda files: files.select(F.col("file").alias("export_file"),
                                        _only(F.col("text"), PROFILE_OBJECT_TYPE).alias("p"))
    objects = spark.createDataFrame([], T.StructType([
        T.StructField("export_file", T.StringType()), T.StructField("p", PROFILE_OBJECT_TYPE)]))
    if arrays:
        objects = objects.unionByName(parsed(json_array_objects(spark, arrays)))
    if others:
        lines = file_pieces(spark, others, "\n").where(~F.regexp_like("text", F.lit(_BLANK_LINE)))
        objects = objects.unionByName(parsed(lines))
    return _checked_profiles(objects)


def read_stored_profiles(docs: DataFrame) -> DataFrame:
    """Every stored document as stored, except that a NULL list reads as empty."""
    return docs.select(
        "doc_id", "user_id",
        _or_empty(F.col("top_products")).alias("top_products"),
        "loaded_at",
    )


def latest_profiles(docs: DataFrame) -> DataFrame:
    """Each user's current profile: the latest load, ties to the larger doc id.

    Returns ``user_id, doc_id, top_products`` (NULL list read as empty). Runs
    as one hash aggregation with partial aggregation before the shuffle, so a
    user with many reloads costs no more than one with a single document.
    """
    latest = (docs.groupBy("user_id")
              .agg(F.max_by(F.struct("doc_id", "top_products"),
                            F.struct("loaded_at", "doc_id")).alias("d")))
    return latest.select(
        "user_id",
        F.col("d.doc_id").alias("doc_id"),
        _or_empty(F.col("d.top_products")).alias("top_products"),
    )
