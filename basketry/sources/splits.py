"""Reading one large quoted file with many tasks.

Whether a line break ends a CSV record, or a brace ends a JSON object, depends on
all quotes and brackets before it. Here the splits of a file are read side by side,
cut at every such character. Each split then adds up its own quotes and brackets,
and the sums of the splits before it tell the state in which it begins. So records
are found across the borders of splits, and no file has to fit into one task.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.session import written_once


def file_pieces(spark: SparkSession, path: str | list[str], separator: str) -> DataFrame:
    """``file, size, split, place, text``: the files cut at every ``separator``, which is dropped.

    ``size`` is the file's length in bytes, ``split`` where a task's part of it begins,
    and ``place`` orders the pieces of a part.
    """
    return spark.read.text(path, lineSep=separator).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"))


def with_total_before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier pieces of the file."""
    first = Window.unboundedPreceding
    valued = pieces.withColumn("_value", value.cast("long"))
    splits = valued.groupBy("file", "split").agg(F.sum("_value").alias("held")).select(
        "file", "split", F.coalesce(F.sum("held").over(
            Window.partitionBy("file").orderBy("split").rowsBetween(first, -1)), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("file", "split").orderBy("place").rowsBetween(first, -1)
    # One row for each split, as many as the scan has tasks: small enough to broadcast.
    return (valued.join(F.broadcast(splits), ["file", "split"])
            .withColumn(name, F.col("_carried") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_value", "_carried"))


def _joined(pieces: DataFrame, separator: str) -> DataFrame:
    """``file, record, text``: the pieces of each record put together again."""
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "text")))
    return pieces.groupBy("file", "record").agg(parts.alias("parts")).select(
        "file", "record", F.array_join(F.transform("parts", lambda p: p["text"]), separator).alias("text"))


def first_pieces(pieces: DataFrame) -> DataFrame:
    """``file, first``: how each file begins."""
    return pieces.where("split = 0").groupBy("file").agg(F.min_by("text", "place").alias("first"))


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file, text``: the records of CSV files, line breaks inside quotes kept.

    Quotes stand around whole fields and are doubled inside them. Only if some record
    does span lines are lines put together; otherwise they are passed on as read.
    """
    lines = file_pieces(spark, path, "\n")
    quotes = F.regexp_count("text", F.lit('"')) % 2
    if lines.where(quotes == 1).isEmpty():
        return lines.select("file", F.rtrim("text", F.lit("\r")).alias("text"))
    lines = written_once(lines.withColumn("quotes", quotes), "csv-lines")
    open_ = with_total_before(lines, F.col("quotes"), "before")
    ends = ((F.col("before") + F.col("quotes")) % 2 == 0).cast("int")
    records = _joined(with_total_before(open_, ends, "record"), "\n")
    return records.select("file", F.rtrim("text", F.lit("\r")).alias("text"))


def read_quoted_csv(spark: SparkSession, path: str | list[str], mode: str = "PERMISSIVE") -> DataFrame:
    """Headered CSV files as string columns, bound by each file's own header.

    Blank lines and lines equal to the header are left out; an empty field is NULL.
    """
    records = csv_records(spark, path)
    headers = first_pieces(file_pieces(spark, path, "\n")).select(
        "file", F.rtrim("first", F.lit("\r")).alias("header"))
    layouts = [row.header for row in headers.select("header").distinct().orderBy("header").collect()]
    # One row for each file: small enough to broadcast.
    records = records.join(F.broadcast(headers), "file").where("text <> header and text <> ''")
    tables = []
    for header in layouts:
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        fields = F.from_csv("text", schema.toDDL(), {"mode": mode, "escape": '"', "maxCharsPerColumn": "-1"})
        tables.append(records.where(F.col("header") == header).select(fields.alias("row")).select("row.*"))
    if not tables:
        raise ValueError(f"no header in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def json_array_objects(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file, text``: the objects of files that are each one JSON array of objects.

    Anything between the objects but a comma, and anything but brackets around them,
    fails the job. The objects' own texts are left to a parser.
    """
    plain = F.regexp_replace("text", r"(?s)\\.", "")
    outside = lambda text: F.regexp_count(F.regexp_replace(text, r'"[^"]*+("|\z)', ""), F.lit(r"\{"))
    pieces = written_once(file_pieces(spark, path, "}").select(
        "*", (F.regexp_count(plain, F.lit('"')) % 2).alias("quotes"), outside(plain).alias("opened"),
        outside(F.concat(F.lit('"'), plain)).alias("opened_quoted")), "json-pieces")

    # The last piece holds the closing bracket, and no brace was cut off behind it.
    ends = pieces.groupBy("file").agg(F.max_by("text", F.struct("split", "place")).alias("text"),
                                      (F.sum(F.octet_length("text") + 1) <= F.first("size")).alias("braced"))
    broken = ends.where(F.col("braced") | ~F.regexp_like("text", F.lit(r"\A\s*(\[\s*)?\]\s*\z"))).first()
    if broken:
        raise ValueError(f"malformed JSON array in {broken.file}: it does not end with its bracket")

    # A piece begins inside a string after an odd number of quotes, and the brace
    # that ended it counts unless a string was open.
    pieces = with_total_before(pieces, F.col("quotes"), "before").withColumn("quoted", F.col("before") % 2 == 1)
    closes = ((F.col("before") + F.col("quotes")) % 2 == 0).cast("int")
    opened = F.when(F.col("quoted"), F.col("opened_quoted")).otherwise(F.col("opened"))
    pieces = with_total_before(pieces, opened - closes, "depth")
    ends = (closes == 1) & (F.col("depth") + opened == 1)
    records = _joined(with_total_before(pieces, ends.cast("int"), "record"), "}")

    # What follows the last object has no brace; every other record lost its last one.
    body = F.regexp_extract("text", r"(?s)\A[^{]*+(.*)", 1)
    lead = F.regexp_extract("text", r"(?s)\A[^{]*+", 0)
    last = body == ""
    start = F.when(F.col("record") == 0, r"\[").otherwise(",")
    wanted = F.when(last & (F.col("record") == 0), r"\[\s*\]").when(last, r"\]").otherwise(start)
    sound = F.regexp_like(lead, F.concat(F.lit(r"\A\s*"), wanted, F.lit(r"\s*\z")))
    checked = records.withColumn("last", last).withColumn("text", F.when(sound, F.concat(body, F.lit("}"))).otherwise(
        F.raise_error(F.concat(F.lit("malformed JSON array in "), F.col("file"), F.lit(": "), F.left("text", F.lit(80))))))
    return checked.where("text is not null and not last").select("file", "text")
