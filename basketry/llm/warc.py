"""Web archives: writing WARC files and finding their records by boundary chains.

Records are written with Spark's text writer, whose line separator is the empty
line pair that ends a WARC record. Files are read in splits at every ``WARC/``
magic. A magic inside a payload looks like a record too, so every candidate only
states where its successor would begin; pointer jumping from the start of each
file then keeps the candidates that the chain of records really reaches. A magic
inside a header, as in a URL, splits that header: it goes on to its blank line.
A chain that stops before its file's end is an error, not a shorter archive.

Defined cases: a NULL or empty payload is a record without content; repeated
rows are written each; an empty table gives an archive without records; payloads
and URLs may hold anything, the magic and whole records included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.storage import staged

MAGIC = "WARC/"
RECORD_END = "\r\n\r\n"

CANDIDATE = ("file string, block long, place long, size long, begins boolean, blank long, "
             "stated long, headers string, payload_digest string, chunk binary")


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, set where an equal payload has a smaller id.

    Only payloads of at least ``least_bytes`` refer to others.
    """
    digest = F.sha2(F.coalesce(F.col(payload_col), F.lit("")), 256)
    large = F.octet_length(payload_col) >= least_bytes
    # Digests met once need no join, so what is left is small unless copies abound.
    copied = staged(pages.where(large).groupBy(digest.alias("payload_digest"))
                    .agg(F.min(id_col).alias("first"), F.count("*").alias("n")).where("n > 1")
                    .drop("n"), "copied-payloads")
    return (pages.withColumn("payload_digest", digest).join(copied, "payload_digest", "left")
            .withColumn("refers_to", F.when(large & (F.col("first") != F.col(id_col)), F.col("first")))
            .drop("first"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 100) -> None:
    """Write a record per page: a response, or a revisit that refers to an earlier id."""
    rows = with_revisits(pages, id_col, payload_col, least_bytes)
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, "").otherwise(F.coalesce(F.col(payload_col), F.lit("")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    one_line = F.regexp_replace(F.col(url_col), r"[\r\n]+", " ")
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col(id_col), F.lit(">"))),
                   F.lit("")),
        F.coalesce(line("WARC-Target-URI", one_line), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.coalesce(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
                   F.lit("")),
        line("Content-Length", F.octet_length(payload).cast("string")),
        F.lit("\r\n\r\n"), payload)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _candidates(spark: SparkSession, path: str, keep_payload: bool) -> DataFrame:
    """What stands between two magics, with the place it has in its split."""
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, place = None, 0
        for batch in batches:
            rows = []
            for file, block, chunk in zip(*(column.to_pylist() for column in batch.columns)):
                if split != (file, block):
                    split, place = (file, block), 0
                size = len(chunk) + len(MAGIC)
                begins, blank = chunk[:2] == b"1.", chunk.find(b"\r\n\r\n")
                # What stands before the first line end continues a line.
                fields = [f.partition(b":") for f in
                          (chunk[:blank] if blank >= 0 else chunk).split(b"\r\n")[1:]]
                length = next((v.strip() for k, _, v in fields if k.lower() == b"content-length"), b"")
                stated = int(length) if length.isdigit() else None
                record = begins and blank >= 0 and stated is not None
                # The chunk begins after the magic, and ends before the next one.
                whole = record and blank + 4 + stated + len(RECORD_END) <= len(chunk)
                body = chunk[blank + 4:blank + 4 + stated] if whole else b""
                rows.append((file, block, place, size, begins, blank if blank >= 0 else None, stated,
                             chunk[:blank].decode("utf-8", "replace") if record else None,
                             hashlib.sha256(body).hexdigest() if whole else None,
                             chunk if keep_payload or not whole else None))
                place += size
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(),
                    pa.int64(), pa.string(), pa.string(), pa.binary()))],
                [part.split()[0] for part in CANDIDATE.split(", ")])

    return chunks.mapInArrow(measure, CANDIDATE)


def _links(found: DataFrame) -> DataFrame:
    """``file, at, header_bytes, payload_bytes, next`` of every candidate with a whole header.

    A header ends at the first blank line from its start on, in whichever chunk.
    """
    onwards = Window.partitionBy("file").orderBy(F.desc("at"))
    nearest = lambda name: F.last(F.when(F.col(name).isNotNull(), F.struct("at", name)),
                                  ignorenulls=True).over(onwards)
    return (found.select("file", "at", "begins", nearest("blank").alias("end"),
                         nearest("stated").alias("length"))
            .where("begins and length.at <= end.at")
            .select("file", "at", (F.col("end.at") - F.col("at") + F.col("end.blank")).alias("header_bytes"),
                    F.col("length.stated").alias("payload_bytes"))
            .withColumn("next", F.col("at") + F.col("header_bytes") + F.col("payload_bytes")
                        + len(MAGIC) + 4 + len(RECORD_END)))


def reachable_records(candidates: DataFrame) -> DataFrame:
    """``file, at`` of the candidates that the chain from each file's start reaches.

    ``candidates`` holds ``file, at, next``. Every round doubles how far the
    pointers reach and marks what the marked candidates point to.
    """
    chain = candidates.select("file", "at", "next", (F.col("at") == 0).alias("reached"))
    longest = chain.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        ahead = chain.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        marked = chain.where("reached and next is not null").select(
            "file", F.col("next").alias("at"), F.lit(None).cast("long").alias("further"),
            F.lit(True).alias("reached"), F.lit(False).alias("own"))
        jumped = chain.join(ahead, ["file", "next"], "left").select(
            "file", "at", "further", "reached", F.lit(True).alias("own"))
        chain = staged(jumped.unionByName(marked).groupBy("file", "at").agg(
            F.max("further").alias("next"), F.max("reached").alias("reached"),
            F.max("own").alias("own")).where("own").drop("own"), "chain")
    return chain.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """``file, at, headers, payload_bytes, payload_digest, payload`` of every record.

    ``headers`` is a map with lower-case names; ``payload`` is NULL unless kept.
    Raises ``ValueError`` if a file's records do not reach its end.
    """
    found = staged(_candidates(spark, path, keep_payload), "warc-candidates")
    # Splits follow each other without gaps; the text before a file's first magic
    # is empty, and takes that magic's length with it.
    splits = found.groupBy("file", "block").agg(F.sum("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("file").orderBy("block")) - F.col("held")
    splits = splits.select("file", "block", before.alias("before"))

    def placed(chunks: DataFrame) -> DataFrame:
        return chunks.join(splits, ["file", "block"]).withColumn(
            "at", F.col("before") + F.col("place") - len(MAGIC))

    found = placed(found)
    links = staged(_links(found), "warc-links")
    known = links.join(reachable_records(links), ["file", "at"])
    ends = found.groupBy("file").agg(F.max(F.col("at") + F.col("size")).alias("end"))
    reached = known.groupBy("file").agg(F.max("next").alias("reached"))
    broken = ends.join(reached, "file", "left").where("reached is null or reached <> end").first()
    if broken:
        raise ValueError(f"{broken['file']}: the last record ends at byte {broken['reached']} of {broken['end']}")
    records = found.join(known, ["file", "at"])

    # Records that hold a magic lie in several chunks: put those together again.
    start = F.last(F.when(F.col("known"), F.struct("at", "payload_digest")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("at"))
    parts = staged(
        found.select("file", "at", "payload_digest")
        .join(known.select("file", "at", F.lit(True).alias("known")), ["file", "at"], "left")
        .withColumn("start", start).where("start is not null and start.payload_digest is null")
        .select("file", "at", F.col("start.at").alias("start")), "warc-parts")
    chunks = found if keep_payload or parts.isEmpty() else placed(_candidates(spark, path, True))
    pieces = (parts.join(chunks.select("file", "at", "chunk"), ["file", "at"])
              .groupBy("file", F.col("start").alias("at"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "chunk"))).alias("pieces")))
    text = F.aggregate("pieces", F.lit(b""), lambda all_, piece: F.concat(
        all_, F.lit(MAGIC.encode()), piece["chunk"]))
    whole = pieces.select("file", "at", text.alias("joined"))
    records = records.join(whole, ["file", "at"], "left")
    held = F.coalesce("joined", F.concat(F.lit(MAGIC.encode()), F.col("chunk")))
    body = F.substring(held, (F.col("header_bytes") + len(MAGIC) + 5).cast("int"),
                       F.col("payload_bytes").cast("int"))
    records = records.withColumn("headers", F.coalesce("headers", F.make_valid_utf8(
        F.substring(held, F.lit(len(MAGIC) + 1), F.col("header_bytes").cast("int")).cast("string"))))
    named = F.map_from_entries(F.transform(
        F.filter(F.split("headers", "\r\n"), lambda field: field.contains(": ")),
        lambda field: F.struct(F.lower(F.substring_index(field, ": ", 1)),
                               F.regexp_replace(field, "^[^:]*: *", ""))))
    return records.select(
        "file", "at", named.alias("headers"), "payload_bytes",
        F.coalesce("payload_digest", F.sha2(body, 256)).alias("payload_digest"),
        (body if keep_payload else F.lit(None).cast("binary")).alias("payload"))
