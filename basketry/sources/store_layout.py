"""The lasting stored tables, replaced in one step.

A publish writes every table as a new version beside the old one and checks the
written copies. Only then does one small file name the new versions as current,
all at once. Whatever fails before leaves the previous tables as they were.

A table that is looked up by a key can be laid out in parts by that key's hash:
a lookup then opens only the parts that hold requested keys, and an update writes
only the parts that hold changed keys and leaves the others where they are.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.session import checkpoint_root, written_once
from basketry.sources.sinks import DuplicateKeyError, duplicate_keys

KEYS = {"user_profiles": ("user_id",), "cooccurrence": ("item_a", "item_b"),
        "product_partners": ("product_id", "rank"), "product_fans": ("product_id", "rank")}
PART = "key_part"
PART_ROWS = 200_000
# Updates that may lie over each other before a table is written as one again.
LAYERS = 12
VERSION_SCHEMA = ("at long, name string, path string, part_key string, parts int, fields string, "
                  "earlier array<struct<path: string, replaced: array<int>>>")


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(PART)


class StoredTables:
    """The stored tables below one folder; by default the cluster's shared one."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/store").rstrip("/")

    def publish(self, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = KEYS,
                lookups: Mapping[str, str] | None = None, part_rows: int = PART_ROWS) -> dict[str, int]:
        """Replace the named tables together; return the rows stored in each.

        ``lookups`` names the column by which a table is laid out, in parts of
        about ``part_rows`` rows.
        """
        rows, versions = {}, []
        for name, table in tables.items():
            path, parts, part_key = self._new_path(name), None, (lookups or {}).get(name)
            if part_key:
                table = written_once(table, name)
                parts = self._write_parts(table, path, part_key, part_rows)
            else:
                table.write.parquet(path)
            written = self.spark.read.schema(table.schema).parquet(path)
            if not duplicate_keys(written, keys[name]).isEmpty():
                raise DuplicateKeyError(f"refusing to publish {name}: repeated {', '.join(keys[name])}")
            rows[name] = written.count()
            versions.append((time.time_ns(), name, path, part_key, parts, table.schema.json(), []))
        self._make_current(versions)
        return rows

    def upsert(self, changes: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = KEYS,
               part_rows: int = PART_ROWS) -> dict[str, int]:
        """Put rows in the place of those with the same key, in all named tables together.

        Returns the rows put in. The tables have to be laid out by a key. Only parts
        that hold changed keys are written; after some updates, a table is written
        whole again, in parts that fit its new size.
        """
        rows, versions = {}, []
        for name, changed in changes.items():
            version = self._current(name)
            if version.part_key is None:
                raise ValueError(f"{name} is not laid out by a key")
            changed = written_once(changed.withColumn(PART, part_of(version.part_key, version.parts)), name)
            rows[name] = changed.count()
            if not rows[name]:
                continue
            if not duplicate_keys(changed, keys[name]).isEmpty():
                raise DuplicateKeyError(f"refusing to update {name}: repeated {', '.join(keys[name])}")
            # At most as many numbers as the table has parts.
            touched = {row[0] for row in changed.select(PART).distinct().collect()}
            earlier = [(path, sorted(touched.union(replaced)))
                       for path, replaced in [*(version.earlier or []), (version.path, [])]]
            earlier = [layer for layer in earlier if len(layer[1]) < version.parts]
            path, parts, held = self._new_path(name), version.parts, self._rows(version)
            whole = len(earlier) >= LAYERS
            if not whole:
                held = held.where(F.col(PART).isin(list(touched)))
            merged = held.join(changed, list(keys[name]), "left_anti").unionByName(changed)
            if whole:
                earlier = []
                parts = self._write_parts(written_once(merged.drop(PART), name), path, version.part_key, part_rows)
            else:
                self._write_parts(merged, path, version.part_key)
            versions.append((time.time_ns(), name, path, version.part_key, parts, version.fields, earlier))
        if versions:
            self._make_current(versions)
        return rows

    def _new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    @staticmethod
    def _write_parts(table: DataFrame, path: str, part_key: str, part_rows: int | None = None) -> int | None:
        # Without part_rows, the table's rows have their part numbers already.
        parts = None
        if part_rows:
            parts = -(-table.count() // part_rows) or 1
            table = table.withColumn(PART, part_of(part_key, parts))
        table.repartition(PART).sortWithinPartitions(PART, part_key).write.partitionBy(PART).parquet(path)
        return parts

    def _make_current(self, versions: list[tuple]) -> None:
        # One file: either all new versions are current or none.
        self.spark.createDataFrame(versions, VERSION_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{self.root}/current")

    def _current(self, name: str) -> Row:
        try:
            versions = self.spark.read.schema(VERSION_SCHEMA).json(f"{self.root}/current")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise LookupError(f"no table was published below {self.root}") from error
        version = versions.where(F.col("name") == name).orderBy(F.desc("at")).first()
        if version is None:
            raise LookupError(f"{name} was not published below {self.root}")
        return version

    def _rows(self, version: Row) -> DataFrame:
        """A laid out table with its part numbers, each part from where it was last written."""
        fields = StructType.fromJson(json.loads(version.fields)).add(PART, "integer")
        rows = self.spark.read.schema(fields).parquet(version.path)
        for path, replaced in version.earlier or []:
            rows = rows.unionByName(
                self.spark.read.schema(fields).parquet(path).where(~F.col(PART).isin(replaced)))
        return rows

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        version = self._current(name)
        if version.part_key is None:
            return self.spark.read.parquet(version.path)
        return self._rows(version).drop(PART)

    def holding(self, name: str, requested: DataFrame) -> DataFrame:
        """The parts of a table that may hold the keys in ``requested``'s only column.

        The key column is the one that the table is laid out by. Other parts are
        not opened.
        """
        version = self._current(name)
        wanted = requested.toDF(version.part_key).dropna().select(part_of(version.part_key, version.parts))
        # At most as many numbers as the table has parts.
        parts = [row[0] for row in wanted.distinct().collect()]
        return self._rows(version).where(F.col(PART).isin(parts) if parts else F.lit(False)).drop(PART)
