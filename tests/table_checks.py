"""Helpers of the tests: the table folder, DuckDB views over it and row comparison."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
from pyspark.sql import Row

TABLES = ("shop_log", "product_catalog", "profile_docs", "profile_lines", "pair_rows",
          "lookup_requests", "lineitem")


def data_root() -> str:
    """The folder of the table folders, which TEST_DATA_DIR has to name."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(t):
    return repr(t)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    got = [_norm(r) for r in spark_df.collect()]
    want = [_norm(r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
