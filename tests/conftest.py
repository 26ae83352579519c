"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "access_log", "ip_ranges", "tracked_pages", "station_log", "vehicle_registrations",
    "search_log", "weather_readings", "text_lines",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR, or its sibling (such as ``odd``)."""
    root = data_root().rstrip("/")
    for candidate in (f"{root}/{name}", f"{os.path.dirname(root)}/{name}"):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip(f"no table folder {name}")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("millrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple(("~", "") if x is None else (x[0], repr(x[1])) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalize(rows):
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result and the DuckDB statement hold the same multiset of rows."""
    cols = spark_df.columns
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    assert sorted(duck_cols) == sorted(cols), (duck_cols, cols)
    order = [duck_cols.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in order) for r in rel.fetchall()]
    spark_rows = [tuple(r) for r in spark_df.collect()]
    a, b = normalize(spark_rows), normalize(duck_rows)
    assert len(a) == len(b), f"{len(a)} Spark rows, {len(b)} DuckDB rows"
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
    return len(a)
