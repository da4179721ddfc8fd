"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from the
TEST_DATA_DIR environment variable; the small data set with nulls and repeated
keys, when present, lies beside them in ``odd``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from faultline.names import RAW_TABLES, RECORD_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


SMALL = data_dir("sf0.01")
TINY = data_dir("sf0.001")
ODD = data_dir("odd")
DATA_SETS = [d for d in (SMALL, ODD) if os.path.isdir(d)]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("faultline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck(folder: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of a data folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    extra = extra or {}
    for name in (*RAW_TABLES, *RECORD_TABLES):
        path = os.path.join(folder, f"{name}.parquet")
        if name not in extra and os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in extra.items():
        con.register(name, frame.toPandas() if hasattr(frame, "toPandas") else frame)
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_key)


# Ratios the library rounds from exact decimal quotients; DuckDB divides
# decimals in double, so on an exact half the two may round one unit apart.
HALF_UNIT = {"margin_pct": 0.01, "gross_margin_pct": 0.01, "cost_per_kg": 0.0001}


def assert_same_rows(df, con, sql: str, tol: float = 1e-6) -> None:
    """The frame and the SQL give the same multiset of rows (floats to tol)."""
    cols, want = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for name, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                slack = HALF_UNIT.get(name, 0.0) * 1.0001
                assert abs(a - b) <= max(slack, tol * max(1.0, abs(b))), (g, w)
            else:
                assert a == b, (g, w)
