"""Shared fixtures: one local Spark session, DuckDB views over the raw tables, and a
comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("user_info", "product_info", "session_info", "interaction_info", "purchase_info", "review_info")


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="bazaar-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("bazaar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="bazaar-run-")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_match(a, b, rel=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and x is not None and y is not None:
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-6):
    """The Spark result and the DuckDB result hold the same rows (any order)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duck(source_dir)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    names = spark_df.columns
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert rows_match(g, w, rel), f"columns {names}\n spark  {g}\n duckdb {w}"
