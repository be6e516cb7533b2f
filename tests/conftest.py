"""Shared fixtures: one local Spark session per test run, DuckDB views over
the Parquet tables, and an order-insensitive result comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from rowsmith.session import ensure_checkpoint_dir, local_session

TABLES = [
    "sensor_lines",
    "activity_names",
    "collision_lines",
    "click_lines",
    "stream_lines",
    "linkage_lines",
    "loan_records",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="rowsmith-ck-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(spark_df, duck_rows, ordered: bool = False, digits: int = 6):
    """Compare a Spark result with DuckDB rows: same columns in order, same
    multiset of rows after rounding doubles (same sequence if ordered)."""
    got = [_norm(tuple(r), digits) for r in spark_df.collect()]
    want = [_norm(tuple(r), digits) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def check_against_sql(spark_df, con, sql: str, ordered: bool = False, digits: int = 6):
    rel = con.sql(sql)
    assert list(spark_df.columns) == [c for c in rel.columns], (spark_df.columns, rel.columns)
    rows_equal(spark_df, rel.fetchall(), ordered=ordered, digits=digits)
