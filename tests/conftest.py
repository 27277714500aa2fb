"""Shared fixtures: one local Spark session, test-data folders and a DuckDB
connection over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from tidemark.session import build_session

RAW_TABLES = ("raw_customers", "raw_orders", "exchange_rates")


def data_dir(name: str) -> str:
    """Folder of one test-data set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-test-"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        return ("nan", 0.0) if math.isnan(value) else ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null", "")
    return (type(value).__name__, value)


def _key(row):
    return tuple((k, repr(v)) for k, v in row)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def normalise(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the SQL result as a multiset (or in order)."""
    got = normalise([tuple(r) for r in spark_df.collect()], ordered)
    want = normalise(con.execute(sql).fetchall(), ordered)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
