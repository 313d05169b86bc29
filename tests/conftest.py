"""Shared fixtures: one local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from loomstat.session import build_session, ensure_checkpoint_dir

TABLES = ["readings", "reading_lines", "capitals", "corpus_lines", "record_lines", "ratings", "movies", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="loomstat-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="loomstat-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="loomstat-test-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs SQL {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"first difference: spark {x} vs SQL {y}"
