"""Shared fixtures: a local Spark session and the landed test tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
copies of the tables; it must be set.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys

import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("post_messages", "scored_posts", "price_ticks", "quote_payloads", "labelled_posts",
          "lexicon", "tickers")


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[*]")
               .appName("moodcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duckdb_for(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got, want, what=""):
    """Rows equal as multisets, floats within 1e-7."""
    g = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    assert len(g) == len(w), f"{what}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-7), f"{what}: {a} != {b}"
            else:
                assert x == y, f"{what}: {a} != {b}"
