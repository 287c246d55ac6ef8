"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, duckdb_for, tables_dir

from moodcast.plans import analytics, markets, post_topic, store_reports, store_writes, streams, training
from moodcast.plans import sql as reference

MODULES = (post_topic, store_reports, markets, training, analytics, store_writes, streams)

# The heavier streaming and training jobs are checked at one scale only.
ODD_SKIP = {n for n in reference.names() if n.startswith("stream_")}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def check(spark, name, folder):
    df = job(name)(spark, folder)
    got = df.collect()
    con = duckdb_for(folder)
    res = con.execute(reference.reference_sql(name))
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sf001(spark, name):
    check(spark, name, tables_dir("sf0.01"))


@pytest.mark.parametrize("name", [n for n in reference.names() if n not in ODD_SKIP])
def test_matches_reference_odd(spark, name):
    folder = tables_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    check(spark, name, folder)
