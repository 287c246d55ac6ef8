"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from conftest import duckdb_for, tables_dir

from moodcast.plans import analytics

GOOD = """
WITH d AS (SELECT partition, "offset", any_value(timestamp) AS ts, any_value(value) AS value
           FROM post_messages GROUP BY partition, "offset"),
j AS (SELECT *, CASE WHEN TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
                     THEN decode(value)::JSON END AS js FROM d)
SELECT ts, js->>'$.user' AS u, json_type(js, '$.user') AS ut, js->>'$.text' AS text FROM j
WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.text') = 'VARCHAR'
  AND regexp_matches(js->>'$.text', '[^ \\t\\n\\r\\f\\v]')
  AND coalesce(json_type(js, '$.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(js, '$.user'), 'NULL') IN ('NULL', 'VARCHAR')
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    con = duckdb_for(folder)
    exact = dict(con.execute(f"SELECT CAST(ts AS DATE), count(DISTINCT u) FROM ({GOOD}) "
                             "WHERE ut = 'VARCHAR' GROUP BY 1").fetchall())
    got = {r.day: r.approx_users for r in
           analytics.approx_distinct_users_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


def _rank_ok(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= tol * n


def test_score_quantiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    con = duckdb_for(folder)
    rows = con.execute("SELECT CAST(to_timestamp(timestamp) AS DATE), score FROM scored_posts "
                       "WHERE timestamp IS NOT NULL AND score IS NOT NULL").fetchall()
    by_day = {}
    for d, s in rows:
        by_day.setdefault(d, []).append(s)
    for r in analytics.approx_score_quantiles(spark, folder).collect():
        vals = by_day[r.day]
        assert r.n_scores == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.day, q)


def test_latency_percentiles_within_rank_error(spark):
    folder = tables_dir("sf0.01")
    con = duckdb_for(folder)
    cols = {"VADER": "vader_latency", "Naive Bayes": "nb_latency", "Logistic Regression": "lr_latency"}
    for r in analytics.latency_percentiles(spark, folder).collect():
        vals = [x for (x,) in con.execute(f"SELECT {cols[r.scorer]} FROM scored_posts "
                                          f"WHERE {cols[r.scorer]} IS NOT NULL").fetchall()]
        assert r.n_values == len(vals) and r.max_latency == max(vals)
        assert math.isclose(r.mean, sum(vals) / len(vals), rel_tol=1e-9)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.scorer, q)


def test_frequent_texts_bounds(spark):
    folder = tables_dir("sf0.01")
    con = duckdb_for(folder)
    counts = dict(con.execute(f"SELECT text, count(*) FROM ({GOOD}) GROUP BY text").fetchall())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    rows = analytics.approx_frequent_texts(spark, folder).collect()
    assert len(rows) == 20 and [r["rank"] for r in rows] == list(range(1, 21))
    listed = {r.text for r in rows}
    for r in rows:
        assert abs(r.approx_count - counts[r.text]) <= 0.001 * n
        assert counts[r.text] >= c20 - 0.002 * n
    for t, c in counts.items():
        if c > c20 + 0.002 * n:
            assert t in listed
