"""Per-user daily activity: repeat and near-duplicate shares against a brute-force count."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest
from conftest import tables_dir

from moodcast.operators import store
from moodcast.plans import analytics

DAY = 86400.0


def brute_force(rows, near, min_posts=10, min_share=0.5):
    """Expected report from plain Python over (user, timestamp, text) rows."""
    posts = {(u, t, x) for u, t, x in rows if u is not None and t is not None and x is not None}
    by_day = defaultdict(list)
    for u, t, x in posts:
        when = dt.datetime.fromtimestamp(round(t * 1_000_000) / 1_000_000, dt.timezone.utc)
        by_day[(u, when.date())].append(x)
    out = {}
    for key, texts in by_day.items():
        n = len(texts)
        repeated = 1 - len(set(texts)) / n
        near_share = sum(1 for x in texts if x in near) / n
        out[key] = (n, len(set(texts)), repeated, near_share,
                    n >= min_posts and max(repeated, near_share) >= min_share)
    return out


def collect(df):
    return {(r.user, r.day): (r.n_posts, r.n_distinct_texts, r.repeated_share,
                              r.near_duplicate_share, r.flagged) for r in df.collect()}


def assert_reports_equal(got, want):
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[1] == w[1] and g[4] == w[4], k
        assert g[2] == pytest.approx(w[2]) and g[3] == pytest.approx(w[3]), k


def test_small_rows(spark):
    # Made-up posts: a replayed copy, a bot repeating one text, a day
    # boundary, a near-duplicate text and rows with missing fields.
    rows = [("bot", 1000.0 + i, "buy now") for i in range(8)]
    rows += [("bot", 1000.0, "buy now"),            # replayed copy of a post: counts once
             ("bot", 2000.0, "buy now!!"),
             ("bot", 3000.0, "other"),
             ("bot", DAY + 5.0, "buy now"),          # next UTC day
             ("human", 100.0, "hello world"),
             ("human", 200.0, "good morning"),
             ("human", DAY - 0.0000004, "late"),     # rounds up into the next day
             (None, 100.0, "no user"),
             ("human", None, "no time"),
             ("human", 300.0, None)]
    near = {"buy now", "buy now!!"}
    posts = spark.createDataFrame(rows, "user string, timestamp double, text string")
    near_df = spark.createDataFrame([(x,) for x in sorted(near)], "text string")
    got = collect(store.activity_by_user_day(posts, near_df))
    want = brute_force(rows, near)
    assert_reports_equal(got, want)
    assert got[("bot", dt.date(1970, 1, 1))][:2] == (10, 3)
    assert got[("bot", dt.date(1970, 1, 1))][4] is True
    assert got[("human", dt.date(1970, 1, 1))][4] is False


def test_empty_near_set(spark):
    rows = [("u", float(i), "same") for i in range(12)]
    posts = spark.createDataFrame(rows, "user string, timestamp double, text string")
    near_df = spark.createDataFrame([], "text string")
    got = collect(store.activity_by_user_day(posts, near_df))
    assert_reports_equal(got, brute_force(rows, set()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_brute_force(spark, folder):
    path = tables_dir(folder)
    got = collect(analytics.bot_activity_report(spark, path))
    near = {r.text for r in analytics.near_duplicate_clusters(spark, path).select("text").collect()}
    pdf = pd.read_parquet(f"{path}/scored_posts.parquet", columns=["user", "timestamp", "text"])
    rows = [(None if pd.isna(u) else u, None if pd.isna(t) else float(t), None if pd.isna(x) else x)
            for u, t, x in pdf.itertuples(index=False)]
    want = brute_force(rows, near)
    assert_reports_equal(got, want)
    assert any(v[3] > 0 for v in want.values())


def test_long_texts_with_one_ending(spark, tmp_path):
    # Made-up posts: long texts that end in the same words, few of them similar.
    rng = random.Random(7)
    ending = " ".join(f"end{i:02d}" for i in range(19))
    rows = [("bot", float(i), " ".join(f"w{rng.randint(0, 9)}" for _ in range(8)) + " " + ending) for i in range(250)]
    rows += [("bot", 1000.0, "one two three four"), ("human", 5.0, "one two three four five")]
    spark.createDataFrame(rows, "user string, timestamp double, text string").write.parquet(f"{tmp_path}/scored_posts.parquet")
    sets = {x: set(x.split()) for _, _, x in rows}
    near = {x for x, a in sets.items() if any(x != y and len(a & b) >= 0.8 * len(a | b) for y, b in sets.items())}
    assert_reports_equal(collect(analytics.bot_activity_report(spark, str(tmp_path))), brute_force(rows, near))
