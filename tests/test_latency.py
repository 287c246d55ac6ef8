"""Timing of scorers."""

from __future__ import annotations

from moodcast.operators import latency


def test_slow_scorers_read_the_posts_once(spark, monkeypatch):
    # Made-up times: reading takes one second, a scorer twenty more.
    runs = []

    def seconds(job):
        runs.append("class" in job.columns)
        return 21.0 if runs[-1] else 1.0

    monkeypatch.setattr(latency, "_seconds", seconds)
    posts = spark.range(10).coalesce(1)
    slow = [lambda rows: rows.withColumn("class", rows["id"])] * 2
    assert latency.seconds_per_call(posts, slow) == [2.0, 2.0]
    assert runs == [True, False, True]


def test_a_measurable_scorer_reads_the_posts_once(spark, monkeypatch):
    # Made-up times: reading takes a tenth of a second, a scorer half a second more.
    runs = []

    def seconds(job):
        runs.append("class" in job.columns)
        return 0.6 if runs[-1] else 0.1

    monkeypatch.setattr(latency, "_seconds", seconds)
    posts = spark.range(5_000).coalesce(1)
    scorers = [lambda rows: rows.withColumn("class", rows["id"])] * 3
    assert latency.seconds_per_call(posts, scorers) == [0.5 / 5_000] * 3
    assert runs == [True, False, True, True]
