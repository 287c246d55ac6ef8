"""Spans answered from hourly summaries against exact figures over the documents."""

from __future__ import annotations

import datetime as dt
import math
import random

from moodcast.operators import activity

DAY = 86_400
START = 1_772_323_200  # midnight UTC


def made_up(n, days, seed):
    rng = random.Random(seed)
    for _ in range(n):
        day = rng.choice(days)
        yield (START + day * DAY + rng.uniform(0, DAY - 1), rng.choice([None, *(f"user{i}" for i in range(900))]), rng.choice([None, rng.uniform(-1, 1)]), rng.expovariate(1000))


def check(rows, got):
    days = {int((t - START) // DAY) for t, *_ in rows if t is not None}
    assert len(got) == 2 * len(days)
    for r in got:
        day = (r.day - dt.datetime.fromtimestamp(START, dt.timezone.utc).date()).days
        inside = [row for row in rows if row[0] is not None and day - r.span_days < (row[0] - START) // DAY <= day]
        assert r.n_docs == len(inside)
        users = len({u for _, u, *_ in inside if u is not None})
        assert abs(r.n_users - users) <= 0.05 * users
        for value, column, q in ((r.median_score, 2, 0.5), (r.p95_latency, 3, 0.95)):
            known = sorted(row[column] for row in inside if row[column] is not None)
            if not known:
                assert value is None
                continue
            assert value in known and abs(known.index(value) + 1 - math.ceil(q * len(known))) <= 0.01 * len(known)


def test_spans_match_the_documents(spark, tmp_path):
    schema, base = "timestamp double, user string, score double, vader_latency double", str(tmp_path / "hours")
    first = [*made_up(6_000, range(0, 20), 1), (None, "x", 0.5, 0.1), (START + 55.0 * DAY, None, None, None)]
    table = activity.add_documents(spark, base, spark.createDataFrame(first, schema))
    assert table.count() == table.select("hour").distinct().count()
    check(first, activity.rolling(table).collect())
    # Later documents change the summaries of their own hours only.
    before = {r.hour: bytes(r.scores) for r in table.collect()}
    later = [*made_up(500, [19, 21], 2)]
    table = activity.add_documents(spark, base, spark.createDataFrame(later, schema))
    touched = {int(t // 3600) for t, *_ in later}
    changed = {r.hour for r in table.collect() if before.get(r.hour) != bytes(r.scores)}
    assert {int(h.replace(tzinfo=dt.timezone.utc).timestamp() // 3600) for h in changed} <= touched
    assert table.count() == table.select("hour").distinct().count()
    check(first + later, activity.rolling(table).collect())


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "timestamp double, user string, score double, vader_latency double")
    assert activity.rolling(activity.add_documents(spark, str(tmp_path / "hours"), docs)).count() == 0
