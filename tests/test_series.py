"""Bursts and change points against exhaustive search over short series."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from moodcast.operators.bursts import burst_hours, term_bursts
from moodcast.operators.change_points import cheapest_cut, sentiment_runs


def test_no_assignment_of_burst_hours_is_cheaper():
    rng = np.random.default_rng(2)
    totals = rng.integers(1, 30, 9).astype(float)
    counts = np.minimum(rng.poisson([[0.5, 0.5, 9, 9, 0.5, 0, 6, 0, 1]], (40, 9)), totals).astype(float)
    counts = counts[(counts.sum(axis=1) > 0) & (counts.sum(axis=1) < totals.sum() / 2)]
    found, _ = burst_hours(counts, totals)
    assert found.any()
    for row, got in zip(counts, found):
        p = row.sum() / totals.sum()
        calm, burst = (-(row * math.log(q) + (totals - row) * math.log(1 - q)) for q in (p, 2 * p))

        def cost(state):
            opened = sum(s and not before for before, s in zip((0, *state), state))
            return round(sum(b if s else c for s, c, b in zip(state, calm, burst)) + opened * math.log(len(row)), 9), sum(state)

        assert cost(tuple(got.astype(int))) == min(map(cost, itertools.product((0, 1), repeat=len(row))))


def test_planted_burst_is_found(spark):
    """Made-up posts: "flood" is rare but for three hours; "market" is frequent and steady."""
    start = 1_772_366_400
    rows = [(f"{'market' if i % 3 == 0 else 'prices'} w{i % 7}{' flood!' if 40 <= hour < 43 and i < 8 or hour % 25 == 0 and i == 0 else ''}", float(start + hour * 3600 + i))
            for hour in range(100) for i in range(12) if hour != 41]
    docs = spark.createDataFrame([*rows, (None, float(start)), ("flood", None)], "text string, timestamp double")
    (got,) = term_bursts(docs).collect()
    hours = [dt.datetime.fromtimestamp(start + h * 3600, dt.timezone.utc).replace(tzinfo=None) for h in (40, 42)]
    assert (got.term, got.first_hour, got.last_hour, got.n_docs) == ("flood", *hours, 16) and got.strength > math.log(99)
    assert term_bursts(docs.limit(0)).count() == 0


def brute(hours, least):
    scores = np.concatenate(hours)
    fee = 2 * scores.var() * math.log(len(scores))
    best = None
    for k in range(len(hours)):
        for cut in itertools.combinations(range(1, len(hours)), k):
            parts = [np.concatenate(hours[a:b]) for a, b in zip((0, *cut), (*cut, len(hours)))]
            if k and min(map(len, parts)) < least:
                continue
            cost = sum(((p - p.mean()) ** 2).sum() + fee for p in parts)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, [0, *cut])
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_no_cut_is_cheaper(seed):
    rng = np.random.default_rng(seed)
    levels = rng.choice([-0.6, 0.0, 0.5], 10).repeat(rng.integers(1, 4, 10))[:10] if seed % 4 else np.zeros(10)
    hours = [np.round(level + rng.normal(0, 0.1 * (seed % 4), rng.integers(1, 8)), 2) for level in levels]
    numbers = [np.array([f(h) for h in hours], dtype=float) for f in (len, np.sum, lambda h: (h ** 2).sum())]
    for least in (3, 10):
        assert cheapest_cut(*numbers, least) == brute(hours, least)


def test_runs_per_symbol(spark):
    rows = [(f"{i}", "UP", 3600.0 * (i // 4), 0.8 if i >= 40 else -0.2 + 0.01 * (i % 3)) for i in range(80)]
    rows += [(f"{i}", "FLAT", 3600.0 * i, 0.5) for i in range(50)] + [("x", "ONE", 0.0, 0.1), ("y", "ONE", None, 0.1), ("z", "NONE", 5.0, None)]
    got = sentiment_runs(spark.createDataFrame(rows, "doc_id string, symbol string, timestamp double, score double")).collect()
    hour = {r: [(x.first_hour.hour, x.last_hour.hour, x.n_mentions) for x in sorted(got, key=lambda x: x.first_hour) if x.symbol == r] for r in ("UP", "ONE")}
    assert hour == {"UP": [(0, 9, 40), (10, 19, 40)], "ONE": [(0, 0, 1)]}
    assert [x.n_mentions for x in got if x.symbol == "FLAT"] == [50] and not [x for x in got if x.symbol == "NONE"]
    assert {round(x.avg_score, 3) for x in got if x.symbol == "UP"} == {0.8, -0.19}
