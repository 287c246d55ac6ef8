"""Running calls and usual prices where windows cross the borders of chunks."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from moodcast.operators import backtest, outliers


@pytest.mark.parametrize("chunk_rows", [5, 7, 1000])
def test_spells_cross_chunks(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    scores = [rng.choice([0.5, -0.5, 0.0, None]) for _ in range(60)] + [None] * 12 + [0.3] * 40 + [-0.4] * 25
    docs = [(f"{1_700_000_000 + i:08x}{i:016x}", score) for i, score in enumerate(scores)]
    docs.append(("zz-unreadable", -1.0))
    want = []
    for i, (doc_id, _) in enumerate(docs):
        known = [s for _, s in docs[max(0, i - 4):i + 1] if s is not None]
        mean = sum(known) / len(known) if known else None
        signal = None if mean is None else "bullish" if mean > 1e-9 else "bearish"
        if not want or want[-1][1] != signal:
            want.append([doc_id, signal, 0])
        want[-1][2] += 1
    got = backtest.signal_spells(spark.createDataFrame(docs, "doc_id string, score double").repartition(6), 5, chunk_rows).orderBy("spell").collect()
    assert [[r.first_doc_id, r.signal, r.n_docs] for r in got] == want
    assert [r.ended_at for r in got[:-1]] == [r.started_at for r in got[1:]] and got[-1].ended_at is None
    assert all(r.started_at is None for r in got if r.first_doc_id.startswith("zz"))


def test_calls_are_counted_by_outcome(spark):
    rows = [("A", "bullish", 0.1), ("A", "bullish", -0.1), ("A", "bullish", None), ("A", "bearish", -0.2), ("A", "bearish", 0.0), ("A", None, 0.3)]
    got = backtest.calls_kept(spark.createDataFrame(rows, "symbol string, signal string, price_return double"))
    assert sorted(map(tuple, got.collect()), key=str) == [("A", "bearish", 2, 2, 1), ("A", "bullish", 3, 2, 1), ("A", None, 1, 1, 0)]


@pytest.mark.parametrize("chunk_rows", [10, 13, 1000])
def test_usual_price_at_chunk_borders(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    start = dt.datetime(2024, 5, 6, 14)
    prints = [(i, symbol, start + dt.timedelta(seconds=rng.randrange(40)), rng.choice([10.0, 11.0, 9.5, 1000.0, 0.1]))  # many ties in time
              for i, symbol in enumerate(["BUSY"] * 120 + ["TWO"] * 2 + ["ONE"])]
    want = {}
    for symbol in ("BUSY", "TWO", "ONE"):
        mine = sorted((t, i, price) for i, s, t, price in prints if s == symbol)
        for at, (_, i, price) in enumerate(mine):
            around = [p for *_, p in mine[max(0, at - 10):at] + mine[at + 1:at + 11]]
            want[i] = statistics.median(around) if around else None
    table = spark.createDataFrame(prints, "tick_id long, symbol string, tick_time timestamp, price double").repartition(5)
    got = outliers.with_usual_price(table, chunk_rows=chunk_rows).withColumn("outlier", outliers.is_outlier()).collect()
    assert {r.tick_id: r.usual_price for r in got} == pytest.approx(want) and len(got) == len(prints)
    assert {r.tick_id for r in got if r.outlier} == {
        i for i, *_, price in prints if want[i] is not None and (price > 5 * want[i] or price < want[i] / 5)}
