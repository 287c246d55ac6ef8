"""Vendor payloads: status, bars, latest close and the price board."""

from __future__ import annotations

import datetime as dt

from moodcast.operators import quotes

SCHEMA = "fetch_id bigint, symbol string, fetched_at timestamp, payload string"
T0 = dt.datetime(2024, 1, 2, 15, 0, 0)
GOOD = ('{"Time Series (5min)": {"2024-01-02 09:35:00": {"4. close": "101.50"}, '
        '"2024-01-02 09:30:00": {"4. close": "100.25"}}}')
NA = ('{"Time Series (5min)": {"2024-01-02 09:35:00": {"4. close": "n/a"}, '
      '"2024-01-02 09:30:00": {"4. close": "100.25"}}}')


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_status_cases(spark):
    rows = [(1, "A", T0, GOOD), (2, "B", T0, NA), (3, "C", T0, '{"Note": "limit"}'),
            (4, "D", T0, '{"Time Series (5min)": {}}'), (5, "E", T0, '{oops'), (6, "F", T0, ""),
            (7, "G", T0, '[1, 2]'), (7, "G", T0, '[1, 2]')]
    got = {r.fetch_id: (r.status, r.n_bars, r.n_bad_close)
           for r in quotes.status(frame(spark, rows)).collect()}
    assert got == {1: ("ok", 2, 0), 2: ("ok", 2, 1), 3: ("empty", 0, 0), 4: ("empty", 0, 0),
                   5: ("failed", 0, 0), 6: ("failed", 0, 0), 7: ("failed", 0, 0)}


def test_latest_close_skips_unreadable_close(spark):
    rows = [(1, "A", T0, GOOD), (2, "B", T0, NA), (3, "C", T0, '{"Note": "limit"}')]
    got = {r.symbol: (r.bar_time, r.close) for r in
           quotes.latest_close(frame(spark, rows)).collect()}
    assert got == {"A": (dt.datetime(2024, 1, 2, 9, 35), 101.5),
                   "B": (dt.datetime(2024, 1, 2, 9, 30), 100.25)}


def test_newest_fetch_wins_and_merge_is_idempotent(spark):
    later = GOOD.replace("101.50", "102.00")
    rows = [(1, "A", T0, GOOD), (2, "A", T0 + dt.timedelta(minutes=5), later)]
    bars = quotes.counting_bars(frame(spark, rows))
    merged = quotes.merged_bars(bars)
    got = {(r.bar_time.minute, r.close, r.fetch_id) for r in merged.collect()}
    assert got == {(35, 102.0, 2), (30, 100.25, 2)}
    again = quotes.merged_bars(bars.select(*merged.columns).unionByName(merged))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in merged.collect()}


def test_bar_fields_parse_or_null(spark):
    payload = ('{"Time Series (5min)": {"2024-01-02 09:35:00": {"1. open": "1.5", "2. high": "2", '
               '"3. low": " 1.0 ", "4. close": "1.75", "5. volume": "120"}, '
               '"not a time": {"4. close": "3"}, "2024-13-02 09:35:00": {"4. close": "3"}}}')
    rows = {r.bar_time_text: r for r in quotes.bars(frame(spark, [(1, "A", T0, payload)])).collect()}
    r = rows["2024-01-02 09:35:00"]
    assert (r.open, r.high, r.low, r.close, r.volume) == (1.5, 2.0, 1.0, 1.75, 120)
    assert rows["not a time"].bar_time is None and rows["2024-13-02 09:35:00"].bar_time is None
