"""Decoding and validation of raw topic messages."""

from __future__ import annotations

import datetime as dt

from moodcast.operators import messages

SCHEMA = "partition int, `offset` bigint, timestamp timestamp, value binary"
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up message values covering every reject reason and member-type case.
VALUES = [
    (b'{"timestamp": 1772366400.25, "user": "user_1", "text": "good day"}', None, "ok"),
    (b'{"text": "extra fields", "user": "u", "timestamp": 1, "lang": "en"}', None, "ok"),
    (b'{"timestamp": "soon", "user": "a", "text": "x"}', "bad_type", "corrupt"),
    (b'{"timestamp": 1.5, "user": 7, "text": "x"}', "bad_type", "corrupt"),
    (b'{"timestamp": 1.5, "user": "a", "text": ["x"]}', "bad_type", "corrupt"),
    (b'{oops', "not_json", "corrupt"),
    (b'[1, 2, 3]', "not_object", "corrupt"),
    (b'"just text"', "not_object", "corrupt"),
    (b'', "not_json", "corrupt"),
    (None, "null_value", "corrupt"),
    (b'{"user": "a"}', "no_text", "no_text"),
    (b'{"user": "a", "text": null}', "no_text", "no_text"),
    (b'{"user": "a", "text": " \\t\\n "}', "no_text", "no_text"),
    (b'{"user": "a", "text": "\\u00a0"}', None, "ok"),
    (b'{"timestamp": null, "user": null, "text": "fine"}', None, "ok"),
    (b'\xff\xfe{"text": "x"}', "not_json", "corrupt"),
]


def frame(spark):
    rows = [(0, i, T0, v) for i, (v, _, _) in enumerate(VALUES)]
    # A replayed delivery: the same partition and offset again.
    rows.append((0, 0, T0, VALUES[0][0]))
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons(spark):
    got = {r["offset"]: r["reason"] for r in messages.decoded_messages(frame(spark)).collect()}
    assert len(got) == len(VALUES)
    for i, (_, reason, _) in enumerate(VALUES):
        assert got[i] == reason, (i, VALUES[i][0])


def test_decode_status_and_members(spark):
    rows = {r["offset"]: r for r in messages.decode_posts(frame(spark)).collect()}
    assert len(rows) == len(VALUES)
    for i, (_, _, status) in enumerate(VALUES):
        assert rows[i]["status"] == status, i
    assert rows[0]["user"] == "user_1" and rows[0]["text"] == "good day"
    assert rows[0]["event_time"] == dt.datetime(2026, 3, 1, 12, 0, 0, 250000)
    # The right-typed members of a corrupt row are kept.
    assert rows[2]["user"] == "a" and rows[2]["text"] == "x" and rows[2]["event_time"] is None
    assert rows[5]["user"] is None and rows[5]["text"] is None


def test_quarantine_keeps_raw_bytes(spark):
    q = {r["offset"]: r for r in messages.quarantine(frame(spark)).collect()}
    assert set(q) == {i for i, (_, reason, _) in enumerate(VALUES) if reason}
    assert q[5]["raw_value"] == b'{oops'


def test_dedupe_values_first_delivery(spark):
    v = b'{"text": "a", "user": "u", "timestamp": 1}'
    rows = [(1, 5, T0 + dt.timedelta(seconds=5), v), (0, 9, T0 + dt.timedelta(seconds=5), v),
            (2, 1, T0 + dt.timedelta(seconds=9), v), (2, 1, T0 + dt.timedelta(seconds=9), v),
            (0, 3, T0, None)]
    out = messages.dedupe_values(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    assert (out[0]["partition"], out[0]["offset"], out[0]["deliveries"]) == (0, 9, 3)


def test_offset_gaps_match_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for p in range(3):
        offs = sorted(rng.sample(range(1000, 1400), 300))
        rows += [(p, o) for o in offs] + [(p, offs[0])]
    df = spark.createDataFrame(rows, "partition int, `offset` bigint")
    want = set()
    for p in range(3):
        offs = sorted({o for q, o in rows if q == p})
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    # A tiny chunk forces gaps across chunk boundaries.
    got = {tuple(r) for r in messages.offset_gaps(df, chunk=16).collect()}
    assert got == want
