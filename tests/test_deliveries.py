"""Each message is passed on once, and only ranges of offsets are remembered."""

from __future__ import annotations

import random

import pytest
from test_streaming import DRAIN, land, message

from moodcast.sources.tables import SCHEMAS
from moodcast.streaming import jobs
from moodcast.streaming.deliveries import RANGES, sort_out


@pytest.mark.parametrize("block", [4, 1_000_000])
def test_ranges_match_a_plain_count(spark, block):
    rng = random.Random(block)
    seen, counts = spark.createDataFrame([], RANGES), {}
    for _ in range(4):
        offsets = [(rng.randrange(2), rng.randrange(60)) for _ in range(40)]
        batch = spark.createDataFrame([("posts", p, o, f"v{o}") for p, o in offsets], "topic string, partition int, `offset` bigint, value string")
        new, seen = sort_out(batch, seen, block)
        got = sorted((r.partition, r.offset) for r in new.collect())
        assert got == sorted(set(offsets) - set(counts))
        for o in offsets:
            counts[o] = counts.get(o, 0) + 1
        seen = seen.checkpoint()
        rows = seen.collect()
        covered = [(r.partition, o) for r in rows for o in range(r.first_offset, r.last_offset + 1)]
        assert sorted(covered) == sorted(counts)
        for r in rows:
            assert r.n_replays == sum(counts[r.partition, o] - 1 for o in range(r.first_offset, r.last_offset + 1))
            assert (r.partition, r.first_offset - 1) not in counts and (r.partition, r.last_offset + 1) not in counts


def test_a_million_messages_leave_one_range(spark):
    batch = spark.range(1_000_000, numPartitions=8).selectExpr("'posts' AS topic", "0 AS partition", "id AS offset")
    new, seen = sort_out(batch, spark.createDataFrame([], RANGES))
    assert new.count() == 1_000_000 and [tuple(r) for r in seen.collect()] == [("posts", 0, 0, 999_999, 0)]


def test_restarts_and_late_first_deliveries(spark, tmp_path):
    """Made-up posts: offset 3 first arrives in the third run, after a restart and a replay."""
    src, out, cp = (str(tmp_path / name) for name in ("topic", "out", "cp"))

    def drain():
        stream = spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src)
        jobs.pass_on_once(stream, out, cp, DRAIN).awaitTermination()
        passed = sorted(r.offset for r in spark.read.parquet(f"{out}/messages").collect())
        return passed, sorted(tuple(r)[2:] for r in jobs.read_offset_ranges(spark, out).collect())

    land(spark, src, [message(i, "a") for i in (0, 1, 2, 4, 5)] + [message(1, "a")] * 2)
    assert drain() == ([0, 1, 2, 4, 5], [(0, 2, 2), (4, 5, 0)])
    assert drain() == ([0, 1, 2, 4, 5], [(0, 2, 2), (4, 5, 0)])
    land(spark, src, [message(5, "a"), message(6, "a")])
    assert drain()[1] == [(0, 2, 2), (4, 6, 1)]
    land(spark, src, [message(3, "a")])
    assert drain() == (list(range(7)), [(0, 6, 3)])
