"""Positions in a grouped and in a global order."""

from __future__ import annotations

import random

from moodcast.operators.positions import with_positions


def test_positions_match_a_plain_sort(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 6 + ["a", None]), rng.randrange(400), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = with_positions(table, ["g"], ["v", "id"]).collect()
    for group in ("hot", "a", None):
        mine = sorted((v, i) for g, v, i in rows if g == group)
        assert sorted((r.position, r.v, r.id, r.n_rows) for r in got if r.g == group) == [
            (n, v, i, len(mine)) for n, (v, i) in enumerate(mine)]
    everything = with_positions(table, [], ["v"]).collect()
    assert sorted(r.position for r in everything) == list(range(3000))
    assert [r.v for r in sorted(everything, key=lambda r: r.position)] == sorted(v for _, v, _ in rows)


def test_no_rows(spark):
    assert with_positions(spark.createDataFrame([], "g string, v int"), ["g"], ["v"]).count() == 0
