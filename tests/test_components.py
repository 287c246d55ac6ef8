"""Connected components against hand-made graphs."""

import random

from moodcast.operators.components import connected_components


def components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    return {r.id: r.component for r in rows}


def test_long_chain_ring_and_star(spark):
    ids = list(range(60))
    random.Random(4).shuffle(ids)
    chain = list(zip(ids, ids[1:]))
    ring = [(100 + i, 100 + (i + 1) % 7) for i in range(7)]
    star = [(250, 200 + i) for i in range(50)]
    got = components(spark, chain + ring + star)
    want = {i: 0 for i in ids} | {100 + i: 100 for i in range(7)} | {200 + i: 200 for i in range(51)}
    assert got == want


def test_self_links_repeats_and_nulls_add_nothing(spark):
    assert components(spark, [(5, 5), (None, 3), (4, None), (2, 1), (1, 2), (2, 1)]) == {1: 1, 2: 1}
    assert components(spark, []) == {}
