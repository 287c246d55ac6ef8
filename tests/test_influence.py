"""Influence of accounts against the dense solution of its equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from moodcast.operators.influence import influence, repost_links


def solved(links, damping=0.85):
    names = sorted({name for link in links for name in link})
    at = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for account, reposted in links:
        passed[at[reposted], at[account]] = 1
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / len(names))
    values = np.linalg.solve(np.eye(len(names)) - damping * passed, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, values))


@pytest.mark.parametrize("links_per_task", [1_000_000, 7])
def test_matches_the_dense_solution(spark, links_per_task):
    """One account has a third of all links; with the small bound it is spread over many keys."""
    rng = random.Random(6)
    links = {(f"u{rng.randrange(60)}", f"u{rng.randrange(90)}") for _ in range(160)}
    links |= {("hub", f"u{i}") for i in range(80)} | {(f"u{i}", "hub") for i in range(40)}
    links |= {("alone", "pair"), ("pair", "alone")}  # a circle that nothing leaves
    links = {(a, b) for a, b in links if a != b}
    got = {r.account: r for r in influence(spark.createDataFrame(sorted(links), "account string, reposted string"), links_per_task=links_per_task).collect()}
    want = solved(links)
    assert set(got) == set(want)
    assert sum(r.influence for r in got.values()) == pytest.approx(1, abs=1e-9)
    for name, value in want.items():
        assert got[name].influence == pytest.approx(value, rel=1e-3)
        assert got[name].n_reposted == sum(a == name for a, _ in links)
        assert got[name].n_reposters == sum(b == name for _, b in links)


def test_links_come_from_reposts(spark):
    posts = [("Ann", "RT @bob: hello"), ("ann", "rt @BOB: again"), ("bob", "RT @Bob: me"), (None, "RT @bob: x"), ("cy", "see RT @bob: x"),
             ("cy", "RT @b-b: x"), ("cy", "RT @dee_9:"), ("cy", None)]
    got = repost_links(spark.createDataFrame(posts, "user string, text string"))
    assert sorted(map(tuple, got.collect())) == [("ann", "bob"), ("cy", "dee_9")]
    assert influence(got.limit(0)).count() == 0
