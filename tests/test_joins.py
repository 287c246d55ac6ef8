"""The as-of price join and near-duplicate clusters against brute force."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from moodcast.operators import near_duplicates

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def _tokens(text):
    edge = ".,!?:;()[]#$@'\""
    import re
    return {t for t in (p.strip(edge) for p in re.split(r"[ \t\n\r\f\v]+", text.lower())) if t}


def brute_clusters(texts, t=0.8):
    items = sorted({x for x in texts if x is not None and _tokens(x)})
    sets = {x: _tokens(x) for x in items}
    parent = {x: x for x in items}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter >= t * (len(sets[a]) + len(sets[b]) - inter) - 1e-12:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in items:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for x in members:
                out[x] = (min(members), len(members))
    return out


def test_near_duplicates_match_brute_force(spark):
    # Made-up texts: templated variants, case and punctuation copies, a chain
    # of links, an empty word set and a null.
    texts = ["buy $TSLA now to the moon", "BUY $tsla NOW to the moon!!!", "buy tsla now to the moon rocket",
             "a b c d e", "a b c d f", "a b c e f", "a b c g h", "x", "x!", "", None, "...",
             "one two three four five six seven eight nine ten",
             "one two three four five six seven eight nine eleven",
             "totally different words here", "the market is up", "the market is up today"]
    texts = texts + texts[:5]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(df).collect()}
    assert got == brute_clusters(texts)
    # Every prefix group counts as oversized: the two-token join gives the same clusters.
    split = {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(df, max_group=0).collect()}
    assert split == got


def test_near_duplicates_on_store_sample(spark):
    from conftest import tables_dir
    from moodcast.sources.tables import read_table
    store = read_table(spark, tables_dir("sf0.001"), "scored_posts").select("text")
    texts = [r.text for r in store.collect()]
    want = brute_clusters(texts)
    got = {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(store).collect()}
    assert got == want
    split = {r.text: (r.cluster, r.size) for r in
             near_duplicates.clusters(store, max_group=1).collect()}
    assert split == want


def test_near_duplicates_split_deep_hot_groups(spark):
    # Made-up texts: every 10-word subset of one 12-word pool, so all sets
    # share their rarest tokens and prefix groups stay large for several
    # extra key tokens; the split result must still equal brute force.
    from itertools import combinations
    pool = [f"w{i:02d}" for i in range(12)]
    texts = [" ".join(c) for c in combinations(pool, 10)] + ["w00 w01 w02", "unrelated text here"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = brute_clusters(texts)
    assert len(want) >= 60
    for max_group in (2, 10, 100):
        got = {r.text: (r.cluster, r.size)
               for r in near_duplicates.clusters(df, max_group=max_group).collect()}
        assert got == want, max_group


def test_near_duplicates_of_long_texts_and_chains(spark):
    # Made-up texts: long ones that differ in few words, and a chain in which
    # only neighbours are similar.
    base = [f"long{i}" for i in range(1500)]
    texts = [" ".join(base), " ".join(base[:1300]), " ".join(base[:900])]
    texts += [" ".join(f"c{i + j:03d}" for j in range(12)) for i in range(120)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = brute_clusters(texts)
    assert len(want) == 122
    assert {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(df).collect()} == want


def test_near_duplicates_among_long_texts_with_one_ending(spark):
    # Made-up texts: 300 long ones that all end in the same 19 words, few of
    # them similar, and short ones that are all similar to one of them.
    rng = random.Random(5)
    ending = " ".join(f"end{i:02d}" for i in range(19))
    texts = [" ".join(f"w{rng.randint(0, 9)}" for _ in range(8)) + " " + ending for _ in range(300)]
    texts += ["one two three four", *[f"one two three four link{i}" for i in range(150)]]
    want = brute_clusters(texts)
    got = {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == want
    sets = near_duplicates.word_sets(spark.createDataFrame([(t,) for t in texts[300:]], "text string")).withColumnRenamed("text", "sid")
    assert near_duplicates.short_set_links(sets, Fraction(4, 5), 14).count() == 150


def test_near_duplicates_of_short_texts_at_each_size(spark):
    # Made-up texts of 3 to 14 words from a small pool, for thresholds that let
    # sets meet at subsets that are no set themselves.
    rng = random.Random(11)
    texts = []
    for n in range(3, 15):
        base = rng.sample(range(40), n)
        texts += [" ".join(f"w{w}" for w in {*base[i % 3:], *rng.sample(range(40), i % 3)}) for i in range(12)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for t in (0.6, 0.8, 0.9):
        assert {r.text: (r.cluster, r.size) for r in near_duplicates.clusters(df, t).collect()} == brute_clusters(texts, t), t


def test_words_of_a_text_are_split_once(spark):
    sets = near_duplicates.word_sets(spark.createDataFrame([("Up, up and AWAY!",), ("...",)], "text string"))
    assert [r.wset for r in sets.collect()] == [["and", "away", "up"]]
    assert sets._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
