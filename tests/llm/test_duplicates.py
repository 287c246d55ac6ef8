"""Exact and near duplicates against brute force over small made-up documents."""

import hashlib
import random

import numpy as np
import pytest

from moodcast.llm import exact_dedup, simhash
from moodcast.llm.rows import keyed, one_each, without

SCHEMA = "doc_id long, text string, component_id string, count int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(60)]
    near = []
    for text in base[:20] + base[:1] * 60:  # one large group of near copies
        parts = text.split()
        parts[rng.randrange(len(parts))] = rng.choice(words)
        near.append(" ".join(parts))
    return [None, "", " \n", "One", "one", "a b", *base, *near, *base[:3] * 4, " ".join(base * 60)]


def test_fingerprints_compose():
    piece = exact_dedup.piece_fingerprint
    a, b = b"some bytes", b"\x00\xffmore of them"
    assert exact_dedup.combine(piece(a), piece(b), len(b)) == piece(a + b)
    assert piece(b"\x00") == piece(b"")  # told apart by their lengths


@pytest.mark.parametrize("polynomials", [exact_dedup.POLYNOMIALS, ((3, 2), (2, 1))])
def test_exact_duplicates(spark, texts, polynomials):
    """The second pair of polynomials makes different texts collide all the time."""
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, "spaced  out", "spaced\tout", "spacedout"])]
    docs = spark.createDataFrame([*rows, (None, "spaced  out", "x", 1)], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in exact_dedup.duplicates(docs, polynomials=polynomials).collect()}
    groups = {}
    for i, text, *_ in [*rows, (None, "spaced  out")]:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), i is None, i or 0, i))
    for bare, members in groups.items():
        for *_, i in members:
            keep = min(members)[-1]
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(members), i == keep)
            assert got[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "same")] * 3 + [(2, "other")], "doc_id long, text string")
    got = exact_dedup.duplicates(docs).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in got) == [(1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True)]
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0


def components(prints, bits):
    found = []
    for p in prints:
        near = [c for c in found if any((p ^ q).bit_count() <= bits for q in c)]
        found = [c for c in found if c not in near] + [{p}.union(*near)]
    return found


def test_near_duplicates(spark, texts):
    docs = spark.createDataFrame([(i + 1, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, max_bits=3).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert prints == {i + 1: simhash.simhash(t, 3) for i, t in enumerate(texts)}
    for group in components(set(prints.values()), 3):
        ids = [i for i, p in prints.items() if p in group]
        assert {got[i].component_id for i in ids} == {min(ids)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_by_hand():
    import xxhash
    shingles = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a")]
    want = sum((sum(h >> b & 1 for h in shingles) >= 2) << b for b in range(64))
    assert simhash.simhash(" A b\tC\n d a", 3) == want
    assert simhash.simhash("A b", 3) == xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("block", [simhash.BLOCK, 5])
def test_links_connect_dense_groups_in_blocks(spark, block):
    """Random walks of few bits: groups whose members share most partition values."""
    rng = np.random.default_rng(7)
    prints = []
    for _ in range(12):
        at = int(rng.integers(0, 1 << 63))
        for _ in range(30):
            prints.append(at)
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                at ^= 1 << int(bit)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in set(signed)], "fingerprint long"), 3, block).collect()
    pairs = np.array([(r.a, r.b) for r in links]).view(np.uint64)
    assert all((int(a) ^ int(b)).bit_count() <= 3 for a, b in pairs)
    joined = {p: {p} for p in prints}
    for a, b in pairs.tolist():
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert {frozenset(c) for c in joined.values()} == {frozenset(c) for c in components(set(prints), 3)}


def test_rows_without_an_id_of_their_own_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "x"), (3, "c"), (None, "d"), (None, "e")], "doc_id long, text string")
    left = without(docs, keyed(docs).where("text IN ('c', 'x', 'd')"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "e"), (1, "a"), (2, "b"), (2, "b")]
    assert sorted((r.doc_id or 0, r.text) for r in one_each(left).collect()) == [(0, "e"), (1, "a"), (2, "b")]
