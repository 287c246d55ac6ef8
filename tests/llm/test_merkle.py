"""The Merkle manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from moodcast.llm import merkle

SCHEMA = "doc_id long, source string, text string, hash string, position int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def coded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def reduced(nodes):
    """The last hash above ``nodes``, and each node's siblings on the way as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, range(len(at))):
            first = at[i] // 3 * 3
            way.append((nodes[first:at[i]], nodes[at[i] + 1:first + 3]))
            at[i] //= 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def expected(rows, copies):
    groups = {}
    for row, copy in zip(rows, copies):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], digest(*map(coded, row[:3])), digest(*map(coded, copy[:3]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g], key=lambda leaf: (leaf[0], leaf[1] or 0, leaf[2])),) for g in order}
    trees = {g: (leaves, *reduced([leaf[2] for leaf in leaves])) for g, (leaves,) in trees.items()}
    root, upper = reduced([trees[g][1] for g in order])
    for g, way_up in zip(order, upper):
        leaves, subroot, ways = trees[g]
        for (_, key, leaf, shown), way in zip(leaves, ways):
            for before, after in way + way_up:
                shown = digest(*before, shown, *after)
            siblings = [h for before, after in way + way_up for h in before + after]
            yield key, leaf, subroot, root, digest(*siblings), shown, shown == root


@pytest.mark.parametrize("sizes", [{"b": 1}, {"a": 3, "é": 4, None: 10, "": 1}, {"big": 2300, "small": 730, **{f"s{i}": 1 for i in range(40)}}])
def test_proofs(spark, tmp_path, sizes):
    """Groups below, at and above the size that one link spans; null and empty values."""
    rows, key = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            key += 7
            rows.append((key % 5003, group, [None, "", "line\nline", "ü" * 9][key % 4], "x", 1))
    rows += [(None, *rows[0][1:])] + rows[:1] * 2  # no key; a repeated row
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    merkle.write_manifest(docs, str(tmp_path / "tree"), ["doc_id", "source", "text"],
                          presented={"text": F.replace("text", F.lit("\n"), F.lit(""))})
    got = merkle.prove(spark, str(tmp_path / "tree"), str(tmp_path / "proofs")).collect()
    copies = [(k, g, t and t.replace("\n", "")) for k, g, t, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows, copies)))


def test_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    merkle.write_manifest(docs, str(tmp_path / "tree"), ["text"])
    assert merkle.prove(spark, str(tmp_path / "tree"), str(tmp_path / "proofs")).count() == 0
