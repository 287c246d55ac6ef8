"""Near duplicates by SimHash fingerprints within a few bits of each other.

Pairs within ``max_bits`` are found by the general pigeonhole principle (Qin
et al., ICDE 2018). The 64 bits are dealt to partitions, correlated bits
together. If the bits that may differ are shared out among the partitions,
one unit each and ``max_bits + 1`` in all, then two near fingerprints agree in
some partition up to one bit less than its share. Every fingerprint chooses
its own shares: dynamic programming minimises the candidates that counts of
all partition values predict, so it avoids values that many others have.

Fingerprints that meet at a partition value are compared bit by bit there, and
only links that connect something new leave the task, so a large group of near
copies gives about as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.arrow import text_slices
from moodcast.operators.components import connected_components
from moodcast.sources.workspace import ensure_checkpoint_dir

BITS = 64
PARTITIONS = 4
WIDTH = BITS // PARTITIONS
SEED = 42
# What sending one more row costs, counted in comparisons of two fingerprints.
ROW_COST = 100
# Larger groups at one partition value are compared in pairs of blocks.
BLOCK = 1_000_000


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of a whole text; A-Z count as lower case, no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, n, 65_536):
        part = hashes[lo:lo + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id") -> DataFrame:
    """``key`` and fingerprint (the 64 bits as a signed long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = np.array([simhash(t, shingle_words) for t in part.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), "text").mapInArrow(run, f"key {kind}, fingerprint long")
            .withColumnRenamed("key", key))


def _task_sums(prints: DataFrame, count) -> dict[int, float]:
    """Sums over all fingerprints of what ``count`` makes of a batch: an array of
    fixed length, added up in each task first, of which non-zero places are sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count(b.column(0).to_numpy().view(np.uint64)) for b in batches if b.num_rows), np.zeros(1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at].astype(float))], ["at", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
    return {r["at"]: r.n for r in sums.collect()}


def bit_groups(prints: DataFrame) -> list[list[int]]:
    """The 64 bit positions in PARTITIONS groups, correlated bits together."""
    def together(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack([np.ones(len(values)), (values[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)])
        return (bits.T @ bits).ravel()

    sums = np.zeros((BITS + 1) ** 2)
    for at, n in _task_sums(prints, together).items():
        sums[at] = n
    sums = sums.reshape(BITS + 1, BITS + 1)
    n, ones = max(sums[0, 0], 1), sums[0, 1:] / max(sums[0, 0], 1)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    alike = np.abs(sums[1:, 1:] / n - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, groups = set(range(BITS)), []
    while left:
        group = [max(left, key=lambda b: alike[b, list(left)].sum())]
        left.discard(group[0])
        while len(group) < WIDTH:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def partition_values(prints: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The bits of each group as one integer: an array (fingerprint, partition)."""
    one = np.uint64(1)
    return np.stack([sum(((prints >> np.uint64(b)) & one) << np.uint64(i) for i, b in enumerate(g)) for g in groups],
                    axis=1).astype(np.int64)


def counts_within(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """For every partition value, how many fingerprints have a value within 0..max_bits
    bits: an array (partition, value, bits) from the counts per (partition, value)."""
    exactly = [counts, *(np.zeros_like(counts) for _ in range(max_bits))]
    values = np.arange(counts.shape[1])
    for bit in range(WIDTH):
        exactly = [exactly[0], *(exactly[d] + exactly[d - 1][:, values ^ (1 << bit)] for d in range(1, max_bits + 1))]
    return np.cumsum(np.stack(exactly, axis=2), axis=2)


def shares(within: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Units dealt to each partition of each fingerprint, ``max_bits + 1`` in all, with
    the fewest expected candidates. A share of s finds values within s - 1 bits."""
    neighbours = np.cumsum([len(list(combinations(range(WIDTH), d))) for d in range(max_bits + 1)]) - 1
    total = max_bits + 1
    best = np.full((len(values), total + 1), np.inf)
    best[:, 0] = 0
    choice = np.zeros((PARTITIONS, len(values), total + 1), dtype=np.int64)
    for p in range(PARTITIONS):
        cost = np.concatenate([np.zeros((len(values), 1)), within[p, values[:, p]] + ROW_COST * neighbours], axis=1)
        options = np.stack([np.pad(best[:, :total + 1 - s] + cost[:, s:s + 1], ((0, 0), (s, 0)), constant_values=np.inf)
                            for s in range(total + 1)], axis=2)
        choice[p], best = options.argmin(axis=2), options.min(axis=2)
    dealt, left, rows = np.zeros((len(values), PARTITIONS), dtype=np.int64), np.full(len(values), total), np.arange(len(values))
    for p in reversed(range(PARTITIONS)):
        dealt[:, p] = choice[p, rows, left]
        left = left - dealt[:, p]
    return dealt


def links_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``max_bits`` apart that join the same
    components as all such links: each found fingerprint is linked once."""
    left, found = np.unique(prints), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found += [(at, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return found


def near_links(prints: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    groups = bit_groups(prints)

    def tally(values: np.ndarray) -> np.ndarray:
        at = partition_values(values, groups) + (np.arange(PARTITIONS) << WIDTH)
        return np.bincount(at.ravel(), minlength=PARTITIONS << WIDTH)

    counts = np.zeros(PARTITIONS << WIDTH, dtype=np.int64)
    for at, n in _task_sums(prints, tally).items():  # one number per partition value at most
        counts[at] = n
    counts = counts.reshape(PARTITIONS, -1)
    shared = prints.sparkSession.sparkContext.broadcast(counts)
    masks = [np.array([sum(1 << b for b in c) for d in range(1, bits + 1) for c in combinations(range(WIDTH), d)], dtype=np.int64)
             for bits in range(max_bits + 1)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row at every own partition value, and at those near it that the share covers."""
        within = counts_within(shared.value, max_bits)
        for batch in batches:
            for lo in range(0, batch.num_rows, 2_000):
                prints = batch.column(0).slice(lo, 2_000).to_numpy().view(np.uint64)
                values = partition_values(prints, groups)
                dealt = shares(within, values, max_bits)
                for p in range(PARTITIONS):
                    for share in np.unique(dealt[:, p]):
                        own = dealt[:, p] == share
                        around = np.concatenate([[0], masks[share - 1] if share > 1 else []]).astype(np.int64)
                        value = (values[own, p][:, None] ^ around).ravel()
                        who = np.repeat(prints[own], len(around))
                        n_blocks = -(-np.maximum(shared.value[p, value], 1) // block)
                        mine = (who % n_blocks.astype(np.uint64)).astype(np.int64)
                        for other in range(int(n_blocks.max(initial=0))):
                            here = other < n_blocks
                            pair = np.stack([np.minimum(mine, other), np.maximum(mine, other)])[:, here]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array((p << WIDTH) + value[here]), pa.array(pair[0] * (1 << 20) + pair[1]),
                                 pa.array(who[here].view(np.int64)), pa.array(np.full(here.sum(), share > 0))],
                                ["value", "blocks", "fingerprint", "asks"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            prints, asks = (np.concatenate(x) for x in zip(*group))
            found = links_within(prints, max_bits) if len(prints) > 1 and asks.any() else []
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        group, place = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            value, blocks, prints, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((np.diff(value) != 0) | (np.diff(blocks) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(value)]):
                if place != (value[lo], blocks[lo]) and group:
                    if len(group) > 1 or len(group[0][0]) > 1:
                        yield links(group)
                    group = []
                place = (value[lo], blocks[lo])
                group.append((prints[lo:hi].view(np.uint64), asks[lo:hi]))
        if group:
            yield links(group)

    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.select("fingerprint").mapInArrow(place, "value long, blocks long, fingerprint long, asks boolean")
            .repartition(n, "value", "blocks").sortWithinPartitions("value", "blocks")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits, the row's own included; null only if all keys
    in reach are null. Null and empty texts have fingerprint zero, which links
    like any other. Copies share one fingerprint and are never paired up.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, key).withColumnRenamed(key, "key").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    components = connected_components(near_links(prints, max_bits)).withColumnRenamed("id", "fingerprint")
    reached = prints.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    named = reached.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
