"""Removing passages that an earlier document already has.

A passage is a window of ``window`` consecutive words. Shuffling every window
of a corpus would move several times its text, so windows are found by an
anchor: the smallest hash among the short word runs inside the window. Equal
windows have equal anchors, and neighbouring windows mostly share theirs.
First the anchors that more than one document has are found; only windows
with such an anchor are then compared, by a hash of all their words together
with the anchor, 128 bits in all. The earliest document of every window comes
from a minimum that tasks combine before the shuffle, so a passage in a third
of all documents is no burden to any one task. Documents that repeat an
earlier one as a whole are known by their text and need no windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.arrow import text_slices
from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir, run_dir

ANCHOR_WORDS = 5
SLICE_BYTES = 1_000_000  # hashing takes some thirty times its text in memory
ROW_GROUP_BYTES = 16_000_000  # each writing task buffers as much
WHOLE = -1  # stands for every window of a text
LAST = (1 << 63) - 1  # where rows without an id stand in the order of documents


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring word hashes."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def hashed_windows(texts: list[str | None], window: int) -> tuple[np.ndarray, ...]:
    """For every window that lies within one text: number of the text, its first
    word's position, hash of its anchor and hash of its words."""
    split = [(t or "").encode().split() for t in texts]
    lengths = np.array([len(w) for w in split], dtype=np.int64)
    words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, int(lengths.sum()))
    whole = _runs(words, window)
    short = _runs(words, min(ANCHOR_WORDS, window))
    anchors = short[:len(whole)].copy()
    for k in range(1, window - min(ANCHOR_WORDS, window) + 1):
        np.minimum(anchors, short[k:k + len(whole)], out=anchors)
    text = np.repeat(np.arange(len(texts)), lengths)[:len(whole)]
    position = np.arange(len(whole)) - (np.cumsum(lengths) - lengths)[text]
    inside = position + window <= lengths[text]
    return text[inside], position[inside], anchors[inside].view(np.int64), whole[inside].view(np.int64)


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed, kept.

    Words are separated by ASCII white space. A word goes if any window over
    it also occurs in a document with a smaller doc_id; windows are judged on
    the texts as they came. ``kept`` joins the words that stay by one space.
    Null texts have no words. Rows without a doc_id come after all others and
    lose nothing to each other, and neither do rows that share a doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows that share an id but not a text must not mix up their positions.
    everything = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.xxhash64("text").alias("version"))
    texts = everything.where("text is not null").select("place", "version", F.crc32(F.col("text").cast("binary")).alias("check"), F.length("text").alias("length"))
    same = ["version", "check", "length"]
    originals = texts.groupBy(same).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    copies = (texts.join(broadcast_if_small(originals.checkpoint()), same).where("first < place")
              .select("place", "version").distinct().checkpoint())
    rows = everything.join(broadcast_if_small(copies), ["place", "version"], "left_anti")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            text, _, anchor, _ = hashed_windows(part.column("text").to_pylist(), window)
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            yield pa.RecordBatch.from_arrays([part.column("place").take(pa.array(text[new])), pa.array(anchor[new])], ["place", "anchor"])

    def several(group: DataFrame, *keys: str) -> DataFrame:
        """The keys that more than one document has, with the first of these."""
        return (group.groupBy(*keys).agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where("first < last").select(*keys, "first"))

    shared = several(rows.select("place", "text").mapInArrow(anchors, "place long, anchor long"), "anchor").select("anchor").checkpoint()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            text, position, anchor, whole = hashed_windows(part.column("text").to_pylist(), window)
            new = np.ones(len(text), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            starts = np.flatnonzero(new)
            of = pa.array(text[starts])
            yield pa.RecordBatch.from_arrays(
                [part.column("place").take(of), part.column("version").take(of), pa.array(position[starts], pa.int32()), pa.array(anchor[starts]),
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(text)), pa.int32()), pa.array(whole))],
                ["place", "version", "start", "anchor", "windows"])

    # Neighbouring windows with one anchor travel in one row until the anchor is known to be shared.
    # They are written as a table: checkpoints are not compressed.
    folder = run_dir(docs.sparkSession, "shared-windows")
    (rows.select("place", "version", "text")
     .mapInArrow(windows, "place long, version long, start int, anchor long, windows array<long>")
     .join(broadcast_if_small(shared, 5_000_000), "anchor", "left_semi").write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder))
    exploded = (docs.sparkSession.read.parquet(folder).select("*", F.posexplode("windows").alias("at", "window"))
                .select("place", "version", "anchor", "window", (F.col("start") + F.col("at")).alias("start")))
    repeated = several(exploded.select("place", "anchor", "window"), "anchor", "window").checkpoint()
    removed = (exploded.join(broadcast_if_small(repeated), ["anchor", "window"]).where("first < place")
               .groupBy("place", "version").agg(F.collect_list("start").alias("starts"))
               .unionByName(copies.withColumn("starts", F.array(F.lit(WHOLE)))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(part.column("text").to_pylist(), part.column("starts")):
                words = (text or "").encode().split()
                left = words
                if starts.is_valid and starts[0].as_py() == WHOLE:
                    left = words if len(words) < window else []
                elif starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    left = [words[i] for i in np.flatnonzero(stays)]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (everything.join(broadcast_if_small(removed.checkpoint(), 200_000), ["place", "version"], "left").select("doc_id", "text", "starts")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string"))
