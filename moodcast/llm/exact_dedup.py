"""Exact duplicates by composable polynomial fingerprints.

The fingerprint of a text is a polynomial in its bytes, taken modulo two
primes. Fingerprints compose: that of two joined pieces is the first one's,
shifted by the second one's length, plus the second's. So a text of any
length is hashed piece by piece, and pieces hashed apart can be put together.
Texts with equal fingerprints are then compared piece by piece; where a
piece differs, a digest of the whole text tells the texts apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.arrow import text_slices
from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

# (prime, base) of the two polynomials; products of residues fit in 62 bits.
POLYNOMIALS = ((2_147_483_647, 1_402_946_077), (2_147_483_629, 911_382_323))
PIECE = 1 << 20  # bytes hashed, or compared, at once


@cache
def _powers(prime: int, base: int) -> np.ndarray:
    """base**i modulo prime for every position i of a piece."""
    powers = np.ones(PIECE, dtype=np.int64)
    filled = 1
    while filled < PIECE:
        powers[filled:2 * filled] = powers[:filled] * pow(base, filled, prime) % prime
        filled *= 2
    return powers


def piece_fingerprint(piece: bytes, polynomials=POLYNOMIALS) -> tuple[int, ...]:
    """One residue per polynomial for at most PIECE bytes."""
    values = np.frombuffer(piece, dtype=np.uint8)[::-1].astype(np.int64)
    return tuple(int(values @ _powers(p, x)[:len(values)] % p) for p, x in polynomials)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int, polynomials=POLYNOMIALS) -> tuple[int, ...]:
    """Fingerprint of two joined texts from theirs and the second one's length in bytes."""
    return tuple((a * pow(x, right_length, p) + b) % p for a, b, (p, x) in zip(left, right, polynomials))


def pieces(text: str | None) -> Iterator[bytes]:
    """The UTF-8 bytes of ``text`` without ASCII white space, PIECE bytes at a time."""
    whole = b"".join((text or "").encode().split())
    for start in range(0, len(whole), PIECE):
        yield whole[start:start + PIECE]


def duplicates(docs: DataFrame, key: str = "doc_id", polynomials=POLYNOMIALS) -> DataFrame:
    """One row per row of ``docs``: key, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after all ASCII white space is deleted; a
    null text counts as empty. Of equal texts the one with the most code points
    stays, then the one with the smallest key (null keys last); of wholly
    repeated rows one stays. ``text_sha256`` is of the text without white space.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), "text")

    def hashed(text: str | None) -> tuple[int, int, str]:
        total, length, digest = (0,) * len(polynomials), 0, hashlib.sha256()
        for piece in pieces(text):
            total = combine(total, piece_fingerprint(piece, polynomials), len(piece), polynomials)
            length += len(piece)
            digest.update(piece)
        return total[0] << 31 | total[1], length, digest.hexdigest()

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            column = part.column("text").to_pylist()
            prints, lengths, digests = zip(*map(hashed, column))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(t or "") for t in column], pa.int64()), pa.array(prints, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(digests)], ["key", "n_chars", "print", "length", "text_sha256"])

    rows = (texts.mapInArrow(fingerprint, f"key {kind}, n_chars long, print long, length long, text_sha256 string")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    same = ["print", "length"]
    shared = rows.groupBy(same).count().where("count > 1").select(same).checkpoint()

    def text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                value, length, _ = hashed(text)
                for number, piece in enumerate(pieces(text)):
                    yield pa.RecordBatch.from_pydict({"print": [value], "length": [length], "number": [number], "piece": [piece]})

    # Tasks merge equal pieces before the shuffle, so a thousand copies send
    # one. Two different pieces at one place mean two different texts.
    differing = (texts.mapInArrow(text_pieces, "print long, length long, number long, piece binary")
                 .join(broadcast_if_small(shared), same, "left_semi")
                 .groupBy(*same, "number", "piece").agg(F.lit(1).alias("one"))
                 .groupBy(*same, "number").count().where("count > 1")
                 .select(*same, F.lit(True).alias("differs")).distinct().checkpoint())
    rows = rows.join(broadcast_if_small(differing), same, "left").withColumn(
        "apart", F.when(F.col("differs"), F.col("text_sha256")).otherwise(""))
    same.append("apart")
    first = F.struct(-F.col("n_chars"), F.col("key").isNull(), "key", "row")
    groups = (rows.groupBy(same).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select(*same, F.col("first.key").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"))
    single = F.col("group_size").isNull()
    return rows.join(broadcast_if_small(groups), same, "left").select(
        F.col("key").alias(key), F.when(single, F.col("key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")
