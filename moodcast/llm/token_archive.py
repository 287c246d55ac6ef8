"""Archive of token ids, packed with one Huffman code for the whole corpus.

Ids are counted over all documents; the counts give a canonical code whose
lengths are limited so that one table lookup decodes one token. Documents are
packed in key order into blocks that decode on their own. A block remembers
the bit offset of every ``CHECKPOINT``-th token, so a reader decodes all those
stretches side by side with array operations.

Layout: a Parquet dataset ``blocks`` (one row per block: its shard, the
number of ids before it in the shard, its documents' keys and token counts,
bit offsets and bits) and a dataset ``code`` (code length of every id used).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm.arrow import binaries, text_slices
from moodcast.llm.byte_bpe import ENCODED_BYTES, ByteBpe, tokenizer_on_tasks

MAX_BITS = 20  # longest code
BLOCK_TOKENS = 1_000_000  # a block is closed once it has as many
CHECKPOINT = 512


def id_width(n_ids: int) -> str:
    """The narrowest little-endian integer type for ids below ``n_ids``."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per id under ``limit`` bits (package-merge); 0 for unused ids."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    n = len(used)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit in codes of {limit} bits")
    if n < 2:
        lengths[used] = 1
        return lengths
    weights = counts[used].astype(np.int64)
    level, is_leaf = weights, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        is_leaf.append(order < n)
    take = 2 * n - 2
    for leaves in reversed(is_leaf):
        chosen = int(leaves[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class HuffmanCode:
    """Canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.lexsort((ids, lengths[ids]))]
        spans = 1 << (MAX_BITS - self.lengths[ids])
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (MAX_BITS - self.lengths[ids])
        # Every MAX_BITS-bit window maps to the id whose code begins it.
        self.id_at = np.zeros(1 << MAX_BITS, dtype=np.uint32)
        self.id_at[: spans.sum()] = np.repeat(ids, spans)
        self.length_at = np.ones(1 << MAX_BITS, dtype=np.uint8)
        self.length_at[: spans.sum()] = np.repeat(lengths[ids], spans)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every CHECKPOINT-th one."""
        lengths = self.lengths[ids]
        offsets = np.cumsum(lengths) - lengths
        word, room = offsets >> 5, (64 - (offsets & 31) - lengths).astype(np.uint64)
        bits = self.codes[ids] << room
        n_words = int(lengths.sum() >> 5) + 2
        # Codes do not overlap, so adding them up sets each word's bits exactly.
        words = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), n_words)
        words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
        return words.astype(">u4").tobytes(), offsets[::CHECKPOINT]

    def unpack(self, bits: bytes, checkpoints: np.ndarray, n_tokens: int) -> np.ndarray:
        """The ``n_tokens`` ids of a block, all stretches between checkpoints at once."""
        words = np.concatenate([np.frombuffer(bits, dtype=">u4").astype(np.uint64), np.zeros(2, np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((len(at), CHECKPOINT), dtype=np.uint32)
        for step in range(min(CHECKPOINT, n_tokens)):
            # Only the last stretch can end early; it then stays within the padding.
            np.minimum(at, 32 * (len(pairs) - 1), out=at)
            window = (pairs[at >> 5] >> (64 - MAX_BITS - (at & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
            out[:, step] = self.id_at[window]
            at += self.length_at[window]
        return out.ravel()[:n_tokens]


@lru_cache(maxsize=1)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, dtype=np.uint8))


def ended_ids(tokenizer: ByteBpe, texts: pa.Array, end_id: int, width: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts``, each closed by ``end_id``, and the bounds between texts."""
    ids, bounds = tokenizer.encode(texts)
    return np.insert(ids, bounds[1:], end_id).astype(width), bounds + np.arange(len(bounds))


def token_rows(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """``key`` and its ids with ``end_id`` appended, as little-endian unsigned integers.

    The last row of every task has no ids but counts: how often each id occurs in its rows.
    """
    bpe = tokenizer_on_tasks(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bpe()
        n_ids = max(tokenizer.n_ids, end_id + 1)
        width, total = id_width(n_ids), np.zeros(n_ids, dtype=np.int64)
        names, key_type = ["key", "ids", "counts"], None
        for part in text_slices(batches, size=ENCODED_BYTES):
            ids, bounds = ended_ids(tokenizer, part.column("text"), end_id, width)
            total += np.bincount(ids, minlength=n_ids)
            key_type = part.column(0).type
            yield pa.RecordBatch.from_arrays(
                [part.column(0), binaries(ids, bounds * ids.itemsize), pa.nulls(part.num_rows, pa.binary())], names)
        if key_type:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, key_type), pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(run, f"key {kind}, ids binary, counts binary")


def id_counts(tokens: DataFrame, n_ids: int) -> np.ndarray:
    """How often each id occurs in all rows, from the counts that the tasks left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, dtype=np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total += np.frombuffer(counts, dtype=np.int64)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], ["id", "n"])

    counts = np.zeros(n_ids, dtype=np.int64)
    # At most one row per id of the vocabulary reaches the driver.
    for row in tokens.select("counts").dropna().mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id") -> None:
    """Encode every whole text of ``docs`` and write the archive to the new folder ``path``.

    Each document is followed by ``end_id``; a null or empty text is that id
    alone. Documents lie in ascending ``key`` order, null keys first; equal
    keys keep one entry per row. An empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    bpe = tokenizer_on_tasks(spark, tokenizer_path)
    n_ids = max(bpe().n_ids, end_id + 1)
    width = id_width(n_ids)
    # Tokenising costs most, so it runs once: counting and packing read its result.
    token_rows(docs, tokenizer_path, end_id, key).write.option("compression", "zstd").parquet(f"{path}/tokens")
    written = spark.read.parquet(f"{path}/tokens")
    lengths = code_lengths(id_counts(written, n_ids)).tobytes()
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, before = _code(lengths), TaskContext.get().partitionId(), 0

        def block(keys: list, ids: list[bytes]) -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), dtype=width)
            bits, checkpoints = code.pack(flat)
            values = [shard, before, keys, [len(i) // int(width[-1]) for i in ids], checkpoints.astype("<u8").tobytes(), bits]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, layout)], schema=layout)

        keys, ids, size = [], [], 0
        for part in text_slices(batches, "ids"):
            layout = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("keys", pa.list_(part.schema.field("key").type)),
                                ("n_tokens", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("bits", pa.binary())])
            for k, i in zip(part.column("key").to_pylist(), part.column("ids").to_pylist()):
                keys.append(k)
                ids.append(i)
                size += len(i) // int(width[-1])
                if size >= BLOCK_TOKENS:
                    yield block(keys, ids)
                    before, keys, ids, size = before + size, [], [], 0
        if keys:
            yield block(keys, ids)

    tokens = written.where("ids is not null").select("key", "ids")
    (tokens.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").sortWithinPartitions("key")
     .mapInArrow(pack, _layout(docs.schema[key].dataType.simpleString())).write.parquet(f"{path}/blocks"))


def _layout(key_type: str) -> str:
    return f"shard int, before long, keys array<{key_type}>, n_tokens array<long>, checkpoints binary, bits binary"


def read_archive(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """key, start (ids of all documents before it) and ids (little-endian unsigned
    32-bit integers, end id included) of every document in the archive at ``path``."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first().lengths)
    blocks = spark.read.schema(_layout(key_type)).parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1)
                counts = np.array(b.column("n_tokens")[0].as_py(), dtype=np.int64)
                ids = code.unpack(b.column("bits")[0].as_py(), np.frombuffer(b.column("checkpoints")[0].as_py(), dtype="<u8"), int(counts.sum()))
                ends = np.cumsum(counts)
                starts = ends - counts
                # Arrow lists keep 32-bit offsets, so a block's ids go out in parts.
                for lo in range(0, len(counts), 1000):
                    part = slice(lo, lo + 1000)
                    yield pa.RecordBatch.from_arrays([
                        b.column("shard").take(pa.array([0] * len(counts[part]))), b.column("keys")[0].values[part],
                        pa.array(starts[part] + b.column("before")[0].as_py()),
                        pa.array([ids[s:e].astype("<u4").tobytes() for s, e in zip(starts[part], ends[part])], pa.binary())],
                        ["shard", "key", "start", "ids"])

    # One row per shard: a table as long as the write had tasks.
    totals = {r.shard: r.n for r in blocks.groupBy("shard").agg(
        F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).collect()}
    base, bases = 0, []
    for shard in sorted(totals):
        bases.append((shard, base))
        base += totals[shard]
    return (blocks.mapInArrow(unpack, f"shard int, key {key_type}, start long, ids binary")
            .join(F.broadcast(spark.createDataFrame(bases, "shard int, base long")), "shard")
            .select("key", (F.col("base") + F.col("start")).alias("start"), "ids"))
