"""Token counts of the documents in flat token files.

A flat token file is nothing but ids, one after another, each document closed
by an end-of-document id; no index says where documents begin. Files are read
in blocks of fixed size that cut documents anywhere. Every block is searched
for the end id with one array comparison, and a running sum over the blocks of
a file stitches the documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodcast.llm.arrow import text_slices
from moodcast.llm.byte_bpe import ENCODED_BYTES, tokenizer_on_tasks
from moodcast.llm.token_archive import ended_ids, id_width

BLOCK_BYTES = 2_000_000


def write_flat_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id") -> None:
    """Encode every whole text of ``docs`` into flat streams, one per task, in the new folder ``path``.

    The dataset has one row per block: file, block, ids (little-endian
    unsigned integers) and the keys of the documents that end in the block, in
    order, so that counts can be told apart by document afterwards.
    """
    bpe = tokenizer_on_tasks(docs.sparkSession, tokenizer_path)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file, number = bpe(), str(TaskContext.get().partitionId()), 0
        width = id_width(max(tokenizer.n_ids, end_id + 1))
        pending, keys, key_type = bytearray(), [], None

        def block(ids: bytes, ended: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file]), pa.array([number], pa.int64()), pa.array([bytes(ids)], pa.binary()),
                                               pa.array([ended], pa.list_(key_type))], ["file", "block", "ids", "keys"])

        for part in text_slices(batches, size=ENCODED_BYTES):
            key_type = part.schema.field(0).type
            ids, bounds = ended_ids(tokenizer, part.column("text"), end_id, width)
            for k, start, end in zip(part.column(0).to_pylist(), bounds, bounds[1:]):
                pending += ids[start:end].tobytes()
                while len(pending) > BLOCK_BYTES:
                    yield block(pending[:BLOCK_BYTES], keys)
                    del pending[:BLOCK_BYTES]
                    number, keys = number + 1, []
                keys.append(k)
        if pending:
            yield block(pending, keys)

    (docs.select(F.col(key).alias("key"), "text")
     .mapInArrow(run, f"file string, block long, ids binary, keys array<{kind}>")
     .write.option("compression", "zstd").parquet(path))


def flat_file_blocks(spark: SparkSession, path: str, pattern: str = "*.bin") -> DataFrame:
    """Blocks of the raw token files (each under 2 GB) in folder ``path``: file, block, ids."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                view = memoryview(content.as_buffer())
                for number, start in enumerate(range(0, len(view), BLOCK_BYTES)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([number], pa.int64()), pa.array([bytes(view[start:start + BLOCK_BYTES])], pa.binary())],
                        ["file", "block", "ids"])

    return files.mapInArrow(run, "file string, block long, ids binary")


def document_token_counts(blocks: DataFrame, end_id: int, width: str = "<u2") -> DataFrame:
    """One row per document of flat token files: file, ordinal, start, n_tokens, ended.

    ``blocks`` has file, block (rising within the file) and ids, as integers of
    numpy type ``width``. ``n_tokens`` counts the end id. Tokens after a file's
    last end id are a document with ``ended`` false; two end ids in a row
    enclose a document of one token. If ``blocks`` has ``keys`` (of the
    documents ending in each block), every row also has its ``key``.
    """
    has_keys = "keys" in blocks.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            ids = [np.frombuffer(b or b"", dtype=width) for b in part.column("ids").to_pylist()]
            ends = [np.flatnonzero(i == end_id).tolist() for i in ids]
            yield part.drop_columns(["ids"]).append_column("n", pa.array([len(i) for i in ids], pa.int64())).append_column(
                "ends", pa.array(ends, pa.list_(pa.int64())))

    columns = ["file", "block", *["keys"] * has_keys]
    found = blocks.select(*columns, "ids").mapInArrow(
        search, blocks.select(*columns).schema.add("n", "long").add("ends", T.ArrayType(T.LongType())))
    # A file has as many rows here as blocks; documents stay packed in them.
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    placed = found.withColumn("base", base).withColumn("ends", F.transform("ends", lambda e: e + F.col("base")))
    unended = (F.lead("block").over(order).isNull() & (F.col("base") + F.col("n") > F.coalesce(
        F.element_at("ends", -1), F.col("open"), F.lit(-1)) + 1))
    stitched = (placed
                .withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("open", F.last(F.when(F.size("ends") > 0, F.element_at("ends", -1)), ignorenulls=True).over(earlier))
                .withColumn("unended", unended)
                .withColumn("stops", F.when(F.col("unended"), F.concat("ends", F.array(F.col("base") + F.col("n") - 1))).otherwise(F.col("ends")))
                .withColumn("starts", F.concat(F.array(F.coalesce(F.col("open"), F.lit(-1)) + 1), F.transform("ends", lambda e: e + 1))))
    rows = stitched.select("*", F.posexplode("stops").alias("i", "stop"))
    start = F.get("starts", F.col("i"))
    return rows.select("file", (F.col("before") + F.col("i")).alias("ordinal"), start.alias("start"),
                       (F.col("stop") - start + 1).alias("n_tokens"), (F.col("i") < F.size("ends")).alias("ended"),
                       *[F.get("keys", F.col("i")).alias("key")] * has_keys)
