"""Taking rows out of a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

ROW_KEY = "__row_key"


def row_key(docs: DataFrame) -> Column:
    """What tells rows apart whose doc_id is null or repeated: the id and a hash of all else.

    Keys sort by doc_id, rows without one last. Only wholly repeated rows share one.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*[c for c in docs.columns if c != "doc_id"]).alias("content"))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its row keys as doc_id, for operators that name rows by doc_id."""
    return docs.withColumn("doc_id", row_key(docs))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, all columns, without the rows whose key is a doc_id of ``dropped``.

    Wholly repeated rows stay or go together. Only the keys of dropped rows
    are broadcast, and only while they are few.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = broadcast_if_small(dropped.select(F.col("doc_id").alias(ROW_KEY)).distinct().checkpoint())
    return docs.withColumn(ROW_KEY, row_key(docs)).join(keys, ROW_KEY, "left_anti").select(docs.columns)


def one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of wholly repeated rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumn(ROW_KEY, row_key(docs))
    repeated = marked.groupBy(ROW_KEY).count().where("count > 1").select(ROW_KEY).checkpoint()
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    return marked.join(repeated, ROW_KEY, "left_anti").unionByName(
        marked.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])).select(docs.columns)
