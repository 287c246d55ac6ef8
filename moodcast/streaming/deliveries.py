"""Passing each topic message on once, remembering only ranges of offsets.

A topic partition delivers its offsets nearly in order, so what has been seen is a
few ranges, however many messages there were. The ranges are a small table that
each micro-batch reads, extends and writes under its own number. A batch that is
run again after a failure starts from the same ranges and so decides the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.operators.sizing import broadcast_if_small
from moodcast.streaming.batch_log import BatchLog

RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, n_replays bigint"
BLOCK = 1_000_000  # offsets looked up, and put in order, together
PLACE = ["topic", "partition"]


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` with those that overlap or touch joined, their replays summed."""
    order = Window.partitionBy(*PLACE).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order))
            .groupBy(*PLACE, "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                        F.sum("n_replays").alias("n_replays")).drop("run"))


def sort_out(messages: DataFrame, seen: DataFrame, block: int = BLOCK,
             hold: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """The messages whose offsets are not in ``seen``, one row each, and the ranges seen afterwards.

    Rows of ``messages`` with one (topic, partition, offset) are whole copies.
    They are counted inside tasks before any shuffle. ``hold`` may persist the
    counted rows, which both results are taken from, and add columns to them.
    """
    counted = (messages.groupBy(*messages.columns).agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("block", F.floor(F.col("offset") / block)))
    known = broadcast_if_small(seen.select(
        *PLACE, "first_offset", "last_offset",
        F.explode(F.sequence(F.floor(F.col("first_offset") / block), F.floor(F.col("last_offset") / block))).alias("block")))
    same = [counted[c] == known[c] for c in (*PLACE, "block")] + [counted["offset"].between(known["first_offset"], known["last_offset"])]
    marked = hold(counted.join(known, same, "left").select(counted["*"], "first_offset", "last_offset"))
    new = marked.where(F.col("first_offset").isNull())
    # Offsets in a row differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy(*PLACE, "block").orderBy("offset"))
    runs = (new.select(*PLACE, "block", "offset", "n_rows", (F.col("offset") - rank).alias("run")).groupBy(*PLACE, "block", "run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum(F.col("n_rows") - 1).alias("n_replays"))
            .drop("block", "run"))
    again = (marked.where(F.col("first_offset").isNotNull()).groupBy(*PLACE, "first_offset", "last_offset")
             .agg(F.sum("n_rows").alias("n_replays")))
    return (new.drop("n_rows", "block", "first_offset", "last_offset"),
            merged_ranges(seen.unionByName(runs).unionByName(again)))


class DeliveredOffsets:
    """The ranges of offsets that a stream has passed on, kept in the folder ``path``."""

    def __init__(self, path: str):
        self.log = BatchLog(path, RANGES)
        self._written: list[int] = []

    def ranges(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest ranges, or those that batch number ``before`` started from."""
        ids = [i for i in self.log.batch_ids(spark) if before is None or i < before]
        return self.log.read_batch(spark, ids[-1]) if ids else spark.createDataFrame([], RANGES)

    @contextmanager
    def first_deliveries(self, batch: DataFrame, batch_id: int,
                         decode: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Iterator[DataFrame]:
        """The messages of a micro-batch that were not delivered before; remembers them.

        They are persisted until the context ends, together with the columns
        that ``decode`` adds, so each message is held and decoded once. Whoever
        writes them must do so under ``batch_id`` too, replacing what an earlier
        attempt of the batch wrote.
        """
        held: list[DataFrame] = []

        def hold(rows: DataFrame) -> DataFrame:
            held.append(decode(rows).persist())
            held[-1].count()  # both results are read at the same time and would each decode what is not held yet
            return held[-1]

        try:
            new, ranges = sort_out(batch, self.ranges(batch.sparkSession, batch_id), hold=hold)
            self.log.write(ranges, batch_id)
            yield new
        finally:
            for rows in held:
                rows.unpersist()
        # Recovery may repeat the newest batch, which needs the ranges before it; older ones have served.
        self._written.append(batch_id)
        while len(self._written) > 2:
            self.log.remove(batch.sparkSession, self._written.pop(0))
        return new
