"""Positions of rows in a global or grouped order, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

_STRETCH_BITS = 33  # monotonically_increasing_id() holds the partition above these bits


def with_positions(rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) in ``order`` within ``by``, and the group's size ``n_rows``.

    Rows are sorted across the cluster by range, so a group that holds most
    rows is spread over many tasks; only a count per group and partition is
    ever put in one order. Rows that tie get different positions. Null keys
    form a group. ``rows`` is read twice, so costly columns should be
    checkpointed before.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sort = [*by, *order]
    ranged = (rows.repartitionByRange(*sort) if sort else rows).sortWithinPartitions(*sort)
    placed = ranged.withColumn("__at", F.monotonically_increasing_id()).checkpoint()
    stretch = F.shiftright("__at", _STRETCH_BITS)
    counts = placed.groupBy(*by, stretch.alias("__stretch")).agg(
        F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*by)
    before = F.sum("__n").over(group.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        *[F.col(c).alias(f"__{c}") for c in by], "__stretch",
        (F.coalesce(before, F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(group).alias("n_rows")).checkpoint()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by], stretch == F.col("__stretch"))
    return placed.join(broadcast_if_small(starts), same).select(
        *rows.columns, (F.col("__at") + F.col("__shift")).alias("position"), "n_rows")
