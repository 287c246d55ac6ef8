"""Windows over neighbouring rows of an order that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from moodcast.operators.positions import with_positions

CHUNK_ROWS = 100_000


def chunked(rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], before: int, after: int,
            chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, WindowSpec, Column]:
    """``rows`` cut into chunks that overlap, the window of a chunk, and whether a row is a chunk's own.

    Each group of ``by`` is put in ``order`` (see ``with_positions``) and cut
    every ``chunk_rows`` rows. A chunk also gets copies of the ``before`` rows
    ahead of it and the ``after`` rows behind it, so functions over the window
    that look no further are right for its own rows. Keep only those
    afterwards. ``chunk_rows`` must not be smaller than either overlap.
    """
    placed = with_positions(rows, by, order)
    home = F.floor(F.col("position") / chunk_rows)
    reached = F.sequence(F.floor(F.greatest(F.col("position") - after, F.lit(0)) / chunk_rows),
                         F.floor(F.least(F.col("position") + before, F.col("n_rows") - 1) / chunk_rows))
    copies = placed.select("*", F.explode(reached).alias("chunk"))
    return copies, Window.partitionBy(*by, "chunk").orderBy("position"), F.col("chunk") == home
