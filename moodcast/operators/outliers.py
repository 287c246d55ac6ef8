"""Trade prints far from the prices around them, such as those with a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.neighbours import CHUNK_ROWS, chunked


def median(values: Column) -> Column:
    """Median of an array of numbers, null for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def with_usual_price(prints: DataFrame, neighbours: int = 10, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``prints`` with ``usual_price``: the median of the prints around each, itself left out.

    Neighbours are the ``neighbours`` prints of the symbol before and after it
    by tick_time, then tick_id; a symbol's only print has no usual price. Busy
    symbols are cut into overlapping chunks, so none is held by one task.
    """
    copies, window, own = chunked(prints, ["symbol"], ["tick_time", "tick_id"], neighbours, neighbours, chunk_rows)
    around = F.concat(F.collect_list("price").over(window.rowsBetween(-neighbours, -1)),
                      F.collect_list("price").over(window.rowsBetween(1, neighbours)))
    return copies.withColumn("around", around).where(own).select(*prints.columns, median(F.col("around")).alias("usual_price"))


def is_outlier(factor: float = 5.0) -> Column:
    """Whether a print's price is over ``factor`` times its usual price, or that far below."""
    far = (F.col("price") > factor * F.col("usual_price")) | (F.col("price") < F.col("usual_price") / factor)
    return F.coalesce(far, F.lit(False))
