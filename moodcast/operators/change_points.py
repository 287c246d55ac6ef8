"""When the mood about a symbol lastingly changed: penalised cuts of its hourly series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions.time import seconds_to_timestamp, utc_floor

TIE = 1e-9


def cheapest_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, least: int = 10) -> list[int]:
    """First hours (as positions) of the runs that an hourly series is best cut into.

    Hours have ``n`` scores with sum ``total`` and sum of squares ``squares``.
    A run costs its squared deviations from its mean, and 2 v ln(N) for the N
    scores of the series with variance v. It holds at least ``least`` scores.
    Of equally cheap cuts the one with fewest runs counts, then the one whose
    second run starts first, and so on.
    """
    hours, everything = len(n), n.sum()
    if everything < 2 * least:
        return [0]
    mean = total.sum() / everything
    # Deviations from the overall mean keep the sums small.
    squares, total = squares - 2 * mean * total + n * mean ** 2, total - n * mean
    n_before, total_before, squares_before = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    fee = 2 * max(squares_before[-1], 0) / everything * np.log(everything)
    cost, runs, following = np.full(hours + 1, np.inf), np.zeros(hours + 1, dtype=int), np.zeros(hours + 1, dtype=int)
    cost[hours] = 0
    for start in range(hours - 1, -1, -1):
        ends = np.arange(start + 1, hours + 1)
        ends = ends[(n_before[ends] - n_before[start] >= least) & np.isfinite(cost[ends])]
        if len(ends):
            sums = total_before[ends] - total_before[start]
            each = np.maximum(squares_before[ends] - squares_before[start] - sums ** 2 / (n_before[ends] - n_before[start]), 0) + fee + cost[ends]
            tied = ends[each <= each.min() + TIE]
            best = tied[runs[tied] == runs[tied].min()][0]
            cost[start], runs[start], following[start] = each[ends == best][0], runs[best] + 1, best
    cuts = [0]
    while following[cuts[-1]] < hours:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def sentiment_runs(mentions: DataFrame) -> DataFrame:
    """symbol, first_hour, last_hour, n_mentions and avg_score of each run of steady mood.

    ``mentions`` has one row per document and symbol with timestamp and score.
    They are summed up per symbol and hour inside tasks first, so a symbol's
    series is as long as the store is old, however often it is mentioned.
    """
    hourly = (mentions.where("timestamp IS NOT NULL AND score IS NOT NULL")
              .groupBy("symbol", utc_floor(seconds_to_timestamp("timestamp"), 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares")))
    series = hourly.where("hour IS NOT NULL").groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("hour", "n", "total", "squares"))).alias("hours"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            starts = [cheapest_cut(*(np.array([h[c] for h in hours], dtype=float) for c in ("n", "total", "squares"))) for hours in frame["numbers"]]
            yield pd.DataFrame({"symbol": frame["symbol"], "starts": starts})

    numbers = F.transform("hours", lambda h: F.struct(h.n.alias("n"), h.total.alias("total"), h.squares.alias("squares")))
    series = series.withColumn("numbers", numbers)
    cuts = series.select("symbol", "numbers").mapInPandas(run, "symbol string, starts array<int>")
    joined = series.select("symbol", "hours").join(cuts, "symbol").select("symbol", "hours", "starts", F.posexplode("starts").alias("i", "start"))
    end = F.coalesce(F.get("starts", F.col("i") + 1), F.size("hours"))
    part = F.slice("hours", F.col("start") + 1, end - F.col("start"))

    def summed(name: str) -> Column:
        return F.aggregate("part", F.lit(0.0), lambda acc, h: acc + h[name])

    return joined.select("symbol", part.alias("part")).select(
        "symbol", F.element_at("part", 1).hour.alias("first_hour"), F.element_at("part", -1).hour.alias("last_hour"),
        summed("n").cast("long").alias("n_mentions"), (summed("total") / summed("n")).alias("avg_score"))
