"""Words that suddenly become frequent, by a model of calm and burst hours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import lexicon_tokens
from moodcast.functions.time import seconds_to_timestamp, utc_floor
from moodcast.sources.workspace import ensure_checkpoint_dir

TIE = 1e-9
CELLS = 4_000_000  # words times hours that a task looks at together


def _better(a: np.ndarray, a_hours: np.ndarray, b: np.ndarray, b_hours: np.ndarray) -> np.ndarray:
    """Whether gain ``a`` beats ``b``; of equal gains the one with fewer burst hours does."""
    with np.errstate(invalid="ignore"):
        tied = np.abs(a - b) <= TIE
    return np.where(tied, a_hours < b_hours, a > b)


def burst_hours(counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hours (columns) are bursts of each word (row), and what each hour gains as one.

    ``counts`` are documents with the word, ``totals`` all documents per hour. A
    word's share of all documents is expected in calm hours, twice that in
    bursts; starting a burst costs the logarithm of the number of hours.
    """
    share = (counts.sum(axis=1) / totals.sum())[:, None]
    gains = counts * np.log(2.0) + (totals - counts) * np.log((1 - 2 * share) / (1 - share))
    n_words, n_hours = counts.shape
    calm, burst = np.zeros(n_words), np.full(n_words, -np.inf)
    calm_hours, burst_length = np.zeros(n_words, dtype=int), np.zeros(n_words, dtype=int)
    left, stayed = np.zeros((n_hours, n_words), dtype=bool), np.zeros((n_hours, n_words), dtype=bool)
    for hour in range(n_hours):
        opened = calm - np.log(n_hours)
        stay = stayed[hour] = _better(burst, burst_length, opened, calm_hours)
        leave = left[hour] = _better(burst, burst_length, calm, calm_hours)
        new = np.where(stay, burst, opened) + gains[:, hour], np.where(stay, burst_length, calm_hours) + 1
        calm, calm_hours = np.where(leave, burst, calm), np.where(leave, burst_length, calm_hours)
        burst, burst_length = new
    inside = _better(burst, burst_length, calm, calm_hours)
    found = np.zeros(counts.shape, dtype=bool)
    for hour in range(n_hours - 1, -1, -1):
        found[:, hour] = inside
        inside = np.where(inside, stayed[hour], left[hour])
    return found, gains


def term_bursts(docs: DataFrame, max_share: float = 0.5) -> DataFrame:
    """term, first_hour, last_hour, n_docs and strength of every burst in ``docs`` (text, timestamp).

    Documents need a text and a time; hours without documents are skipped.
    Words in at least ``max_share`` of all documents are left out. Documents
    are counted per word and hour inside tasks first; what is gathered per
    word is one number for each hour of the store's life.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hour = utc_floor(seconds_to_timestamp("timestamp"), 3600)
    timed = docs.select(hour.alias("hour"), F.array_distinct(lexicon_tokens("text")).alias("words")).where("hour IS NOT NULL AND words IS NOT NULL")
    hours = (timed.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("at", F.row_number().over(Window.orderBy("hour")) - 1).checkpoint())
    totals = np.array([r.n for r in hours.orderBy("at").collect()], dtype=float)  # 9,000 hours a year
    shared = docs.sparkSession.sparkContext.broadcast(totals)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            step = max(1, CELLS // len(shared.value))
            for start in range(0, len(frame), step):
                part = frame.iloc[start:start + step]
                counts = np.zeros((len(part), len(shared.value)))
                for row, held in enumerate(part["held"]):
                    for h in held:
                        counts[row, h["at"]] = h["n"]
                found, gains = burst_hours(counts, shared.value)
                edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
                (row, first), last = np.nonzero(edges == 1), np.nonzero(edges == -1)[1] - 1
                yield pd.DataFrame({
                    "term": part["term"].to_numpy()[row], "first": first, "last": last,
                    "n_docs": [int(counts[r, a:b + 1].sum()) for r, a, b in zip(row, first, last)],
                    "strength": [float(gains[r, a:b + 1].sum()) for r, a, b in zip(row, first, last)]})

    n_docs, n_hours = float(totals.sum()), max(len(totals), 1)
    # A document adds at most ln 2 to a burst, so a word in log2(hours) documents or fewer never pays for one.
    words = (timed.select("hour", F.explode("words").alias("term")).groupBy("term", "hour").agg(F.count(F.lit(1)).alias("n"))
             .join(F.broadcast(hours.select("hour", "at")), "hour")
             .groupBy("term").agg(F.collect_list(F.struct("at", "n")).alias("held"), F.sum("n").alias("all"))
             .where((F.col("all") < max_share * n_docs) & (F.col("all") >= np.log2(n_hours))))
    found = words.select("term", "held").mapInPandas(run, "term string, first int, last int, n_docs long, strength double")
    names = [F.broadcast(hours.select(F.col("at").alias(end), F.col("hour").alias(f"{end}_hour"))) for end in ("first", "last")]
    return found.join(names[0], "first").join(names[1], "last").select("term", "first_hour", "last_hour", "n_docs", "strength")
