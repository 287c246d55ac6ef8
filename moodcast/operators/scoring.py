"""Enrich posts with every scorer's output: the one definition used by all scoring jobs.

Adds the compound lexicon ``score``, its ``sentiment`` label, both keyword
rules (``nb_prediction``, ``lr_prediction``) and, on request, the measured
per-post latency of each scorer. Everything is a JVM expression computed
inside the row, so enrichment is one narrow stage and works on batch and
streaming DataFrames alike. Only a lexicon too large for a lookup table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.functions.rules import RULE_A, RULE_B, keyword_class, polarity
from moodcast.operators.latency import COPY, LATENCY_COLUMNS, seconds_per_call
from moodcast.operators.lexicon import LexiconLookup, lexicon_scores, lookup_if_small, score_columns


def enrich(posts: DataFrame, lexicon: DataFrame, text_col: str = "text",
           measure_latency: bool = False, lookup: LexiconLookup | None = None,
           keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``posts`` plus score, sentiment, nb_prediction, lr_prediction and three latencies.

    With ``measure_latency`` the scorers are run and timed at once, so ``posts``
    must be materialised; every post gets the mean time of a call in its batch. Without
    it the latency columns are null, which keeps the output deterministic. A
    lexicon too large for a lookup table is joined; ``keys`` must then
    identify a post.
    """
    lookup = lookup or lookup_if_small(lexicon)
    text = F.col(text_col)

    def with_score(rows: DataFrame, *more_keys: str) -> DataFrame:
        if lookup:
            return rows.withColumn("score", score_columns(text, lookup)["score"])
        return (lexicon_scores(rows, lexicon, text_col, (*keys, *more_keys), strategy="join")
                .drop("n_tokens", "n_rated", "valence_sum"))

    rules = {"nb_prediction": keyword_class(text, RULE_A), "lr_prediction": keyword_class(text, RULE_B)}
    seconds = [None] * len(LATENCY_COLUMNS)
    if measure_latency:
        seconds = seconds_per_call(posts, [
            lambda rows: with_score(rows, COPY),
            *[lambda rows, rule=rule: rows.withColumn("class", rule) for rule in rules.values()]])
    return with_score(posts).withColumns({
        "sentiment": polarity("score"), **rules,
        **{c: F.lit(s).cast("double") for c, s in zip(LATENCY_COLUMNS, seconds)}})
