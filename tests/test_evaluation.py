"""Confusion counts and weighted metrics."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from moodcast.operators import evaluation

# The published confusion matrix of lexicon labels against keyword labels.
MATRIX = {("negative", "negative"): 55686, ("neutral", "negative"): 37362,
          ("neutral", "neutral"): 18563, ("neutral", "positive"): 18651,
          ("positive", "positive"): 55730}


def counts_frame(spark, counts):
    rows = [(lbl, pred, n) for (lbl, pred), n in counts.items()]
    return spark.createDataFrame(rows, "label string, prediction string, n bigint")


def pairs_from(spark, counts):
    # Expand counts into one row per pair inside Spark.
    from pyspark.sql import functions as F
    return (counts_frame(spark, counts)
            .select("label", "prediction", F.explode(F.sequence(F.lit(1), "n")).alias("_"))
            .drop("_"))


def test_published_matrix_metrics(spark):
    m = evaluation.single_row_metrics(pairs_from(spark, MATRIX)).first()
    assert m.n_pairs == 185992
    assert math.isclose(m.accuracy, 0.698842, abs_tol=5e-7)
    assert math.isclose(m.weighted_recall, 0.698842, abs_tol=5e-7)
    assert math.isclose(m.weighted_precision, 0.804647, abs_tol=5e-7)
    assert math.isclose(m.weighted_f1, 0.640703, abs_tol=5e-7)


def test_dense_matrix_has_zeros(spark):
    cm = {(r.label, r.prediction): r.n for r in
          evaluation.confusion_matrix(pairs_from(spark, MATRIX)).collect()}
    assert len(cm) == 9 and cm[("negative", "positive")] == 0 and cm[("neutral", "neutral")] == 18563


def test_never_predicted_class_has_zero_precision(spark):
    counts = {("a", "a"): 3, ("b", "a"): 2}
    per = {r["class"]: r for r in evaluation.per_class(pairs_from(spark, counts)).collect()}
    assert per["b"].precision == 0.0 and per["b"].recall == 0.0 and per["b"].f1 == 0.0
    assert per["a"].precision == 0.6


def test_no_pairs_gives_null_metrics(spark):
    empty = spark.createDataFrame([], "label string, prediction string")
    m = evaluation.single_row_metrics(empty).first()
    assert m.n_pairs == 0 and m.accuracy is None and m.weighted_f1 is None


CLASSES = ["negative", "neutral", "positive"]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.tuples(st.sampled_from(CLASSES), st.sampled_from(CLASSES)),
                       st.integers(min_value=1, max_value=40), min_size=1))
def test_recall_equals_accuracy(spark, counts):
    m = evaluation.single_row_metrics(pairs_from(spark, counts)).first()
    assert math.isclose(m.weighted_recall, m.accuracy, abs_tol=1e-12)
    for v in (m.accuracy, m.weighted_precision, m.weighted_f1):
        assert 0.0 <= v <= 1.0
