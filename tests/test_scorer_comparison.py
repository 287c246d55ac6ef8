"""Scorers judged by hand labels: folds, hand-worked figures and unseen texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodcast.operators import text_models
from moodcast.plans import training


def test_equal_texts_share_a_fold_and_are_never_trained_on(spark, monkeypatch):
    texts = [f"{mood} text {mood[0]}{i % 12}" for i in range(60) for mood in ("happy", "sad")]
    examples = spark.createDataFrame([(i, t, "positive" if t[0] == "h" else "negative") for i, t in enumerate(texts)], "example_id long, text string, label string")
    trained, fit = [], text_models.fit_classifiers
    monkeypatch.setattr(text_models, "fit_classifiers", lambda rows, kinds: trained.append({r.text for r in rows.collect()}) or fit(rows, kinds))
    got = text_models.unseen_predictions(examples, kinds=("nb",)).collect()
    assert sorted(r.example_id for r in got) == list(range(len(texts)))
    assert all(r.label == r.prediction for r in got)
    held_out = [set(texts) - seen for seen in trained]
    assert set().union(*held_out) == set(texts) and sum(map(len, held_out)) == len(set(texts))


def test_fixed_scorers_by_hand(spark, tmp_path):
    rows = [(1, "a happy profit", "positive"), (2, "bad loss", " Negative "), (3, "nothing", "neutral"), (4, "good but not great", "neutral"),
            (4, "good but not great", "neutral"), (5, "x", "mixed"), (6, "worst", None)]
    labelled = spark.createDataFrame([(*r, "ann") for r in rows], "example_id long, text string, label string, annotator string")
    labelled.withColumn("labelled_at", F.lit(0).cast("timestamp")).write.parquet(str(tmp_path / "labelled_posts.parquet"))
    spark.createDataFrame([("happy", 2.0), ("loss", -2.0), ("good", 1.0)], "token string, valence double").write.parquet(str(tmp_path / "lexicon.parquet"))
    got = {r.scorer: r for r in training.compare_scorers_on_hand_labels(spark, str(tmp_path)).collect()}
    assert set(got) == {"lexicon", "rule_a", "rule_b", "naive_bayes", "logistic_regression"}
    assert all(r.n_pairs == 4 and r.weighted_recall == pytest.approx(r.accuracy) for r in got.values())
    # "good" makes the lexicon and rule B call the fourth text positive; rule A does not know the word.
    assert [got[s].accuracy for s in ("lexicon", "rule_a", "rule_b")] == [0.75, 1.0, 0.75]
    # Classes: positive 1/2 right, negative 1/1, neutral 1/1 of two.
    assert got["lexicon"].weighted_precision == pytest.approx((0.5 + 1 + 2 * 1) / 4)
    assert got["lexicon"].weighted_f1 == pytest.approx((2 / 3 + 1 + 2 * 2 / 3) / 4)
