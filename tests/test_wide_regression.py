"""Logistic regression with distributed coefficients: the same model as MLlib's own optimiser fits."""

from __future__ import annotations

import numpy as np
import pytest

from moodcast.operators import text_models
from moodcast.operators.wide_regression import Trial, direction, line_search


def test_same_model_without_gradients_on_the_driver(spark, tmp_path, monkeypatch):
    # Made-up texts; the last word of each is rare, some texts are empty, and labels contradict each other.
    words = ["up", "down", "flat", "gain", "loss", "hold"]
    texts = ["" if i % 29 == 0 else f"{words[i % 6]} {words[i * i % 5]} {words[i % 4]} r{i // 4}" for i in range(240)]
    labels = [("positive", "negative", "neutral", "positive")[(i % 6 + i // 7) % 4] for i in range(240)]
    examples = spark.createDataFrame(list(zip(texts, labels, strict=True)), "text string, label string").repartition(3)
    wanted = text_models.fit_classifiers(examples, ("lr",), rows_per_partition=90)["lr"]
    monkeypatch.setattr(text_models.LogisticRegression, "fit", None)
    got = text_models.fit_classifiers(examples, ("lr",), rows_per_partition=90, gathered_buckets=10)["lr"]
    assert got.stages[-1].iterations == wanted.stages[-1].summary.totalIterations > 10
    text_models.save_model(got, str(tmp_path / "lr"))
    rows = examples.select("text").distinct()
    before = {r.text: r for r in text_models.predict(wanted, rows).collect()}
    after = {r.text: r for r in text_models.predict(text_models.load_model(str(tmp_path / "lr")), rows).collect()}
    assert before.keys() == after.keys()
    for text, r in before.items():
        assert after[text].predicted_label == r.predicted_label
        assert after[text].probability == pytest.approx(r.probability, abs=1e-4)


def test_blocks_share_out_the_buckets(spark):
    # Made-up texts.
    examples = spark.createDataFrame([(f"w{i % 7} w{i % 11}", ("positive", "negative")[i * i % 3 % 2]) for i in range(80)], "text string, label string")
    features = text_models.Pipeline(stages=[text_models.label_indexer(), *text_models.feature_stages(64)]).fit(examples).transform(examples)
    lr = text_models.classifier_pipeline("lr", 64).getStages()[-1]
    one, many = (text_models.fit_wide_regression(lr, features, 64, 12, 2, buckets_per_block=size) for size in (12, 3))
    assert np.allclose(one.coefficientMatrix.toArray(), many.coefficientMatrix.toArray(), atol=1e-6)
    assert np.allclose(one.interceptVector.toArray(), many.interceptVector.toArray(), atol=1e-6)


def test_direction_solves_a_quadratic():
    """After as many steps as dimensions, L-BFGS knows the curvature along them."""
    curvature = np.diag([1.0, 4.0])
    steps = [np.array([1.0, 0.0]), np.array([0.0, 1.0])]
    gradient = np.array([3.0, -8.0])
    vectors = np.stack([*steps, *(curvature @ s for s in steps), gradient])
    assert np.allclose(direction(vectors @ vectors.T) @ vectors, [-3.0, 2.0])


@pytest.mark.parametrize("length", [0.01, 1.0, 40.0])
def test_line_search_finds_a_flatter_lower_point(length):
    found = line_search(lambda t: Trial(t, (t - 2) ** 2, 2 * (t - 2)), Trial(0.0, 4.0, -4.0), length)
    assert found.loss < 4 and abs(found.slope) <= 0.9 * 4
    assert line_search(lambda t: Trial(t, np.inf, np.nan), Trial(0.0, 4.0, -4.0), length) is None
