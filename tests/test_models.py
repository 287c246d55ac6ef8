"""Text classifiers: label order, features, saving, and batch/stream agreement."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from moodcast.operators import text_models

# Made-up posts, two of each label; "the" is in four of them.
ROWS = [("earnings beat the forecast", "positive"), ("the dividend doubled", "positive"),
        ("factory fire halts output", "negative"), ("lawsuit sinks the bank", "negative"),
        ("the board meets tuesday", "neutral"), ("trading volume unchanged", "neutral")]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame([(i, t, lbl) for i, (t, lbl) in enumerate(ROWS)],
                                 "example_id bigint, text string, label string")


def test_label_order_ties_alphabetical(spark, six):
    model = text_models.label_indexer().fit(six)
    assert list(model.labelsArray[0]) == ["negative", "neutral", "positive"]


def test_idf_weights(spark, six):
    w = text_models.tfidf_weights(six.select("example_id", "text"))
    tokens = text_models.tokenize(six.select("example_id", "text"))
    n_tokens = tokens.select(F.explode("words")).count()
    assert n_tokens == 22
    rows = w.collect()
    idf = {round(r.idf, 9) for r in rows}
    assert round(math.log(7 / 5), 9) in idf and round(math.log(7 / 2), 9) in idf
    assert all(math.isclose(r.weight, r.tf * r.idf) for r in rows)


def test_save_load_predict_batch_equals_stream(spark, six, tmp_path):
    models = text_models.fit_classifiers(six)
    path = str(tmp_path / "nb")
    text_models.save_model(models["nb"], path)
    with pytest.raises(Exception):
        text_models.save_model(models["nb"], path)
    loaded = text_models.load_model(path)
    batch = {r.text: r.predicted_label for r in
             text_models.predict(loaded, six.select("text")).collect()}
    assert set(batch.values()) <= {"positive", "negative", "neutral"}
    src = str(tmp_path / "texts")
    six.select("text").write.parquet(src)
    stream = spark.readStream.schema("text string").parquet(src)
    out = str(tmp_path / "out")
    q = (text_models.predict(loaded, stream).select("text", "predicted_label").writeStream
         .format("parquet").option("path", out).option("checkpointLocation", str(tmp_path / "cp"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {r.text: r.predicted_label for r in spark.read.parquet(out).collect()}
    assert streamed == batch
    empty = text_models.predict(loaded, spark.createDataFrame([("",)], "text string")).first()
    assert empty.predicted_label in {"positive", "negative", "neutral"}
    assert os.path.isdir(path)
