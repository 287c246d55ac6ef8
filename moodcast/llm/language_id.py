"""Language identification by sparse multinomial logistic regression.

Texts are vectors of TF-IDF weights of their character 1- to 3-grams, hashed
to a fixed number of features. Document frequencies cover all labelled
documents. The regression is trained with follow-the-regularised-leader
(McMahan et al., KDD 2013), whose elastic-net penalty leaves useless weights
at exactly zero, on a bounded sample per language; the temperature of its
probabilities is set on examples kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm.arrow import lists, text_slices

FEATURES = 1 << 15
UNKNOWN = "und"
_letter = re.compile(r"[^\W\d_]").search


def gram_counts(text: str) -> np.ndarray:
    """How often each feature occurs in the whole text, lower-cased."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    total, grams = np.zeros(FEATURES, dtype=np.int64), np.zeros(len(chars), dtype=np.uint64)
    for size in (1, 2, 3):
        if len(chars) < size:
            break
        grams = grams[:len(chars) - size + 1] * np.uint64(0x110000) + chars[size - 1:]
        hashed = (grams + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)
        total += np.bincount(hashed.astype(np.int64), minlength=FEATURES)
    return total


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur and their TF-IDF weights, scaled to length one."""
    at = np.flatnonzero(counts)
    weights = np.log1p(counts[at]) * idf[at]
    return at, weights / max(np.sqrt(weights @ weights), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = 5, alpha: float = 2.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (feature, class) after ``epochs`` passes over (features, weights, class) examples."""
    gradients, squares = np.zeros((FEATURES, n_classes)), np.zeros((FEATURES, n_classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            z, n = gradients[at], squares[at]
            w = leader(z, n)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            gradients[at] = z + g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            squares[at] = n + g * g
    return leader(gradients, squares)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which ``labels`` are most likely."""
    if not len(labels):
        return 1.0
    tried = np.exp(np.linspace(-4, 3, 141))
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() + 1e-3 * abs(np.log(t)) for t in tried]
    return float(tried[int(np.argmin(loss))])


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _letter(text):
            return UNKNOWN, 0.0
        at, x = weighted(gram_counts(text), self.idf)
        chances = softmax(x @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(labelled: DataFrame, docs_per_language: int = 500) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` (doc_id, text, lang) that have a text, a lang and an id.

    Document frequencies count all these rows. The regression sees about
    ``docs_per_language`` of each language, chosen by a hash of doc_id, so
    driver memory does not grow with the table. Without rows the model
    predicts nothing.
    """
    known = labelled.select("doc_id", "text", "lang").dropna()
    per_language = {r.lang: r.n for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(per_language)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += gram_counts(text.as_py()) > 0
                n += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int64()), pa.array([n, *total[at]], pa.int64())], ["at", "n"])

    # One row per feature at most.
    counted = {r["at"]: r.n for r in known.select("text").mapInArrow(frequencies, "at long, n long")
               .groupBy("at").agg(F.sum("n").alias("n")).collect()}
    idf = np.full(FEATURES, np.log(1 + counted.get(-1, 0)) + 1)
    for at, n in counted.items():
        if at >= 0:
            idf[at] = np.log((1 + counted[-1]) / (1 + n)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            pairs = [weighted(gram_counts(t), idf) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), lists([a for a, _ in pairs], pa.int32()),
                                              lists([w for _, w in pairs], pa.float32())], ["lang", "place", "at", "x"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for lang, n in per_language.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("place") < int((1 << 30) * min(1.0, docs_per_language / n))))
    rows = (known.withColumn("place", place).where(chosen).select("text", "lang", "place")
            .mapInArrow(features, "lang string, place long, at array<int>, x array<float>").collect())
    rows.sort(key=lambda r: (r.place, r.lang))
    examples = [(np.array(r["at"], dtype=np.int64), np.array(r.x), languages.index(r.lang)) for r in rows]
    kept_out = examples[::5] if len(examples) >= 50 else []
    weights = train_ftrl([e for i, e in enumerate(examples) if i % 5 or not kept_out], max(len(languages), 1))
    scores = np.array([x @ weights[at] for at, x, _ in kept_out])
    return LanguageModel(languages, idf, weights, temperature(scores, np.array([label for *_, label in kept_out], dtype=np.int64)))


def predict(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, lang_pred and score (its probability) of every row, from its whole text alone.

    A null text, one without any letter, or a model without languages gives
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [shared.value.predict(t) for t in part.column("text").to_pylist()]
            yield (part.drop_columns(["text"]).append_column("lang_pred", pa.array([f[0] for f in found], pa.string()))
                   .append_column("score", pa.array([f[1] for f in found], pa.float64())))

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, "text").mapInArrow(run, schema)
