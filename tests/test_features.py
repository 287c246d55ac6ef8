"""Classifier features and training outputs against independent computations."""

from __future__ import annotations

import math
import struct

from conftest import tables_dir

from moodcast.operators import text_models
from moodcast.plans import training


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard 32-bit x86 MurmurHash3, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def java_split(text: str) -> list[str]:
    import re
    parts = re.split(r"[ \t\n\r\f\v]", text.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_hashed_term_counts_match_murmur3(spark):
    folder = tables_dir("odd")
    got = {(r.example_id, r.bucket): r.tf for r in
           training.hashed_term_counts(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/labelled_posts.parquet").select("example_id", "text") \
        .distinct().collect()
    want = {}
    for r in rows:
        for tok in java_split(r.text):
            b = murmur3_32(tok.encode("utf-8")) % 262144
            want[(r.example_id, b)] = want.get((r.example_id, b), 0.0) + 1.0
    assert got == want


def test_tfidf_document_frequency(spark):
    folder = tables_dir("sf0.01")
    w = training.tfidf_weights(spark, folder).collect()
    n = training.clean_labelled_posts(spark, folder).count()
    per_bucket = {}
    for r in w:
        per_bucket.setdefault(r.bucket, set()).add(r.example_id)
    for r in w:
        assert r.df == len(per_bucket[r.bucket])
        assert math.isclose(r.idf, math.log((n + 1) / (r.df + 1)))
        assert math.isclose(r.weight, r.tf * r.idf, rel_tol=1e-9)


def test_naive_bayes_priors_and_classifier_summary(spark):
    folder = tables_dir("sf0.001")
    rows = training.train_naive_bayes(spark, folder).collect()
    n = sum(r.n_examples for r in rows)
    k = len(rows)
    for r in rows:
        assert math.isclose(r.log_prior, math.log((r.n_examples + 1) / (n + k)), rel_tol=1e-9)
    order = [r.label for r in sorted(rows, key=lambda r: r.label_index)]
    assert order == [r.label for r in sorted(rows, key=lambda r: (-r.n_examples, r.label))]
    summary = {r.model: r for r in training.train_text_classifiers(spark, folder).collect()}
    assert set(summary) == {"naive_bayes", "logistic_regression"}
    for r in summary.values():
        assert r.n_examples == n and r.labels == order and 0.0 <= r.train_accuracy <= 1.0


def test_logistic_regression_summary(spark):
    rows = training.train_logistic_regression(spark, tables_dir("sf0.001")).collect()
    assert len({r.iterations for r in rows}) == 1
    assert 0 < rows[0].iterations <= 100


def test_tokenizer_matches_java_split(spark):
    # Made-up texts with leading, inner and trailing separators.
    texts = ["  a  b ", "x\ty\n", "", "   ", "Hello World", "a b c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.words for r in text_models.tokenize(df).select("words").collect()]
    assert got == [java_split(t) for t in texts]
