"""Which documents are worth training on: fixed rules, then boosted trees over text statistics.

The statistics of every whole text are computed once. The trees learn from
documents with a quality label; a document with more symbols, repeated lines
or repeated passages never gets a better score for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodcast.llm import boosting
from moodcast.llm.arrow import text_slices
from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir

WINDOW = 8  # words of a passage that counts as repeated
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_sentences")
SYMBOLS = r"[#*$%&|<>]"

# Features of the trees, and how the score may move as each grows (0: either way).
FEATURES = {"log_words": 0, "chars_a_word": 0, "symbols_a_word": -1, "dup_lines": -1, "repeat_words": -1,
            "words_a_line": 0, "distinct_words": 0, "words_a_sentence": 0}


def _same(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A number for each pair of codes, equal where both are."""
    return pd.factorize(codes * (int(others.max(initial=0)) + 1) + others)[0]


def repeated_words(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a window of WINDOW words that its text has twice or more.

    ``words`` are codes of the words of all texts, ``text`` the text of each.
    """
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) < WINDOW:
        return covered[:-1] > 0
    windows, width = words, 1
    while width < WINDOW:  # a window of twice the width is a pair of windows
        windows, width = _same(windows[:-width], windows[width:]), 2 * width
    starts = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    found = _same(windows[starts], text[starts])
    starts = starts[np.bincount(found)[found] > 1]
    covered[starts] += 1
    covered[starts + WINDOW] -= 1
    return covered.cumsum()[:-1] > 0


def counts(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS per text; a null text has none of anything."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)

    def parts(lists: pa.Array, bare: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Text number and content of the parts that are more than white space."""
        some = pc.greater(pc.binary_length(bare), 0)
        return pc.list_parent_indices(lists).filter(some).to_numpy(), lists.flatten().filter(some)

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, n)

    def distinct(of: np.ndarray, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes = values.dictionary_encode().indices.to_numpy().astype(np.int64)
        first = np.unique(_same(codes, of), return_index=True)[1]
        return codes, per_text(of[first])

    split = pc.ascii_split_whitespace(texts)
    of_word, words = parts(split, split.flatten())
    split = pc.split_pattern(texts, "\n")
    of_line, lines = parts(split, pc.ascii_trim_whitespace(split.flatten()))
    codes, n_distinct = distinct(of_word, words)
    ends = pc.match_substring_regex(words, r"[.!?]$").to_numpy(zero_copy_only=False)
    return np.stack([
        per_text(of_word), per_text(of_word, pc.utf8_length(words).to_numpy()), pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        per_text(of_line) - distinct(of_line, lines)[1], per_text(of_word[repeated_words(codes, of_word)]),
        per_text(of_line), n_distinct, per_text(of_word[ends])], axis=1).astype(np.int64)


def statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and COUNTS of the whole text of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            kept = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, counts(part.column("text")).T)], [*kept.schema.names, *COUNTS])

    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(*keep, "text").mapInArrow(run, schema)


def features(found: np.ndarray) -> np.ndarray:
    """FEATURES from rows of COUNTS."""
    n_words, chars, symbols, dup_lines, repeats, lines, distinct, sentences = found.T.astype(np.float64)
    some = np.maximum(n_words, 1)
    return np.stack([np.log1p(n_words), chars / some, symbols / some, dup_lines / np.maximum(lines, 1), repeats / some,
                     n_words / np.maximum(lines, 1), distinct / some, n_words / (sentences + 1)], axis=1)


def fit(labelled: DataFrame, max_examples: int = 50_000) -> boosting.Trees:
    """Trees for the chance that ``quality`` is 1, from rows of doc_id, quality and COUNTS.

    At most about ``max_examples`` rows, chosen by a hash of doc_id, reach the
    driver. Rows without an id or a quality are not used; without rows the
    trees give every document the chance 0.5.
    """
    known = labelled.select("doc_id", "quality", *COUNTS).dropna()
    share = min(1.0, max_examples / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    rows = known.where(place < int(share * (1 << 30))).orderBy("doc_id", "quality", *COUNTS).toPandas()
    return boosting.fit(features(rows[list(COUNTS)].to_numpy().reshape(-1, len(COUNTS))), rows["quality"].to_numpy(dtype=np.float64),
                        np.array(list(FEATURES.values())))


def judge(docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeated: int = 30, min_score: float = 0.5) -> DataFrame:
    """doc_id, COUNTS, base_failed, score and kept for every row of ``docs``.

    A document fails the fixed rules with fewer than ``min_words`` words, or
    with more than ``max_repeated`` percent of them in repeated passages. It is
    kept if it passes them and the trees, learnt from ``labels`` (doc_id,
    quality), give it at least ``min_score``. A null text has no words.
    Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = statistics(docs).checkpoint()
    model = docs.sparkSession.sparkContext.broadcast(fit(found.join(broadcast_if_small(labels.select("doc_id", "quality")), "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(name).to_numpy() for name in COUNTS], axis=1)
            yield batch.append_column("score", pa.array(model.value.predict(features(rows))))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (found.mapInArrow(run, found.withColumn("score", F.lit(0.0)).schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))
