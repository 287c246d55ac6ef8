"""Benchmark items inside documents, by size-partitioned MinHash containment.

Items and documents are sets of word shingles. An item is short and a document
may be very long, so their Jaccard similarity says nothing; what counts is the
share of the item's shingles that the document contains. The size of an item
decides its signature: of its ``n`` shingle hashes the smallest, as many as a
contained item may lack and one more. A document with enough of the item then
has at least one of these hashes: the search misses nothing. Items too short
for a shingle form partitions of their own and are sought as they are.
Documents are probed with all their shingles, and candidates are verified by
counting the shingles themselves.

Everything here is a Spark expression or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.once import with_columns_once
from moodcast.operators.sizing import broadcast_if_small
from moodcast.sources.workspace import ensure_checkpoint_dir


def _words(text) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(rows: DataFrame, keep: list[str], shingle_words: int, of_word, of_shingle) -> DataFrame:
    """``keep`` and shingle, one row for every run of ``shingle_words`` words of ``text``.

    Words are runs of letters and digits, in lower case. A text with fewer
    words than a shingle is one shingle; one without words has none.
    ``of_word`` is applied once per word, ``of_shingle`` to the results of a
    shingle's words; past the end of a short text those are null.
    """
    worded = with_columns_once(rows.where(F.col("text").isNotNull()), keep, {"words": _words("text")})
    mapped = with_columns_once(worded, keep, {"words": F.transform("words", of_word)})
    # Exploding positions and reading the array at each keeps the work in generated code.
    placed = mapped.select(*keep, "words", F.posexplode("words").alias("at", "first"))
    return (placed.where((F.col("at") == 0) | (F.col("at") + shingle_words <= F.size("words")))
            .select(*keep, of_shingle([F.col("first"), *(F.get("words", F.col("at") + k) for k in range(1, shingle_words))]).alias("shingle")))


def _shingle_texts(rows: DataFrame, keep: list[str], shingle_words: int) -> DataFrame:
    return _shingles(rows, keep, shingle_words, lambda w: w, lambda ws: F.concat_ws(" ", *ws))


def _shingle_hashes(rows: DataFrame, keep: list[str], shingle_words: int) -> DataFrame:
    return _shingles(rows, keep, shingle_words, lambda w: F.xxhash64(w), lambda ws: F.xxhash64(*ws))


def item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """item_id, shingles and n for every distinct set of shingles, under its smallest item_id."""
    rows = _shingle_texts(items.select("item_id", "text", F.xxhash64("text").alias("of")), ["item_id", "of"], shingle_words)
    return (rows.groupBy("item_id", "of").agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
            .groupBy("shingles").agg(F.min("item_id").alias("item_id")).withColumn("n", F.size("shingles")))


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, n_shingles, n_found, containment.

    An item is contained when the document has at least ``threshold`` of its
    distinct shingles, anywhere in its text; an item shorter than a shingle,
    when its words stand there in a row. Items with the same shingles are
    reported once, under the smallest item_id. Null or wordless texts match
    nothing; repeated rows of a document are reported once; rows that share a
    doc_id, or have none, are judged each by its own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    length = F.least(F.size(_words("text")), F.lit(shingle_words))
    sized = items.where(F.col("text").isNotNull()).select("item_id", "text", length.alias("length"))
    lengths = sorted(r.length for r in sized.select("length").distinct().collect() if r.length)  # at most shingle_words of them
    parts = [_contained(docs, sized.where(F.col("length") == n), n, threshold) for n in lengths]
    return reduce(DataFrame.unionByName, parts) if parts else _contained(docs, sized, shingle_words, threshold)


def _contained(docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """``contained_items`` for items of at least one shingle."""
    known = item_shingles(items, shingle_words).checkpoint()
    spare = F.col("n") - F.ceil(F.lit(threshold) * F.col("n") - 1e-9)
    hashes = (_shingle_hashes(known.select("item_id", "n", F.explode("shingles").alias("text")), ["item_id", "n"], shingle_words)
              .groupBy("item_id", "n").agg(F.array_sort(F.collect_set("shingle")).alias("hashes")))
    sketches = hashes.select(F.explode(F.slice("hashes", F.lit(1), spare.cast("int") + 1)).alias("shingle")).distinct()

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    candidates = (_shingle_hashes(texts, ["text_hash"], shingle_words)
                  .join(broadcast_if_small(sketches.checkpoint()), "shingle", "left_semi").select("text_hash").distinct().checkpoint())

    suspects = texts.join(broadcast_if_small(candidates), "text_hash", "left_semi")
    wanted = known.select("item_id", "n", F.explode("shingles").alias("shingle"))
    found = (_shingle_texts(suspects, ["doc_id", "text_hash"], shingle_words)
             .join(broadcast_if_small(wanted), "shingle")
             .groupBy("doc_id", "text_hash", "item_id", "n").agg(F.countDistinct("shingle").alias("n_found")))
    return (found.where(F.col("n_found") >= F.ceil(F.lit(threshold) * F.col("n") - 1e-9))
            .groupBy("doc_id", "item_id", F.col("n").cast("long").alias("n_shingles")).agg(F.max("n_found").alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))
