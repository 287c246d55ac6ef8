"""Jobs over the corpus tables: each applies one operator to a whole table.

Every function takes the session and the folder of the landed tables and
returns one DataFrame, mostly digests of the operator's real output, so that
runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language_id,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    token_archive,
    token_counts,
)
from moodcast.sources.tables import read_table
from moodcast.sources.workspace import run_dir

DOCUMENTS = "documents"


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and digest both."""
    return round_trip_digests(read_table(spark, tables_dir, DOCUMENTS))


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, digests of ids and decoded bytes, and split_chars: the
    tokens that begin inside a character."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(docs, path)
    split_chars = (F.size("char_starts") - F.size(F.array_distinct("char_starts"))).cast("long")
    # Decoding carries every column along, so the places of characters are summed up before.
    decoded = byte_bpe.decode(encoded.select("doc_id", "ids", split_chars.alias("split_chars")), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "split_chars")


def token_archive_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token archive and list what it holds."""
    path = run_dir(spark, "token-archive")
    docs = read_table(spark, tables_dir, DOCUMENTS)
    token_archive.write_archive(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_archive.read_archive(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def flat_file_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens from the ids alone."""
    path, end_of_text = run_dir(spark, "flat-tokens"), 50256
    docs = read_table(spark, tables_dir, DOCUMENTS)
    token_counts.write_flat_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), end_of_text)
    counts = token_counts.document_token_counts(spark.read.parquet(path), end_of_text)
    return counts.select(F.col("key").alias("doc_id"), "file", "ordinal", "start", "n_tokens")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which of them stays."""
    return exact_dedup.duplicates(read_table(spark, tables_dir, DOCUMENTS))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: SimHash of 3-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(read_table(spark, tables_dir, DOCUMENTS), shingle_words=3, max_bits=3)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials: counts of the main kinds, and all spans as text."""
    return secret_digests(read_table(spark, tables_dir, DOCUMENTS))


def secret_digests(docs: DataFrame) -> DataFrame:
    """doc_id, counts and a digest of the assign, access and hex spans, and all spans."""
    base = ("assign", "access", "hex")
    found = secret_scan.find_secrets(docs)

    def spelled(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    main = F.filter("secrets", lambda s: s.kind.isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(spelled(main).cast("binary"), 256).alias("base_sha256"), spelled("secrets").alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: five-word shingles, at least 0.8 of an item's."""
    return decontamination.contained_items(read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that a quarter of the documents is kept out of."""
    return held_out_languages(read_table(spark, tables_dir, DOCUMENTS))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score, learnt from documents that are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = language_id.fit(docs.where(fold != 2))
    marked = docs.select("doc_id", "text", F.coalesce(fold == 2, F.lit(False)).alias("held_out"))
    return language_id.predict(marked, model, ("doc_id", "held_out"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    return substring_dedup.without_repeats(read_table(spark, tables_dir, DOCUMENTS)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth training on, learnt from the table of labels."""
    return quality_rules.judge(read_table(spark, tables_dir, DOCUMENTS), read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
