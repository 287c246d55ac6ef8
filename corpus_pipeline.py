"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but
the last return documents, with the columns they came with; the last returns
their token ids. A null text counts as empty. Rows are told apart by all their
columns, so documents that share a doc_id, or have none, are judged each by its
own text. ``run`` writes every stage's result and reads it back, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.llm import byte_bpe, decontamination, exact_dedup, language_id, simhash
from moodcast.llm.queries import tokenizer_file
from moodcast.llm.rows import keyed, one_each, without
from moodcast.sources.tables import read_table
from moodcast.sources.workspace import run_dir

# Documents whose most likely language is less likely than this have none.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language; the model learns from their own labels."""
    found = language_id.predict(keyed(docs), language_id.fit(docs))
    unclear = (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return without(docs, found.where(unclear))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = exact_dedup.duplicates(keyed(docs)).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return one_each(without(docs, rows.where(~F.col("kept"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = simhash.near_duplicates(keyed(docs), shingle_words=3, max_bits=3)
    return one_each(without(docs, groups.where("doc_id != component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without(docs, decontamination.contained_items(keyed(docs), read_table(spark, tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token ids and the character that each token starts in."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
