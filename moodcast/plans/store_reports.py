"""Jobs over the scored-post store: dashboard panels, profiles and audits.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.text import lexicon_tokens
from moodcast.operators import evaluation, store
from moodcast.operators.bursts import term_bursts as find_bursts
from moodcast.operators.influence import influence, repost_links
from moodcast.operators.lexicon import count_tokens
from moodcast.operators.topics import mood_of_topics
from moodcast.sources.tables import SCORED_POSTS, read_table

STORE_COLUMNS = ["doc_id", "timestamp", "user", "text", "sentiment", "score", "vader_latency",
                 "nb_prediction", "nb_latency", "lr_prediction", "lr_latency"]
RECENT_N = 200


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_POSTS)


def recent_mood_summary(spark: SparkSession, tables_dir: str, n: int = RECENT_N) -> DataFrame:
    """Sentiment mix, mean score and bullish/bearish call over the newest ``n`` posts."""
    recent = store.latest(_store(spark, tables_dir).select("doc_id", "sentiment", "score"), n)
    return store.mood(recent).select("positive", "negative", "neutral", "n_posts",
                                     "avg_sentiment", "signal")


def latest_posts(spark: SparkSession, tables_dir: str, n: int = RECENT_N) -> DataFrame:
    """The ``n`` most recently inserted documents, every column unchanged."""
    return store.latest(_store(spark, tables_dir).select(*STORE_COLUMNS), n)


def latest_feed(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """User, text, label and score of the ``n`` newest documents, ranked newest first."""
    return store.ranked_latest(_store(spark, tables_dir), n,
                               ["doc_id", "user", "text", "sentiment", "score"])


def latest_post_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poster's newest document and document count."""
    return store.latest_post_per_user(
        _store(spark, tables_dir).select("doc_id", "user", "text", "sentiment", "score"))


def sentiment_distribution(spark: SparkSession, tables_dir: str, n: int = RECENT_N) -> DataFrame:
    """Class counts over the ``n`` newest documents."""
    recent = store.latest(_store(spark, tables_dir).select("doc_id", "sentiment"), n)
    return store.sentiment_distribution(recent)


def latency_by_model(spark: SparkSession, tables_dir: str, n: int = RECENT_N) -> DataFrame:
    """Mean recorded latency per scorer over the ``n`` newest documents."""
    recent = store.latest(_store(spark, tables_dir).select(
        "doc_id", "vader_latency", "nb_latency", "lr_latency"), n)
    return store.latency_by_model(recent)


def sentiment_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-poster document count, class counts, mean score and signal."""
    return store.by_user(_store(spark, tables_dir).select("user", "sentiment", "score"))


def top_posters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with most documents, with their mean score."""
    return store.top_posters(_store(spark, tables_dir).select("user", "score"), k)


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, class counts and mean score by producer time."""
    return store.by_hour(_store(spark, tables_dir).select("timestamp", "sentiment", "score"))


def rolling_sentiment_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour counts and mean score at every hour with documents."""
    return store.rolling_24h(_store(spark, tables_dir).select("timestamp", "score"))


def store_replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts held by more than one document, with first and last doc_id."""
    return store.replay_duplicates(
        _store(spark, tables_dir).select("doc_id", "timestamp", "user", "text"))


def repost_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by how widely they are reposted, reposts by influential accounts counting more."""
    return influence(repost_links(_store(spark, tables_dir)))


def mood_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of the stored posts with their terms, size and mood, and how each moves the overall score."""
    return mood_of_topics(_store(spark, tables_dir).select("text", "score", "sentiment"))


def term_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that suddenly became frequent in stored posts, from when to when and how strongly."""
    return find_bursts(_store(spark, tables_dir).select("text", "timestamp"))


def scored_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that break the store's own rules, with the failed checks."""
    return store.audit(_store(spark, tables_dir))


def repeated_text_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posters who mostly repeat one identical text."""
    return store.repeated_text_users(_store(spark, tables_dir).select("user", "text"))


def top_terms_by_sentiment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens in documents of each sentiment class."""
    docs = (_store(spark, tables_dir).select("text", "sentiment")
            .where(F.col("text").isNotNull() & F.col("sentiment").isNotNull()))
    counts = count_tokens(docs, lexicon_tokens(F.col("text")), by=("sentiment",))
    top = store.top_ranked(counts, "sentiment", k, [F.desc("n_occurrences"), F.asc("token")])
    return top.select("sentiment", "rank", "token", "n_occurrences")


def confusion_matrix_weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lexicon labels against keyword-derived labels, every class pair."""
    pairs = evaluation.lexicon_pairs(_store(spark, tables_dir).select("text", "sentiment"))
    return evaluation.confusion_matrix(pairs)


def evaluate_lexicon_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the stored lexicon labels."""
    pairs = evaluation.lexicon_pairs(_store(spark, tables_dir).select("text", "sentiment"))
    return evaluation.single_row_metrics(pairs)


def evaluation_metrics_by_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics for the lexicon label and both stored keyword rules."""
    pairs = evaluation.scorer_pairs(_store(spark, tables_dir).select(
        "text", "sentiment", "nb_prediction", "lr_prediction"))
    metrics = evaluation.weighted_metrics(pairs, by=("scorer",))
    scorers = spark.createDataFrame([("lexicon",), ("rule_a",), ("rule_b",)], "scorer string")
    return (F.broadcast(scorers).join(metrics, "scorer", "left")
            .select("scorer", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each class of the stored lexicon labels."""
    pairs = evaluation.lexicon_pairs(_store(spark, tables_dir).select("text", "sentiment"))
    return evaluation.per_class(pairs).select("class", "support", "predicted", "tp",
                                              "precision", "recall", "f1")


def rule_agreement_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lexicon label and both keyword rules agree."""
    return evaluation.agreement_matrix(
        _store(spark, tables_dir).select("sentiment", "nb_prediction", "lr_prediction"))


def scorer_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose lexicon label differs from the keyword-derived label."""
    return evaluation.disagreements(
        _store(spark, tables_dir).select("doc_id", "text", "score", "sentiment"))
