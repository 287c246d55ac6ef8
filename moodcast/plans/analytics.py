"""Approximate summaries, near-duplicate clusters and alternative scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.rules import polarity
from moodcast.functions.time import seconds_to_timestamp, utc_date
from moodcast.operators import activity, messages, near_duplicates, sketches, store, vader
from moodcast.operators.latency import LATENCY_COLUMNS
from moodcast.operators.scoring import enrich
from moodcast.sources import versioned
from moodcast.sources.tables import LEXICON, POST_MESSAGES, SCORED_POSTS, read_table
from moodcast.sources.workspace import ensure_checkpoint_dir, run_dir


def _good(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    return messages.good_posts(read_table(spark, tables_dir, POST_MESSAGES), *columns)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_POSTS)


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and approximate distinct posting users per broker day."""
    g = _good(spark, tables_dir, "timestamp", "user").where(F.col("user").isNotNull())
    return sketches.distinct_per_day(g, utc_date("timestamp"), "user")


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of stored scores."""
    s = (_store(spark, tables_dir).select("timestamp", "score")
         .where(F.col("timestamp").isNotNull() & F.col("score").isNotNull()))
    return sketches.quantiles_per_day(s, utc_date(seconds_to_timestamp("timestamp")), "score")


def rolling_activity_summary(spark: SparkSession, tables_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Posters, mood and scorer latency over the 7 and 28 days up to each day, from hourly summaries.

    The store's documents are summarised into the table at ``summaries_path``
    unless it exists; add later documents with ``activity.add_documents``.
    """
    base = summaries_path or run_dir(spark, "hourly-activity")
    kept = versioned.read_current(spark, base)
    if kept is None:
        kept = activity.add_documents(spark, base, _store(spark, tables_dir).select("timestamp", "user", "score", "vader_latency"))
    return activity.rolling(kept)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, approximate percentiles and maximum of each scorer's latency."""
    s = _store(spark, tables_dir).select("vader_latency", "nb_latency", "lr_latency")
    prof = sketches.column_profiles(s, {"VADER": "vader_latency", "Naive Bayes": "nb_latency",
                                        "Logistic Regression": "lr_latency"})
    return prof.select(F.col("name").alias("scorer"), "n_values", "mean", "p50", "p95", "p99",
                       F.col("max_value").alias("max_latency"))


def approx_frequent_texts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most repeated post texts on the topic, to spot bots and spam."""
    return sketches.frequent_items(_good(spark, tables_dir, "text"), "text", k)


def near_duplicate_clusters(spark: SparkSession, tables_dir: str,
                            threshold: float = 0.8) -> DataFrame:
    """Stored texts grouped into clusters of near duplicates by word-set overlap."""
    return near_duplicates.clusters(_store(spark, tables_dir).select("text"), threshold)


def bot_activity_report(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per user and day: posts, share of repeated texts and of near-duplicate texts, and a flag.

    Flags accounts whose days are mostly copies, so mood summaries can
    exclude them. Near duplicates are the texts of the store's near-duplicate
    clusters (word-set Jaccard >= ``threshold``), so coordinated templates
    shared across accounts count as well as one account's own variants.
    """
    posts = _store(spark, tables_dir).select("user", "timestamp", "text")
    near = near_duplicates.clusters(_store(spark, tables_dir).select("text"), threshold)
    return store.activity_by_user_day(posts, near.select("text"))


def vader_compound_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based compound score and label per good post, with the method's heuristics."""
    g = _good(spark, tables_dir, "text")
    scored = vader.compound_scores(g, read_table(spark, tables_dir, LEXICON), ("partition", "offset"))
    return scored.select("partition", "offset", "n_words", "compound",
                         polarity("compound").alias("sentiment"))


def scorer_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured per-post time of the lexicon scorer and both keyword rules."""
    ensure_checkpoint_dir(spark)
    g = _good(spark, tables_dir, "text").checkpoint()
    timed = enrich(g, read_table(spark, tables_dir, LEXICON), measure_latency=True)
    return timed.select("partition", "offset", *LATENCY_COLUMNS)
