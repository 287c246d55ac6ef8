"""Streaming jobs run over a landed copy of their source until it is drained.

Each job replays a landed table as a file stream with the ``availableNow``
trigger, lets the query process everything, and returns the job's output as
read back from its sink. Sinks and checkpoints go to a fresh folder under the
session's shared checkpoint folder. The same job functions in
``moodcast.streaming.jobs`` run unchanged against a live topic with a
processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from moodcast.operators import text_models
from moodcast.plans.training import saved_models
from moodcast.sources.tables import (
    LEXICON,
    POST_MESSAGES,
    PRICE_TICKS,
    QUOTE_PAYLOADS,
    SCORED_POSTS,
    TICKERS,
    read_table,
    table_path,
)
from moodcast.sources.topic import read_stream
from moodcast.sources.workspace import run_dir
from moodcast.streaming import jobs

DRAIN = {"availableNow": True}


def _stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None):
    return read_stream(spark, table_path(tables_dir, table), table,
                       max_files_per_trigger=max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def run_scoring(spark: SparkSession, tables_dir: str, measure_latency: bool = True) -> str:
    """Run the scoring stream over the landed topic; returns its output folder."""
    out, cp = _dirs(spark, "score-posts")
    _run(jobs.score_posts(_stream(spark, tables_dir, POST_MESSAGES),
                          read_table(spark, tables_dir, LEXICON), out, cp, DRAIN,
                          measure_latency=measure_latency))
    return out


def stream_score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts appended by the scoring stream."""
    out = run_scoring(spark, tables_dir)
    return jobs.scoring_logs(out)["scored"].read(spark).drop("batch_id")


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written by each non-empty micro-batch of the scoring stream."""
    out = run_scoring(spark, tables_dir, measure_latency=False)
    return jobs.scoring_logs(out)["batch_counts"].read(spark).select("batch_id", "n_rows")


def stream_dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct message values passed through once by the de-duplicating stream."""
    out, cp = _dirs(spark, "dedupe-messages")
    _run(jobs.dedupe_messages(_stream(spark, tables_dir, POST_MESSAGES), out, cp, DRAIN))
    return spark.read.parquet(out)


def stream_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets delivered by the topic, with their replays; each message is passed on once."""
    out, cp = _dirs(spark, "offset-ranges")
    _run(jobs.pass_on_once(_stream(spark, tables_dir, POST_MESSAGES), out, cp, DRAIN))
    return jobs.read_offset_ranges(spark, out)


def stream_recent_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-mood summary kept up to date from the store as a stream."""
    out, cp = _dirs(spark, "recent-mood")
    _run(jobs.recent_mood(_stream(spark, tables_dir, SCORED_POSTS), out, cp, DRAIN))
    return jobs.read_recent_mood(spark, out)


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and mean score per sentiment class."""
    out, cp = _dirs(spark, "sentiment-counts")
    _run(jobs.sentiment_counts(_stream(spark, tables_dir, SCORED_POSTS), out, cp, DRAIN))
    return jobs.read_sentiment_counts(spark, out)


def stream_windowed_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute event-time windows of store sentiment."""
    out, cp = _dirs(spark, "windowed-sentiment")
    _run(jobs.windowed_sentiment(_stream(spark, tables_dir, SCORED_POSTS), out, cp, DRAIN))
    return jobs.read_windowed_sentiment(spark, out)


def stream_symbol_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hourly cashtag mentions per listed symbol from the topic."""
    out, cp = _dirs(spark, "symbol-mentions")
    _run(jobs.symbol_mentions(_stream(spark, tables_dir, POST_MESSAGES),
                              read_table(spark, tables_dir, TICKERS), out, cp, DRAIN))
    return jobs.read_symbol_mentions(spark, out)


def stream_user_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running good posts per user from the topic."""
    out, cp = _dirs(spark, "user-post-counts")
    _run(jobs.user_post_counts(_stream(spark, tables_dir, POST_MESSAGES), out, cp, DRAIN))
    return jobs.read_user_post_counts(spark, out)


def stream_reject_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker minute of the topic: deliveries, good posts, each reject reason and the reject rate."""
    out, cp = _dirs(spark, "reject-rates")
    _run(jobs.reject_rates(_stream(spark, tables_dir, POST_MESSAGES), out, cp, DRAIN))
    return jobs.read_reject_rates(spark, out)


def stream_intraday_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars maintained from the trade feed."""
    out, cp = _dirs(spark, "intraday-bars")
    _run(jobs.intraday_bars(_stream(spark, tables_dir, PRICE_TICKS),
                            read_table(spark, tables_dir, TICKERS), out, cp, DRAIN))
    return jobs.read_intraday_bars(spark, out)


def stream_ingest_quote_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-minute bar table upserted from arriving vendor payloads."""
    out, cp = _dirs(spark, "ingest-quotes")
    _run(jobs.ingest_quotes(_stream(spark, tables_dir, QUOTE_PAYLOADS), out, cp, DRAIN))
    return jobs.read_quote_bars(spark, out)


def stream_predict_with_saved_model(spark: SparkSession, tables_dir: str,
                                    model_path: str | None = None) -> DataFrame:
    """Labels from a saved Naive Bayes model for every good post of the topic."""
    path = model_path or saved_models(spark, tables_dir, ("nb",))["nb"]
    model = text_models.load_model(path)
    out, cp = _dirs(spark, "predict-posts")
    _run(jobs.predict_posts(_stream(spark, tables_dir, POST_MESSAGES), model, out, cp, DRAIN))
    return spark.read.parquet(out)

