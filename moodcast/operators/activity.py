"""Hourly summaries of the store that answer questions about weeks and months.

A summary holds the number of documents of one UTC hour and sketches of its
users, scores and latencies. Sketches merge, so any range of hours is answered
from a few small rows instead of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.time import seconds_to_timestamp, utc_date, utc_floor
from moodcast.sources import versioned

USER_SKETCH = 14  # base-2 logarithm of its size: 1.6 % off at most in 95 of 100 cases
VALUE_SKETCH = 2_000  # items kept at each level: ranks within 0.2 % in 99 of 100 cases
SKETCHES = ("users", "scores", "latencies")


def summarised(docs: DataFrame) -> DataFrame:
    """One row per UTC hour of ``docs``: hour, n_docs and SKETCHES. Documents without a time are left out."""
    timed = docs.withColumn("hour", utc_floor(seconds_to_timestamp("timestamp"), 3600)).where("hour IS NOT NULL")
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_docs"), F.hll_sketch_agg("user", USER_SKETCH).alias("users"),
        F.kll_sketch_agg_double("score", VALUE_SKETCH).alias("scores"), F.kll_sketch_agg_double("vader_latency", VALUE_SKETCH).alias("latencies"))


def merged(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Summaries put together per ``by``."""
    return summaries.groupBy(*by).agg(
        F.sum("n_docs").alias("n_docs"), F.hll_union_agg("users").alias("users"),
        *[F.expr(f"kll_merge_agg_double({c}, {VALUE_SKETCH})").alias(c) for c in SKETCHES[1:]])


def add_documents(spark: SparkSession, base: str, docs: DataFrame) -> DataFrame:
    """Add new documents to the table of summaries at ``base``; returns the table.

    Only the summaries of hours that ``docs`` fall into change.
    """
    version = max(versioned.versions(spark, base), default=-1)
    new = summarised(docs)
    if version >= 0:
        kept = versioned.read_version(spark, base, version)
        hours = F.broadcast(new.select("hour"))  # one row per hour
        new = kept.join(hours, "hour", "left_anti").unionByName(merged(kept.join(hours, "hour", "left_semi").unionByName(new), "hour"))
    return versioned.commit(new, base, version + 1)


def quantile(sketch: str, q: float) -> Column:
    """The value at share ``q`` of a sketch's values, null without values."""
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))


def rolling(summaries: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Per UTC day with documents and number of days: figures over the days that end with it."""
    daily = merged(summaries, utc_date("hour").alias("from_day"))

    def reached(n: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.struct(F.lit(n).alias("span_days"), k.alias("days")))

    spread = (daily.select("*", F.explode(F.flatten(F.array(*map(reached, spans)))).alias("to")).withColumn("day", F.date_add("from_day", F.col("to.days")))
              .join(F.broadcast(daily.select(F.col("from_day").alias("day"))), "day", "left_semi"))
    return merged(spread, "day", F.col("to.span_days").alias("span_days")).select(
        "day", "span_days", "n_docs", F.hll_sketch_estimate("users").alias("n_users"),
        quantile("scores", 0.5).alias("median_score"), quantile("latencies", 0.95).alias("p95_latency"))
