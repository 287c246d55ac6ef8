"""Summaries of the scored-post store.

Recency is insertion order: ``doc_id`` is a 24-hex id whose leading digits
are the insert second, so it sorts in insertion order as text. "Latest n" is
a sort with a limit, which Spark runs as a per-partition top-n followed by a
merge of n rows per partition (``TakeOrderedAndProject``), never a global
sort of the store.

Grouped summaries use algebraic aggregates (count, sum, min/max of structs)
so a hot key, such as a bot account holding a tenth of the store, is
combined map-side before the shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.rules import RULE_A, RULE_B, keyword_class, market_signal, polarity
from moodcast.functions.time import seconds_to_timestamp, utc_date, utc_floor
from moodcast.operators.sizing import broadcast_if_small

CLASSES = ("positive", "negative", "neutral")


def latest(df: DataFrame, n: int, order: str = "doc_id") -> DataFrame:
    """The ``n`` rows with the largest ``order`` value (all rows if fewer)."""
    return df.orderBy(F.desc(order)).limit(n)


def ranked_latest(df: DataFrame, n: int, cols: list[str], order: str = "doc_id") -> DataFrame:
    """The ``n`` newest rows with ``rank`` 1 for the newest."""
    top = latest(df.select(order, *[c for c in cols if c != order]), n, order)
    w = Window.orderBy(F.desc(order))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), order,
                      *[c for c in cols if c != order])


def class_counts() -> list:
    """positive, negative and neutral counts of the exact sentiment words."""
    return [F.count_if(F.col("sentiment") == c).alias(c) for c in CLASSES]


def mood(df: DataFrame) -> DataFrame:
    """One row: class counts, n_posts, mean non-null score and the market signal."""
    return (df.agg(*class_counts(), F.count(F.lit(1)).alias("n_posts"),
                   F.avg("score").alias("avg_sentiment"))
            .withColumn("signal", market_signal("avg_sentiment")))


def sentiment_distribution(df: DataFrame) -> DataFrame:
    """One row of positive, negative and neutral counts; an absent class is 0."""
    return df.agg(*class_counts())


LATENCY_COLUMNS = (("VADER", "vader_latency"), ("Naive Bayes", "nb_latency"),
                   ("Logistic Regression", "lr_latency"))


def latency_by_model(df: DataFrame) -> DataFrame:
    """Mean of each recorded latency column, as one row per scorer."""
    aggs = []
    for i, (_, c) in enumerate(LATENCY_COLUMNS):
        aggs += [F.avg(c).alias(f"m{i}"), F.count(c).alias(f"n{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', m{i}, n{i}" for i, (name, _) in enumerate(LATENCY_COLUMNS))
    return wide.selectExpr(f"stack({len(LATENCY_COLUMNS)}, {stack}) as (model, latency, n_values)")


def by_user(df: DataFrame) -> DataFrame:
    """Per-user document count, class counts, mean score and signal."""
    return (df.where(F.col("user").isNotNull())
            .groupBy("user")
            .agg(F.count(F.lit(1)).alias("n_docs"), *class_counts(),
                 F.avg("score").alias("avg_score"))
            .withColumn("signal", market_signal("avg_score")))


def top_posters(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most documents (ties by user), with mean score."""
    per_user = (df.where(F.col("user").isNotNull()).groupBy("user")
                .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("score").alias("avg_score")))
    order = [F.desc("n_docs"), F.asc("user")]
    top = per_user.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user", "n_docs", "avg_score")


def latest_post_per_user(df: DataFrame) -> DataFrame:
    """Per user, the newest document and the number of documents."""
    newest = F.max(F.struct("doc_id", "text", "sentiment", "score")).alias("newest")
    return (df.where(F.col("user").isNotNull()).groupBy("user")
            .agg(newest, F.count(F.lit(1)).alias("n_docs"))
            .select("user", "newest.doc_id", "newest.text", "newest.sentiment",
                    "newest.score", "n_docs"))


def event_time(seconds: str = "timestamp"):
    """Producer time in epoch seconds as a timestamp, fraction kept."""
    return seconds_to_timestamp(F.col(seconds))


def by_hour(df: DataFrame) -> DataFrame:
    """Hourly volume, class counts and mean score by producer time."""
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy(utc_floor(event_time(), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_docs"), *class_counts(),
                 F.avg("score").alias("avg_score")))


def rolling_24h(df: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing ``hours``-hour counts and mean score at every hour with documents.

    Each hourly partial aggregate is fanned out to the ``hours`` hours whose
    trailing span covers it and summed there, so no task holds more than one
    hour's partial sums per target hour and no global ordered window is used.
    """
    hourly = (df.where(F.col("timestamp").isNotNull())
              .groupBy(utc_floor(event_time(), 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("score").alias("n_scored"),
                   F.sum("score").alias("score_sum")))
    spread = (hourly.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("k"))
              .select((F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("hour"),
                      "n", "n_scored", "score_sum", (F.col("k") == 0).alias("own")))
    # An hour has documents exactly when it receives its own (k = 0) partial.
    sums = spread.groupBy("hour").agg(
        F.sum("n").alias("n_24h"), F.sum("n_scored").alias("n_scored_24h"),
        F.sum("score_sum").alias("score_sum"), F.bool_or("own").alias("has_docs"))
    return (sums.where(F.col("has_docs"))
            .select("hour", F.col("n_24h").cast("bigint"), F.col("n_scored_24h").cast("bigint"),
                    F.try_divide(F.col("score_sum"), F.col("n_scored_24h")).alias("avg_score_24h")))


def replay_duplicates(df: DataFrame) -> DataFrame:
    """Posts (timestamp, user, text; nulls equal) held by two or more documents."""
    return (df.groupBy("timestamp", "user", "text")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc_id"),
                 F.max("doc_id").alias("last_doc_id"))
            .where(F.col("n_docs") > 1))


def replayed_copies(df: DataFrame) -> DataFrame:
    """(doc_id, kept_doc_id) of every document that repeats an earlier one's post.

    A post is (timestamp, user, text) compared exactly, nulls equal; its
    smallest doc_id is kept. Documents without a timestamp are never copies.
    Copies are counted inside tasks first and only posts with copies are
    looked up again, by a digest of their identity.
    """
    identity = F.sha2(F.to_json(F.struct("timestamp", "user", "text"), {"ignoreNullFields": "false"}), 256)
    posts = df.where(F.col("timestamp").isNotNull()).select("doc_id", identity.alias("post"))
    repeated = (posts.groupBy("post").agg(F.min("doc_id").alias("kept_doc_id"), F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("post", "kept_doc_id"))
    return (posts.join(broadcast_if_small(repeated), "post").where(F.col("doc_id") != F.col("kept_doc_id"))
            .select("doc_id", "kept_doc_id"))


def audit(df: DataFrame) -> DataFrame:
    """Documents breaking the store's rules, with the failed checks in order.

    A check that needs a null input is skipped.
    """
    score = F.col("score")
    expected = polarity(score)
    checks = [
        ("missing_text", F.col("text").isNull()),
        ("score_out_of_range", score.isNull() | (score < -1) | (score > 1)),
        ("sentiment_mismatch", score.isNotNull() & F.col("sentiment").isNotNull()
         & (F.col("sentiment") != expected)),
        ("rule_a_mismatch", F.col("text").isNotNull() & F.col("nb_prediction").isNotNull()
         & (F.col("nb_prediction") != keyword_class("text", RULE_A))),
        ("rule_b_mismatch", F.col("text").isNotNull() & F.col("lr_prediction").isNotNull()
         & (F.col("lr_prediction") != keyword_class("text", RULE_B))),
        ("missing_timestamp", F.col("timestamp").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                       lambda x: x.isNotNull())
    return (df.select("doc_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def repeated_text_users(df: DataFrame, min_docs: int = 20, min_share: float = 0.5) -> DataFrame:
    """Users with at least ``min_docs`` documents, most of them one identical text."""
    per_text = (df.where(F.col("user").isNotNull() & F.col("text").isNotNull())
                .groupBy("user", "text").agg(F.count(F.lit(1)).alias("n")))
    # The smallest (-count, text) is the most frequent text, ties by smallest text.
    per_user = per_text.groupBy("user").agg(
        F.sum("n").cast("bigint").alias("n_docs"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), "text")).alias("top"))
    out = per_user.select("user", "n_docs", F.col("top.text").alias("top_text"),
                          (-F.col("top.neg_n")).alias("top_docs"))
    out = out.withColumn("share", F.col("top_docs") / F.col("n_docs"))
    return out.where((F.col("n_docs") >= min_docs) & (F.col("share") >= min_share))


def top_ranked(counts: DataFrame, by: str, k: int, order: list) -> DataFrame:
    """Top ``k`` rows per ``by`` value with a 1-based ``rank``.

    A row_number filter lets Spark insert a per-partition group limit before
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(by).orderBy(*order)
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def activity_by_user_day(posts: DataFrame, near_texts: DataFrame, min_posts: int = 10,
                         min_share: float = 0.5) -> DataFrame:
    """Per (user, UTC day): posts, distinct texts, repeat and near-duplicate shares, and a flag.

    ``posts`` holds (user, timestamp, text); replayed copies of one post
    (same user, time and text) count once. ``near_texts`` holds the distinct
    texts that have a near duplicate anywhere in the store. A post is a
    repeat when its user already posted the same text that day, so
    ``repeated_share`` is 1 - distinct texts / posts; ``near_duplicate_share``
    is the share of the day's posts whose text has a near duplicate. A
    user-day is ``flagged`` when it has at least ``min_posts`` posts and
    either share reaches ``min_share``.

    Distinct posts are counted per (user, day, text) as distinct times, which
    Spark plans as one shuffle on (user, day, text) after a map-side merge, so
    a bot repeating one text is collapsed in every task before any exchange.
    """
    p = (posts.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull()
                     & F.col("text").isNotNull())
         .select("user", "text", "timestamp",
                 utc_date(seconds_to_timestamp("timestamp")).alias("day")))
    per_text = p.groupBy("user", "day", "text").agg(
        F.count_distinct("timestamp").alias("n"))
    marked = per_text.join(near_texts.select("text", F.lit(True).alias("near")), "text", "left")
    out = marked.groupBy("user", "day").agg(
        F.sum("n").cast("bigint").alias("n_posts"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_texts"),
        F.sum(F.when(F.col("near"), F.col("n")).otherwise(0)).cast("bigint").alias("n_near"))
    repeated = 1 - F.col("n_distinct_texts") / F.col("n_posts")
    near = F.col("n_near") / F.col("n_posts")
    return out.select(
        "user", "day", "n_posts", "n_distinct_texts",
        repeated.alias("repeated_share"), near.alias("near_duplicate_share"),
        ((F.col("n_posts") >= min_posts)
         & (F.greatest(repeated, near) >= min_share)).alias("flagged"))
