"""Jobs over the landed post topic: decoding, validation, scoring and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.rules import KEYWORDS, RULE_A, RULE_B, keyword_class, polarity, weak_label
from moodcast.functions.text import lower_text
from moodcast.operators import lexicon as lex
from moodcast.operators import messages
from moodcast.sources.split import read_split, write_split
from moodcast.sources.tables import LEXICON, POST_MESSAGES, read_table
from moodcast.sources.workspace import run_dir

MESSAGE_COLUMNS = ("partition", "offset", "timestamp", "value")


def _messages(spark: SparkSession, tables_dir: str, cols=MESSAGE_COLUMNS) -> DataFrame:
    return read_table(spark, tables_dir, POST_MESSAGES).select(*cols)


def _good(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    return messages.good_posts(_messages(spark, tables_dir), *columns)


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts with status ok, no_text or corrupt, one row per delivery."""
    return messages.decode_posts(_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Every message that cannot be scored, with raw bytes and one reason.

    The rejects are written to their own table beside the decoded good
    posts (under ``out_dir``, or a fresh folder in the shared checkpoint
    folder); the returned rejects are read back from that table.
    """
    msgs = _messages(spark, tables_dir)
    decoded = messages.decode_posts(msgs).where(F.col("status") == "ok").drop("status")
    base = out_dir or run_dir(spark, "topic-split")
    paths = write_split(decoded, messages.quarantine(msgs), base, ("posts", "rejects"))
    return read_split(spark, paths["rejects"])


def dedupe_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message value, from its first delivery."""
    return messages.dedupe_values(_messages(spark, tables_dir))


def keyword_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both keyword rules' class codes for every good post."""
    return _good(spark, tables_dir, keyword_class("text", RULE_A).alias("nb_prediction"),
                 keyword_class("text", RULE_B).alias("lr_prediction"))


def weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-derived reference label for every good post."""
    return _good(spark, tables_dir, weak_label("text").alias("weak_label"))


def keyword_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts containing each rule keyword and its non-overlapping occurrences.

    Each post's occurrences come from the length reduction when the keyword
    is removed, which counts non-overlapping matches left to right. One
    global aggregate then sums them for every keyword.
    """
    t = lower_text("text")
    found = [((F.length(t) - F.length(F.replace(t, F.lit(k), F.lit("")))) / F.lit(len(k)))
             .cast("bigint").alias(f"c{i}") for i, k in enumerate(KEYWORDS)]
    aggs = []
    for i in range(len(KEYWORDS)):
        aggs += [F.count_if(F.col(f"c{i}") > 0).alias(f"p{i}"),
                 F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("bigint").alias(f"o{i}")]
    wide = _good(spark, tables_dir, *found).agg(*aggs)
    stack = ", ".join(f"'{k}', p{i}, o{i}" for i, k in enumerate(KEYWORDS))
    return wide.selectExpr(f"stack({len(KEYWORDS)}, {stack}) as (keyword, n_posts, n_occurrences)")


def lexicon_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed lexicon valences per good post and the normalised compound score."""
    g = _good(spark, tables_dir, "text")
    scored = lex.keyed_scores(g, read_table(spark, tables_dir, LEXICON), ("partition", "offset"))
    return scored.select("partition", "offset", "n_tokens", "n_rated", "valence_sum", "score")


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score and its positive/negative/neutral label per good post."""
    g = _good(spark, tables_dir, "text")
    scored = lex.keyed_scores(g, read_table(spark, tables_dir, LEXICON), ("partition", "offset"))
    return scored.select("partition", "offset", "score", polarity("score").alias("sentiment"))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of good posts and tokens that the lexicon rates."""
    g = _good(spark, tables_dir, "text")
    return lex.coverage(g, read_table(spark, tables_dir, LEXICON))


def oov_token_counts(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The most frequent post tokens the lexicon does not rate."""
    g = _good(spark, tables_dir, "text")
    return lex.unrated_token_counts(g, read_table(spark, tables_dir, LEXICON), top)


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing from each topic partition."""
    return messages.offset_gaps(_messages(spark, tables_dir, ("partition", "offset")))


def late_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good posts whose producer time is far behind or ahead of broker time."""
    return messages.late_posts(_messages(spark, tables_dir))


def post_volume_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per broker minute, good and bad, with distinct good users."""
    return messages.volume_per_minute(_messages(spark, tables_dir))

