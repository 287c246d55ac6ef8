"""Continuous jobs over the post topic, the scored-post store and the price feeds.

Every job takes a streaming DataFrame, output and checkpoint locations and a
trigger, and returns the started ``StreamingQuery``. Delivery guarantees:

- Replayed Kafka deliveries (the same partition and offset) are dropped,
  whenever they arrive. The scoring job and ``pass_on_once`` remember ranges of
  offsets for it; running aggregates keep one small key per delivery.
- Running aggregates keep their state in Spark's state store (checkpointed)
  and emit updated rows in update mode to a ``BatchLog``, whose readers take
  the newest row per key. A replayed micro-batch overwrites its own folder.
- Append-only outputs use the file sink, which commits each micro-batch
  exactly once through its metadata log.

No job uses an event-time watermark to drop late rows: late posts and late
prints are counted in their own windows whatever their delay.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodcast.functions.text import cashtag_symbols, may_hold_cashtag
from moodcast.functions.time import seconds_to_timestamp, utc_floor
from moodcast.operators import quotes, store
from moodcast.operators.lexicon import lookup_if_small
from moodcast.operators.messages import REASONS, parse_messages
from moodcast.operators.scoring import enrich
from moodcast.operators.sizing import broadcast_if_small
from moodcast.operators.text_models import predict
from moodcast.operators.ticks import clean_symbol, is_price
from moodcast.streaming.batch_log import BatchLog
from moodcast.streaming.deliveries import DeliveredOffsets

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

SCORED_SCHEMA = ("partition int, `offset` bigint, broker_time timestamp, event_time timestamp, "
                 "user string, text string, score double, sentiment string, "
                 "nb_prediction double, lr_prediction double, vader_latency double, "
                 "nb_latency double, lr_latency double")
REJECT_SCHEMA = "partition int, `offset` bigint, broker_time timestamp, raw_value binary, reason string"
COUNT_SCHEMA = "n_rows bigint"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or DEFAULT_TRIGGER)).start()


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """Drop replayed copies of a (partition, offset) delivery from a topic stream.

    There is no watermark, which would also drop first deliveries that arrive
    late. State is one small key per delivery; use the RocksDB state store
    for topics that outgrow executor memory.
    """
    return (messages.select("partition", "offset", "timestamp", "value")
            .dropDuplicates(["partition", "offset"]))


def good_post_stream(messages: DataFrame, user_required: bool = False) -> DataFrame:
    """Decoded good posts of a topic stream, one per delivery."""
    parsed = parse_messages(distinct_deliveries(messages))
    good = parsed.where(F.col("reason").isNull())
    if user_required:
        good = good.where(F.col("user_is_string"))
    return good


# --- scoring -----------------------------------------------------------------

def scoring_logs(out_dir: str) -> dict[str, BatchLog]:
    """The three outputs of the scoring job: scored rows, rejects, rows per batch."""
    return {"scored": BatchLog(f"{out_dir}/scored", SCORED_SCHEMA),
            "rejects": BatchLog(f"{out_dir}/rejects", REJECT_SCHEMA),
            "batch_counts": BatchLog(f"{out_dir}/batch_counts", COUNT_SCHEMA)}


def score_posts(messages: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str,
                trigger: dict | None = None,
                measure_latency: bool = True) -> StreamingQuery:
    """Decode, validate and score the topic; append scored rows and rejects per batch.

    Good posts get the lexicon score and label and both keyword rules, all
    as JVM expressions; with ``measure_latency`` each scorer is also timed
    per micro-batch. Invalid messages go to the reject log with their raw
    bytes and reason. The number of scored rows of every non-empty batch is
    recorded in the batch-count log. Replayed deliveries are dropped.
    """
    lookup = lookup_if_small(lexicon)
    logs = scoring_logs(out_dir)
    delivered = DeliveredOffsets(f"{out_dir}/delivered")

    def write_batch(messages: DataFrame, batch_id: int) -> None:
        with delivered.first_deliveries(messages, batch_id, decode=parse_messages) as batch:
            if not batch.isEmpty():
                write_scored(batch, batch_id)

    def write_scored(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).select(
            "partition", "offset", F.col("timestamp").alias("broker_time"),
            seconds_to_timestamp("event_seconds").alias("event_time"), "user", "text")
        scored = enrich(good, lexicon, measure_latency=measure_latency, lookup=lookup)
        written = Observation()
        logs["scored"].write(scored.observe(written, F.count(F.lit(1)).alias("n_rows")), batch_id)
        rejects = batch.where(F.col("reason").isNotNull()).select(
            "partition", "offset", F.col("timestamp").alias("broker_time"),
            F.col("value").alias("raw_value"), "reason")
        logs["rejects"].write(rejects, batch_id)
        n_rows = written.get["n_rows"]
        if n_rows:
            logs["batch_counts"].write(batch.sparkSession.createDataFrame([(n_rows,)], COUNT_SCHEMA), batch_id)

    wanted = messages.select("topic", "partition", "offset", "timestamp", "value")
    return _start(wanted.writeStream.foreachBatch(write_batch), checkpoint, trigger)


# --- de-duplication ----------------------------------------------------------

def dedupe_messages(messages: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Pass each distinct non-null message value through once, whenever its copies arrive.

    State holds one SHA-256 digest per distinct value (not the value), so
    it stays compact; the file sink appends each value exactly once.
    """
    out = (messages.where(F.col("value").isNotNull())
           .select("partition", "offset", F.col("timestamp").alias("broker_time"), "value",
                   F.sha2("value", 256).alias("value_key"))
           .dropDuplicates(["value_key"]).drop("value_key"))
    return _start(out.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, trigger)


MESSAGE_SCHEMA = "topic string, partition int, `offset` bigint, timestamp timestamp, value binary"


def pass_on_once(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each message of the topic once to the log ``messages``, late first deliveries included.

    What has been delivered is kept as ranges of offsets, with the number of
    replays in each (see ``read_offset_ranges``).
    """
    passed, delivered = BatchLog(f"{out_dir}/messages", MESSAGE_SCHEMA), DeliveredOffsets(f"{out_dir}/delivered")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with delivered.first_deliveries(batch, batch_id) as new:
            passed.write(new, batch_id)

    wanted = messages.select("topic", "partition", "offset", "timestamp", "value")
    return _start(wanted.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_offset_ranges(spark, out_dir: str) -> DataFrame:
    """Each unbroken run of delivered offsets with the number of replays of its messages."""
    return DeliveredOffsets(f"{out_dir}/delivered").ranges(spark)


# --- running aggregates over the store ----------------------------------------

def _update_to_log(agg: DataFrame, log: BatchLog, checkpoint: str, trigger) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: log.write(df, batch_id))
    return _start(writer, checkpoint, trigger)


SENTIMENT_COUNT_SCHEMA = "sentiment string, n bigint, score_sum double, n_scored bigint"


def sentiment_counts(scored: DataFrame, log_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running count and score sum per sentiment class."""
    agg = (scored.where(F.col("sentiment").isNotNull()).groupBy("sentiment")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum"),
                F.count("score").alias("n_scored")))
    return _update_to_log(agg, BatchLog(log_path, SENTIMENT_COUNT_SCHEMA), checkpoint, trigger)


def read_sentiment_counts(spark, log_path: str) -> DataFrame:
    """Current per-class counts and mean score."""
    latest = BatchLog(log_path, SENTIMENT_COUNT_SCHEMA).latest_per_key(spark, ["sentiment"])
    return latest.select("sentiment", "n",
                         F.try_divide(F.col("score_sum"), F.col("n_scored")).alias("avg_score"))


WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, n_docs bigint, positive bigint, "
                 "negative bigint, neutral bigint, score_sum double, n_scored bigint")


def windowed_sentiment(scored: DataFrame, log_path: str, checkpoint: str,
                       trigger: dict | None = None, duration: str = "5 minutes") -> StreamingQuery:
    """Sentiment per event-time window; late documents update their own window."""
    w = F.window(seconds_to_timestamp("timestamp"), duration)
    agg = (scored.where(F.col("timestamp").isNotNull()).groupBy(w.alias("w"))
           .agg(F.count(F.lit(1)).alias("n_docs"), *store.class_counts(),
                F.sum("score").alias("score_sum"), F.count("score").alias("n_scored"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "n_docs", "positive", "negative", "neutral", "score_sum", "n_scored"))
    return _update_to_log(agg, BatchLog(log_path, WINDOW_SCHEMA), checkpoint, trigger)


def read_windowed_sentiment(spark, log_path: str) -> DataFrame:
    """Current per-window figures."""
    latest = BatchLog(log_path, WINDOW_SCHEMA).latest_per_key(spark, ["window_start"])
    return latest.select("window_start", "window_end", "n_docs", "positive", "negative",
                         "neutral",
                         F.try_divide(F.col("score_sum"), F.col("n_scored")).alias("avg_score"))


TOP_SCHEMA = "doc_id string, sentiment string, score double"
MOOD_SCHEMA = ("positive bigint, negative bigint, neutral bigint, n_posts bigint, "
               "avg_sentiment double, signal string")


def recent_mood(scored: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                n: int = 200) -> StreamingQuery:
    """Keep the recent-mood summary over the ``n`` newest documents up to date.

    The state is the ``n`` newest documents seen so far, logged per
    micro-batch: each batch takes the newest ``n`` of its own rows (a
    distributed top-n) together with the previous batch's ``n``, so the work
    per batch does not grow with the length of the stream. The summary is
    refreshed from the new set after every batch.
    """
    tops = BatchLog(f"{out_dir}/tops", TOP_SCHEMA)
    summaries = BatchLog(f"{out_dir}/summary", MOOD_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = store.latest(batch.select("doc_id", "sentiment", "score"), n)
        earlier = [b for b in tops.batch_ids(spark) if b < batch_id]
        if earlier:
            current = store.latest(current.unionByName(tops.read_batch(spark, earlier[-1])), n)
        tops.write(current, batch_id)
        newest = store.latest(tops.read_batch(spark, batch_id), n)
        summaries.write(store.mood(newest).select(
            "positive", "negative", "neutral", "n_posts", "avg_sentiment", "signal"), batch_id)

    return _start(scored.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_recent_mood(spark, out_dir: str, n: int = 200) -> DataFrame:
    """The summary over the ``n`` newest documents, from the newest logged set."""
    tops = BatchLog(f"{out_dir}/tops", TOP_SCHEMA)
    ids = tops.batch_ids(spark)
    current = tops.read_batch(spark, ids[-1]) if ids else spark.createDataFrame([], TOP_SCHEMA)
    return store.mood(store.latest(current, n)).select(
        "positive", "negative", "neutral", "n_posts", "avg_sentiment", "signal")


# --- running aggregates over the topic ----------------------------------------

MENTION_SCHEMA = "symbol string, hour timestamp, user string, n bigint"


def symbol_mentions(messages: DataFrame, tickers: DataFrame, log_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Running posts per (listed symbol, broker hour, user); a post counts once per symbol.

    Messages without a dollar sign are left out before deliveries are compared
    and decoded: they mention nothing, and neither do their copies.
    """
    good = good_post_stream(messages.where(may_hold_cashtag(F.col("value").cast("string"))))
    listed = broadcast_if_small(tickers.select("symbol").distinct())
    m = (good.select("user", utc_floor("timestamp", 3600).alias("hour"),
                     F.explode(F.array_distinct(cashtag_symbols("text"))).alias("symbol"))
         .join(listed, "symbol"))
    agg = m.groupBy("symbol", "hour", "user").agg(F.count(F.lit(1)).alias("n"))
    return _update_to_log(agg, BatchLog(log_path, MENTION_SCHEMA), checkpoint, trigger)


def read_symbol_mentions(spark, log_path: str) -> DataFrame:
    """Current posts and distinct users per (symbol, hour)."""
    latest = BatchLog(log_path, MENTION_SCHEMA).latest_per_key(spark, ["symbol", "hour", "user"])
    return latest.groupBy("symbol", "hour").agg(F.sum("n").cast("bigint").alias("n_posts"),
                                                F.count("user").alias("n_users"))


USER_SCHEMA = "user string, n_posts bigint, first_seen timestamp, last_seen timestamp"


def user_post_counts(messages: DataFrame, log_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running good posts per user with first and last broker time.

    The aggregation combines map-side within each micro-batch, so a bot
    account with a large share of the topic does not load one task.
    """
    good = good_post_stream(messages, user_required=True)
    agg = good.groupBy("user").agg(F.count(F.lit(1)).alias("n_posts"),
                                   F.min("timestamp").alias("first_seen"),
                                   F.max("timestamp").alias("last_seen"))
    return _update_to_log(agg, BatchLog(log_path, USER_SCHEMA), checkpoint, trigger)


def read_user_post_counts(spark, log_path: str) -> DataFrame:
    """Current per-user counts."""
    return BatchLog(log_path, USER_SCHEMA).latest_per_key(spark, ["user"])


REJECT_RATE_SCHEMA = ("minute timestamp, n_messages bigint, n_good bigint, "
                      + ", ".join(f"n_{r} bigint" for r in REASONS))


def reject_rates(messages: DataFrame, log_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Running count of deliveries, good posts and each reject reason per broker minute.

    Replayed deliveries are dropped first, so a replay does not inflate the
    rates; a minute that receives late deliveries is updated in place. Only
    counts are kept, so the aggregation combines map-side and the state is
    one row per minute.
    """
    parsed = parse_messages(distinct_deliveries(messages))
    reason = F.col("reason")
    agg = (parsed.groupBy(utc_floor("timestamp", 60).alias("minute"))
           .agg(F.count(F.lit(1)).alias("n_messages"),
                F.count_if(reason.isNull()).alias("n_good"),
                *[F.count_if(reason == r).alias(f"n_{r}") for r in REASONS]))
    return _update_to_log(agg, BatchLog(log_path, REJECT_RATE_SCHEMA), checkpoint, trigger)


def read_reject_rates(spark, log_path: str) -> DataFrame:
    """Current per-minute counts with the share of deliveries rejected."""
    latest = BatchLog(log_path, REJECT_RATE_SCHEMA).latest_per_key(spark, ["minute"])
    rate = (F.col("n_messages") - F.col("n_good")) / F.col("n_messages")
    return latest.select("minute", "n_messages", "n_good", *[f"n_{r}" for r in REASONS],
                         rate.alias("reject_rate"))


# --- prices ----------------------------------------------------------------

BAR_SCHEMA = ("symbol string, minute timestamp, open double, high double, low double, "
              "close double, volume bigint, n_prints bigint")


def intraday_bars(prints: DataFrame, tickers: DataFrame, log_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """One-minute OHLCV bars per symbol, kept correct for late and repeated prints.

    A repeated delivery is a whole-row copy, so it carries the same arrival
    time; copies are dropped by tick_id, whenever they arrive. Bars are keyed by trade time and have no watermark, so a
    print hours late still updates its minute.
    """
    listed = broadcast_if_small(tickers.select(F.col("symbol").alias("__sym")).distinct())
    t = (prints.dropDuplicates(["tick_id"])
         .where(is_price("price"))
         .withColumn("__sym", clean_symbol("symbol"))
         .join(listed, "__sym")
         .select(F.col("__sym").alias("symbol"), "tick_id", "tick_time", "price", "size"))
    order = F.struct("tick_time", "tick_id")
    agg = (t.groupBy("symbol", utc_floor("tick_time", 60).alias("minute"))
           .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
                F.count(F.lit(1)).alias("n_prints")))
    return _update_to_log(agg, BatchLog(log_path, BAR_SCHEMA), checkpoint, trigger)


def read_intraday_bars(spark, log_path: str) -> DataFrame:
    """Current one-minute bars."""
    return BatchLog(log_path, BAR_SCHEMA).latest_per_key(spark, ["symbol", "minute"])


QUOTE_BAR_SCHEMA = ("symbol string, bar_time timestamp_ntz, open double, high double, "
                    "low double, close double, volume bigint, fetch_id bigint, fetched_at timestamp")
QUOTE_STATUS_SCHEMA = ("fetch_id bigint, symbol string, fetched_at timestamp, status string, "
                       "n_bars bigint, n_bad_close bigint")


def ingest_quotes(payloads: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Upsert the bars of arriving payloads into the 5-minute bar table; log each fetch's status.

    Each micro-batch logs its own winning bar per (symbol, bar_time); the
    table is the newest bar per key over all batches, which does not depend
    on the order in which fetches arrived.
    """
    bars = BatchLog(f"{out_dir}/bars", QUOTE_BAR_SCHEMA)
    statuses = BatchLog(f"{out_dir}/status", QUOTE_STATUS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        bars.write(quotes.merged_bars(quotes.counting_bars(batch)), batch_id)
        statuses.write(quotes.status(batch), batch_id)

    return _start(payloads.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def read_quote_bars(spark, out_dir: str) -> DataFrame:
    """Current bar table: newest fetch per (symbol, bar_time)."""
    logged = BatchLog(f"{out_dir}/bars", QUOTE_BAR_SCHEMA).read(spark).drop("batch_id")
    return quotes.merged_bars(logged).select("symbol", "bar_time", "open", "high", "low",
                                             "close", "volume", "fetch_id")


def read_quote_status(spark, out_dir: str) -> DataFrame:
    """Status of every fetch seen."""
    return BatchLog(f"{out_dir}/status", QUOTE_STATUS_SCHEMA).latest_per_key(spark, ["fetch_id"], repeated=True)


# --- model scoring ---------------------------------------------------------

def predict_posts(messages: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append the saved classifier's label for every good post of the topic."""
    good = good_post_stream(messages).select("partition", "offset", "text")
    out = predict(model, good).select("partition", "offset", "text", "predicted_label")
    return _start(out.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, trigger)
