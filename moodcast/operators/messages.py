"""Decoding and validation of raw post messages from the topic.

A message row carries the topic metadata and a binary ``value`` that should
be UTF-8 JSON ``{"timestamp": <epoch seconds>, "user": ..., "text": ...}``.
Parsing uses Spark's variant type (``try_parse_json``), so type checks of the
members run in the JVM and a bad message never stops a job: it gets a reject
reason instead.

Reject reasons, first match wins:

- ``null_value``: the value is null;
- ``not_json``: not UTF-8 JSON text (empty bytes included);
- ``not_object``: valid JSON but not an object;
- ``bad_type``: timestamp present, not null and not a number, or user or text
  present, not null and not a string;
- ``no_text``: text absent, null or only ASCII white space.

A message with no reason is a good post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.text import has_visible_text
from moodcast.functions.time import seconds_to_timestamp, utc_floor
from moodcast.operators.once import with_columns_once
from moodcast.operators.strict_json import with_json

REASONS = ("null_value", "not_json", "not_object", "bad_type", "no_text")

_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _member_type(variant: Column, member: str) -> Column:
    """Variant type name of a JSON member: null when absent, VOID when JSON null."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{member}", "variant"))


def _is_numeric_type(type_name: Column) -> Column:
    cond = None
    for p in _NUMERIC_PREFIXES:
        c = type_name.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded members and the reject reason to each message row.

    Adds ``event_seconds`` (double), ``user``, ``text``, ``user_is_string``,
    ``has_number_timestamp`` and ``reason`` (null for a good post). Members of
    the right type are kept even when another member makes the row bad; a
    value that is not a JSON object gives null members.
    """
    json_text = F.col("value").cast("string")
    parsed = with_json(messages, "__v", F.when(F.expr("is_valid_utf8(cast(value as string))"), json_text))
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumns({
        "__is_object": is_object,
        "__ts_t": F.when(is_object, _member_type(v, "timestamp")),
        "__user_t": F.when(is_object, _member_type(v, "user")),
        "__text_t": F.when(is_object, _member_type(v, "text")),
    })
    ts_number = F.coalesce(_is_numeric_type(F.col("__ts_t")), F.lit(False))
    user_string = F.coalesce(F.col("__user_t") == "STRING", F.lit(False))
    text_string = F.coalesce(F.col("__text_t") == "STRING", F.lit(False))
    ts_ok = F.col("__ts_t").isNull() | (F.col("__ts_t") == "VOID") | ts_number
    user_ok = F.col("__user_t").isNull() | (F.col("__user_t") == "VOID") | user_string
    text_ok = F.col("__text_t").isNull() | (F.col("__text_t") == "VOID") | text_string
    text = F.when(text_string, F.try_variant_get(v, "$.text", "string"))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(v.isNull(), "not_json")
              .when(~F.col("__is_object"), "not_object")
              .when(~(ts_ok & user_ok & text_ok), "bad_type")
              .when(~has_visible_text(text), "no_text"))
    derived = {
        "event_seconds": F.when(ts_number, F.try_variant_get(v, "$.timestamp", "double")),
        "user": F.when(user_string, F.try_variant_get(v, "$.user", "string")),
        "text": text,
        "user_is_string": user_string,
        "has_number_timestamp": ts_number,
        "reason": reason,
    }
    return with_columns_once(parsed, list(messages.columns), derived)


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): a replayed delivery is an exact copy.

    Because copies are whole-row equal, removing them is a ``distinct`` of
    the selected columns: a hash aggregate whose partial step drops copies
    inside every task before the shuffle, so even a message replayed a
    huge number of times never reaches one task in bulk.
    """
    return messages.distinct()


def decoded_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct deliveries with decoded members and reject reason.

    Only the metadata columns and ``extra`` raw columns are carried through
    the de-duplication shuffle, after the JSON has been decoded.
    """
    keep = ["partition", "offset", "timestamp", *extra]
    parsed = parse_messages(messages.select(*keep, *([] if "value" in extra else ["value"])))
    cols = [*keep, "event_seconds", "user", "text", "user_is_string",
            "has_number_timestamp", "reason"]
    return distinct_deliveries(parsed.select(*cols))


def good_posts(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """partition, offset and ``columns`` of every good post, one row per delivery.

    ``columns`` are computed from the decoded members before repeated
    deliveries are removed, so nothing else goes through that shuffle.
    """
    parsed = parse_messages(messages.select("partition", "offset", "timestamp", "value"))
    return distinct_deliveries(parsed.where(F.col("reason").isNull())
                               .select("partition", "offset", *columns))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Typed posts with status ok, no_text or corrupt; one row per delivery."""
    d = decoded_messages(messages)
    status = (F.when(F.col("reason").isNull(), "ok")
              .when(F.col("reason") == "no_text", "no_text")
              .otherwise("corrupt"))
    return d.select(
        "partition", "offset",
        F.col("timestamp").alias("broker_time"),
        seconds_to_timestamp("event_seconds").alias("event_time"),
        "user", "text", status.alias("status"))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be scored, with raw bytes and the first reject reason."""
    d = decoded_messages(messages, extra=("value",))
    return d.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.col("value").alias("raw_value"), "reason")


def dedupe_values(messages: DataFrame) -> DataFrame:
    """One row per distinct non-null value, from its first delivery.

    First is the smallest broker timestamp, then partition, then offset;
    ``deliveries`` counts distinct (partition, offset) carrying the value.
    The grouping uses algebraic aggregates only, so a value delivered very
    many times is combined map-side rather than gathered into one task.
    """
    d = distinct_deliveries(messages.select("partition", "offset", "timestamp", "value"))
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (d.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(first, F.count(F.lit(1)).alias("deliveries"))
            .select(F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"),
                    F.col("first.timestamp").alias("broker_time"),
                    "value", "deliveries"))


def offset_gaps(messages: DataFrame, chunk: int = 1 << 20) -> DataFrame:
    """Runs of offsets missing between the first and last landed offset per partition.

    Offsets are cut into chunks of ``chunk`` consecutive values, so no task
    sorts more than one chunk of one topic partition, however large the
    partition is. Gaps inside a chunk come from a window over the chunk; gaps
    that cross chunk boundaries come from a window over the per-chunk
    minimum and maximum, a table ``chunk`` times smaller than the input.
    """
    offsets = (messages.select("partition", "offset").distinct()
               .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk))))
    inner_w = Window.partitionBy("partition", "chunk").orderBy("offset")
    inner = (offsets.withColumn("next_offset", F.lead("offset").over(inner_w))
             .where(F.col("next_offset") - F.col("offset") > 1)
             .select("partition", (F.col("offset") + 1).alias("first_missing"),
                     (F.col("next_offset") - 1).alias("last_missing")))
    bounds = offsets.groupBy("partition", "chunk").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    outer_w = Window.partitionBy("partition").orderBy("chunk")
    outer = (bounds.withColumn("next_lo", F.lead("lo").over(outer_w))
             .where(F.col("next_lo") - F.col("hi") > 1)
             .select("partition", (F.col("hi") + 1).alias("first_missing"),
                     (F.col("next_lo") - 1).alias("last_missing")))
    return (inner.unionByName(outer)
            .withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1))


def late_posts(messages: DataFrame, late_after: float = 600.0,
               early_after: float = 60.0) -> DataFrame:
    """Good posts whose producer time is far behind (late) or ahead (early) of broker time."""
    lag = F.unix_micros("timestamp") / F.lit(1e6) - F.col("event_seconds")
    kind = F.when(lag > late_after, "late").when(lag < -early_after, "early")
    posts = good_posts(messages, "user", F.col("timestamp").alias("broker_time"),
                       lag.alias("lag_seconds"), kind.alias("kind"))
    return posts.where(F.col("kind").isNotNull())


def volume_per_minute(messages: DataFrame) -> DataFrame:
    """Messages per broker minute, split into good and bad, with distinct good users."""
    parsed = parse_messages(messages.select("partition", "offset", "timestamp", "value"))
    d = distinct_deliveries(parsed.select("partition", "offset", "timestamp", "user", "reason"))
    good = F.col("reason").isNull()
    return (d.groupBy(utc_floor("timestamp", 60).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(good).alias("n_good"),
                 F.count_if(~good).alias("n_bad"),
                 F.count_distinct(F.when(good, F.col("user"))).alias("n_users")))
