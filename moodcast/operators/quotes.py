"""Intraday vendor quote payloads: status, bars, latest close and close series.

A good payload is a JSON object whose ``Time Series (5min)`` member maps bar
time text ``YYYY-MM-DD HH:MM:SS`` (a wall time with no zone) to an object of
string fields ``1. open``, ``2. high``, ``3. low``, ``4. close`` and
``5. volume``. Payloads are parsed once into Spark's variant type and the
series is read as a ``map<string, variant>``, so every check and cast runs
in the JVM. Fetches overlap, so a bar appears in many payloads; the newest
fetch (latest ``fetched_at``, then larger ``fetch_id``) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodcast.functions.time import instant
from moodcast.operators.mentions import price_asof
from moodcast.operators.once import with_columns_once
from moodcast.operators.strict_json import with_json

SERIES_PATH = "$['Time Series (5min)']"
BAR_FIELDS = (("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"))
VOLUME_FIELD = "5. volume"

NUMBER_PATTERN = "^\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"
INTEGER_PATTERN = "^\\s*[+-]?[0-9]+\\s*$"
BAR_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_number(text: Column) -> Column:
    """A decimal number written as text, else null (``n/a`` and blanks give null)."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def parse_integer(text: Column) -> Column:
    """A whole number written as text, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint"))


def parse_bar_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a zone-less timestamp, else null."""
    return F.when(text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _field(bar: Column, name: str) -> Column:
    return F.try_variant_get(bar, f"$['{name}']", "string")


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch_id (rows with the same fetch_id are whole-row copies)."""
    return payloads.distinct()


def with_series(payloads: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``series`` (map of bar time text to bar variant).

    The payload is parsed once per row; later filters on the series do not
    re-parse it (see ``with_columns_once``).
    """
    parsed = with_json(payloads, "__v", F.col("payload"))
    v = F.col("__v")
    return with_columns_once(parsed, list(payloads.columns), {
        "is_object": F.coalesce(F.try_variant_get(v, "$", "map<string, variant>").isNotNull(),
                                F.lit(False)),
        "series": F.try_variant_get(v, SERIES_PATH, "map<string, variant>"),
    })


def status(payloads: DataFrame) -> DataFrame:
    """Per fetch: status ok, empty or failed, bar count and unreadable closes."""
    p = with_series(distinct_fetches(payloads))
    ok = F.coalesce(F.size("series") > 0, F.lit(False))
    st = F.when(~F.col("is_object"), "failed").when(ok, "ok").otherwise("empty")
    bad_close = F.size(F.filter(F.map_values("series"),
                                lambda b: parse_number(_field(b, "4. close")).isNull()))
    return p.select("fetch_id", "symbol", "fetched_at", st.alias("status"),
                    F.when(ok, F.size("series")).otherwise(0).cast("bigint").alias("n_bars"),
                    F.when(ok, bad_close).otherwise(0).cast("bigint").alias("n_bad_close"))


def bars(payloads: DataFrame) -> DataFrame:
    """One row per (fetch, bar) with typed time, prices and volume.

    Columns: fetch_id, symbol, fetched_at, bar_time_text, bar_time, open,
    high, low, close, volume. A value that does not parse is null.
    """
    p = with_series(distinct_fetches(payloads)).where(F.col("series").isNotNull())
    e = p.select("fetch_id", "symbol", "fetched_at",
                 F.explode("series").alias("bar_time_text", "__bar"))
    cols = {name: parse_number(_field(F.col("__bar"), key)) for name, key in BAR_FIELDS}
    cols["volume"] = parse_integer(_field(F.col("__bar"), VOLUME_FIELD))
    return e.select("fetch_id", "symbol", "fetched_at", "bar_time_text",
                    parse_bar_time(F.col("bar_time_text")).alias("bar_time"),
                    *[c.alias(n) for n, c in cols.items()])


def counting_bars(payloads: DataFrame) -> DataFrame:
    """Bars whose time parses and whose close is a number."""
    return bars(payloads).where(F.col("bar_time").isNotNull() & F.col("close").isNotNull())


def latest_close(payloads: DataFrame) -> DataFrame:
    """Per symbol: latest counting bar time and its close from the newest fetch holding it."""
    newest = F.max(F.struct("bar_time", "fetched_at", "fetch_id", "close")).alias("m")
    return (counting_bars(payloads).groupBy("symbol").agg(newest)
            .select("symbol", "m.bar_time", "m.close", "m.fetch_id"))


def merged_bars(bar_rows: DataFrame) -> DataFrame:
    """One row per (symbol, bar_time) from the newest fetch.

    ``bar_rows`` holds counting bars with fetched_at and fetch_id; an existing
    bar table in the same layout can be unioned in, so merging the same
    input twice changes nothing.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id", "open", "high", "low", "close", "volume"))
    return (bar_rows.groupBy("symbol", "bar_time").agg(newest.alias("m"))
            .select("symbol", "bar_time", "m.open", "m.high", "m.low", "m.close", "m.volume",
                    "m.fetch_id", "m.fetched_at"))


def against_trades(bar_rows: DataFrame, ticks: DataFrame, zone: str = "America/New_York", minutes: int = 5) -> DataFrame:
    """Each bar's close beside the last price traded in the ``minutes`` up to the bar's time.

    ``bar_rows`` has one row per (symbol, bar_time), wall times in ``zone``;
    those that a clock change skips or repeats are left out. ``ticks`` are
    distinct counting prints. Without a print ``traded_at``, ``traded_price``
    and ``deviation`` are null.
    """
    timed = (bar_rows.select("symbol", "bar_time", instant("bar_time", zone).alias("bar_end"), "close")
             .where(F.col("bar_end").isNotNull()))
    moments = timed.select(F.col("bar_time").cast("string").alias("doc_id"), "symbol", F.col("bar_end").alias("event_time"))
    recent = F.col("tick_time") > F.col("event_time") - F.make_dt_interval(mins=F.lit(minutes))
    traded = price_asof(moments, ticks).where(recent).select(
        "symbol", F.col("doc_id").cast("timestamp_ntz").alias("bar_time"), F.col("tick_time").alias("traded_at"), F.col("price").alias("traded_price"))
    return (timed.join(traded, ["symbol", "bar_time"], "left")
            .withColumn("deviation", F.col("close") / F.col("traded_price") - 1))


def newest_usable_fetch(payloads: DataFrame) -> DataFrame:
    """Per symbol, the newest fetch whose series is a non-empty object."""
    return newest_fetch(status(payloads).where(F.col("status") == "ok"))


def newest_fetch(fetches: DataFrame) -> DataFrame:
    """Per symbol, the newest of ``fetches``."""
    return (fetches.groupBy("symbol").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
            .select("symbol", F.col("m.fetch_id").alias("fetch_id")))


def close_series(payloads: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Bars of each symbol's ``chosen`` fetch, numbered by ascending time; by default the newest usable one."""
    chosen = newest_usable_fetch(payloads) if chosen is None else chosen
    b = counting_bars(payloads).join(chosen, ["symbol", "fetch_id"], "left_semi")
    # One payload holds at most a few hundred bars, so each window is small.
    w = Window.partitionBy("symbol").orderBy("bar_time")
    return b.select("symbol", F.row_number().over(w).cast("int").alias("seq"),
                    "bar_time", "close", "fetch_id")


def newest_fetch_quote(payloads: DataFrame) -> DataFrame:
    """Per symbol, its newest fetch (usable or not): status and the close of its latest bar."""
    s = status(payloads)
    newest = newest_fetch(s)
    chosen = s.join(newest, ["symbol", "fetch_id"], "left_semi").select(
        "symbol", "fetch_id", F.col("status").alias("quote_status"))
    last_bar = (counting_bars(payloads).join(newest, ["symbol", "fetch_id"], "left_semi")
                .groupBy("symbol", "fetch_id")
                .agg(F.max(F.struct("bar_time", "close")).alias("b")))
    return (chosen.join(last_bar, ["symbol", "fetch_id"], "left")
            .select("symbol", "quote_status",
                    F.when(F.col("quote_status") == "ok", F.col("b.bar_time")).alias("bar_time"),
                    F.when(F.col("quote_status") == "ok", F.col("b.close")).alias("close")))
