"""Jobs over prices: quote payloads, trade prints and their link to post sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.rules import market_signal
from moodcast.functions.time import seconds_to_timestamp
from moodcast.operators import backtest, change_points, events, mentions, outliers, quotes, store, ticks
from moodcast.sources.split import read_split, write_split
from moodcast.sources.tables import (
    PRICE_TICKS,
    QUOTE_PAYLOADS,
    SCORED_POSTS,
    TICKERS,
    read_table,
)
from moodcast.sources.workspace import ensure_checkpoint_dir, run_dir

DASHBOARD_SYMBOLS = ("TSLA", "AAPL", "AMZN", "GOOGL")
RECENT_N = 200


def _payloads(spark, tables_dir):
    return read_table(spark, tables_dir, QUOTE_PAYLOADS).select(
        "fetch_id", "symbol", "fetched_at", "payload")


def _ticks(spark, tables_dir):
    return read_table(spark, tables_dir, PRICE_TICKS)


def _tickers(spark, tables_dir):
    return read_table(spark, tables_dir, TICKERS)


def _store(spark, tables_dir):
    return read_table(spark, tables_dir, SCORED_POSTS)


def _symbols(spark: SparkSession, symbols) -> DataFrame:
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")


def _recent_mood(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    recent = store.latest(_store(spark, tables_dir).select("doc_id", "sentiment", "score"), n)
    return store.mood(recent)


def parse_quote_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar of every payload with typed time, prices and volume."""
    return quotes.bars(_payloads(spark, tables_dir)).select(
        "fetch_id", "symbol", "bar_time_text", "bar_time", "open", "high", "low", "close", "volume")


def quote_payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch classified ok, empty or failed, with bar counts."""
    return quotes.status(_payloads(spark, tables_dir))


def latest_close_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quoted 5-minute close for every symbol in the payloads."""
    return quotes.latest_close(_payloads(spark, tables_dir))


def close_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each symbol's newest usable payload, in time order."""
    return quotes.close_series(_payloads(spark, tables_dir))


def intraday_bars_1min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from trade prints."""
    t = ticks.counting_ticks(_ticks(spark, tables_dir), _tickers(spark, tables_dir))
    return ticks.ohlcv(t, 60, "minute")


def ohlcv_bars_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute OHLCV bars per symbol from trade prints."""
    t = ticks.counting_ticks(_ticks(spark, tables_dir), _tickers(spark, tables_dir))
    return ticks.ohlcv(t, 300, "bar_start")


def validate_price_ticks(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Prints no price job may use, with one reason each and their copy count.

    The rejects are written to a quarantine table apart from the clean
    prints (under ``out_dir``, or a fresh folder in the shared checkpoint
    folder); the returned rejects are read back from it.
    """
    raw, tickers = _ticks(spark, tables_dir), _tickers(spark, tables_dir)
    base = out_dir or run_dir(spark, "price-ticks-split")
    paths = write_split(ticks.clean_prints(raw, tickers), ticks.validate(raw, tickers), base,
                        ("prints", "quarantine"))
    return read_split(spark, paths["quarantine"])


def price_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prints over five times, or under a fifth of, the usual price around them.

    They pass the basic checks but spoil highs, closes and returns. The clean
    prints and the quarantined ones are written as the tables ``prints`` and
    ``quarantine`` (under ``out_dir``, or a fresh folder in the shared
    checkpoint folder).
    """
    ensure_checkpoint_dir(spark)
    base = out_dir or run_dir(spark, "price-outliers")
    counting = ticks.counting_ticks(_ticks(spark, tables_dir), _tickers(spark, tables_dir)).checkpoint()
    judged = outliers.with_usual_price(counting).withColumn("outlier", outliers.is_outlier()).checkpoint()
    paths = write_split(judged.where(~F.col("outlier")).select(counting.columns),
                        judged.where("outlier").select("tick_id", "symbol", "tick_time", "price", "usual_price"),
                        base, ("prints", "quarantine"))
    return read_split(spark, paths["quarantine"])


def market_call_backtest(spark: SparkSession, tables_dir: str, symbols=DASHBOARD_SYMBOLS, n: int = RECENT_N,
                         out_dir: str | None = None) -> DataFrame:
    """The dashboard's call replayed over the whole store, with each symbol's return under it.

    One row per symbol and spell of an unchanged call, kept as the table
    ``spells``. The table ``report`` beside it tells per symbol and call how
    often the price moved as called. Both are written under ``out_dir``, or a
    fresh folder in the shared checkpoint folder.
    """
    base, chosen = out_dir or run_dir(spark, "market-calls"), _symbols(spark, symbols)
    spells = backtest.signal_spells(_store(spark, tables_dir), n)
    prints = ticks.counting_ticks(_ticks(spark, tables_dir), chosen).checkpoint()
    backtest.spell_returns(spells, prints, chosen).select(
        "symbol", "first_doc_id", "signal", "n_docs", "started_at", "ended_at", "start_price", "end_price", "price_return",
    ).write.parquet(f"{base}/spells")
    returns = spark.read.parquet(f"{base}/spells")
    backtest.calls_kept(returns).write.parquet(f"{base}/report")
    return returns


def reconcile_quotes_with_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor 5-minute close beside the price actually traded at that moment."""
    ensure_checkpoint_dir(spark)
    # Both are read several times; payloads should be parsed once.
    bars = quotes.merged_bars(quotes.counting_bars(_payloads(spark, tables_dir))).select("symbol", "bar_time", "close").checkpoint()
    return quotes.against_trades(bars, ticks.counting_ticks(_ticks(spark, tables_dir), bars).checkpoint())


def stock_vs_sentiment_report(spark: SparkSession, tables_dir: str, symbol: str = "TSLA",
                              n: int = 50) -> DataFrame:
    """Latest price of one symbol beside the mean score of the ``n`` newest posts."""
    price = ticks.latest_print(_ticks(spark, tables_dir), symbol)
    mood = _recent_mood(spark, tables_dir, n)
    return price.select(
        "symbol", "price", "price_time",
        mood.select("n_posts").scalar().alias("n_posts"),
        mood.select("avg_sentiment").scalar().alias("avg_sentiment"),
    ).withColumn("signal", market_signal("avg_sentiment"))


def price_vs_sentiment(spark: SparkSession, tables_dir: str, symbols=DASHBOARD_SYMBOLS,
                       n: int = RECENT_N) -> DataFrame:
    """Each chosen symbol's latest close beside one shared recent mean sentiment."""
    close = quotes.latest_close(_payloads(spark, tables_dir))
    mood = _recent_mood(spark, tables_dir, n)
    return (_symbols(spark, symbols).join(close, "symbol", "left")
            .select("symbol", "bar_time", "close",
                    mood.select("avg_sentiment").scalar().alias("avg_sentiment"))
            .withColumn("signal", market_signal("avg_sentiment")))


def dashboard_panels(spark: SparkSession, tables_dir: str, symbols=DASHBOARD_SYMBOLS,
                     n: int = RECENT_N, feed_n: int = 10) -> dict[str, DataFrame]:
    """Every panel of the dashboard page as its own DataFrame.

    ``board``: per symbol, newest quote status and close beside the recent
    mood; ``feed``: the ``feed_n`` newest posts; ``latency``: mean latency per
    scorer over the same ``n`` posts; ``series``: the close series of the
    fetch that the board shows, without rows where that one has no bars.
    """
    payloads = _payloads(spark, tables_dir)
    scored = _store(spark, tables_dir)
    recent = store.latest(scored.select(
        "doc_id", "user", "text", "sentiment", "score", "vader_latency", "nb_latency",
        "lr_latency"), n)
    mood = store.mood(recent.select("sentiment", "score"))
    quote = quotes.newest_fetch_quote(payloads)
    board = (_symbols(spark, symbols).join(quote, "symbol", "left")
             .select("symbol", F.coalesce("quote_status", F.lit(None)).alias("quote_status"),
                     "bar_time", "close",
                     *[mood.select(c).scalar().alias(c) for c in
                       ("positive", "negative", "neutral", "avg_sentiment")])
             .withColumn("signal", market_signal("avg_sentiment")))
    chosen = _symbols(spark, symbols)
    return {
        "board": board,
        "feed": store.ranked_latest(scored, feed_n, ["doc_id", "user", "text", "sentiment", "score"]),
        "latency": store.latency_by_model(recent),
        "series": quotes.close_series(payloads, quotes.newest_fetch(payloads)).join(chosen, "symbol", "left_semi"),
    }


def sentiment_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every panel of the dashboard and return its per-symbol board.

    The tables ``board``, ``feed``, ``latency`` and ``series`` are written under
    ``out_dir``, or a fresh folder in the shared checkpoint folder.
    """
    base = out_dir or run_dir(spark, "dashboard")
    for name, panel in dashboard_panels(spark, tables_dir).items():
        panel.write.mode("errorifexists").parquet(f"{base}/{name}")
    return spark.read.parquet(f"{base}/board")


def cashtag_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols each stored post mentions by cashtag, with counts."""
    return mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text"),
                                 _tickers(spark, tables_dir))


def sentiment_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed symbol: mentions, sentiment mix, mean score and signal."""
    return mentions.by_symbol(_store(spark, tables_dir), _tickers(spark, tables_dir))


def post_price_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each post mentioning a symbol, the last print at or before the post's time."""
    docs = _store(spark, tables_dir).select("doc_id", "text", "timestamp").where(
        F.col("timestamp").isNotNull())
    tickers = _tickers(spark, tables_dir)
    m = mentions.doc_mentions(docs, tickers, keep=("timestamp",)).select(
        "doc_id", "symbol", seconds_to_timestamp("timestamp").alias("event_time"))
    t = ticks.counting_ticks(_ticks(spark, tables_dir), tickers)
    return mentions.price_asof(m, t)


def sentiment_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, correlation of hourly mention sentiment with next-hour return."""
    tickers = _tickers(spark, tables_dir)
    m = mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text", "timestamp", "score"),
                              tickers, keep=("timestamp", "score"))
    t = ticks.counting_ticks(_ticks(spark, tables_dir), tickers)
    return mentions.sentiment_return_correlation(m, t, tickers)


def sentiment_price_lead_lag(spark: SparkSession, tables_dir: str, max_lag: int = 6) -> DataFrame:
    """Per symbol and lag of -6..6 hours, correlation of hourly mention sentiment with log returns.

    Tells whether the mood of a symbol's mentions leads its price (positive
    lags) or follows it (negative lags).
    """
    tickers = _tickers(spark, tables_dir)
    m = mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text", "timestamp", "score"),
                              tickers, keep=("timestamp", "score"))
    t = ticks.counting_ticks(_ticks(spark, tables_dir), tickers)
    return mentions.sentiment_return_lead_lag(m, t, tickers, max_lag)


def sentiment_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of steady mood about each symbol: where one ends, the mood lastingly changed."""
    m = mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text", "timestamp", "score"),
                              _tickers(spark, tables_dir), keep=("timestamp", "score"))
    return change_points.sentiment_runs(m)


def mood_event_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sudden swing of a symbol's mood with the next day's return beyond what the market explains.

    The tables ``events`` and ``report`` (mean abnormal return per direction
    with its p-value) are written under ``out_dir``, or a fresh folder in the
    shared checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    base, tickers = out_dir or run_dir(spark, "mood-events"), _tickers(spark, tables_dir)
    m = mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text", "timestamp", "score"), tickers, keep=("timestamp", "score"))
    days = events.judged_days(m, ticks.counting_ticks(_ticks(spark, tables_dir), tickers)).checkpoint()
    days.where("direction IS NOT NULL").select(
        "symbol", "day", "direction", "mood", "traded_on", "expected_return", "abnormal_return").write.parquet(f"{base}/events")
    events.permutation_test(days).write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/events")


def symbol_signal_board(spark: SparkSession, tables_dir: str, n: int = RECENT_N) -> DataFrame:
    """Active symbols: latest close beside the mood of their own recent mentions."""
    tickers = _tickers(spark, tables_dir)
    active = tickers.where(F.col("active")).select("symbol").distinct()
    m = mentions.doc_mentions(_store(spark, tables_dir).select("doc_id", "text", "score"),
                              tickers, keep=("score",))
    recent = mentions.recent_mentions(m, n)
    mood = recent.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_posts"),
                                        F.avg("score").alias("avg_sentiment"))
    close = quotes.latest_close(_payloads(spark, tables_dir))
    return (active.join(close, "symbol", "left").join(mood, "symbol", "left")
            .select("symbol", "bar_time", "close",
                    F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
                    "avg_sentiment", market_signal("avg_sentiment").alias("signal")))
