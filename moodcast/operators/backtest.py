"""The bullish or bearish call over the whole history of the store, and what prices did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.functions.rules import market_signal
from moodcast.operators.mentions import price_asof
from moodcast.operators.neighbours import CHUNK_ROWS, chunked
from moodcast.operators.positions import with_positions


def inserted_at(doc_id: Column | str) -> Column:
    """The insert time that a document id begins with (eight hexadecimal digits), else null."""
    head = F.substring(doc_id, 1, 8)
    return F.when(head.rlike("^[0-9A-Fa-f]{8}$"), F.timestamp_seconds(F.conv(head, 16, 10).cast("bigint")))


def signal_spells(docs: DataFrame, n: int = 200, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Runs of documents under one signal: spell, first_doc_id, signal, n_docs, started_at, ended_at.

    In doc_id order, a document's signal comes from the mean score of the
    ``n`` documents up to it; without a score among them it is null. A mean
    within 1e-9 of 0 counts as 0. ``spell`` numbers the runs from 0.
    """
    # The row before a chunk's first needs its own n - 1 predecessors.
    copies, window, own = chunked(docs.select("doc_id", "score"), [], ["doc_id"], n, 0, max(chunk_rows, n))
    mean = F.avg("score").over(window.rowsBetween(1 - n, 0))
    called = copies.withColumn("signal", market_signal(F.when(F.abs(mean) <= 1e-9, 0.0).otherwise(mean)))
    before = F.lag("signal").over(window)
    starts = (called.withColumn("before", before).where(own & ((F.col("position") == 0) | ~F.col("signal").eqNullSafe(F.col("before"))))
              .select("doc_id", "signal", "position", F.col("n_rows").alias("n_all")))
    spells = with_positions(starts.withColumnRenamed("position", "first"), [], ["first"]).withColumnRenamed("position", "spell").checkpoint()
    following = spells.select((F.col("spell") - 1).alias("spell"), F.col("first").alias("end"), inserted_at("doc_id").alias("ended_at"))
    return spells.join(following, "spell", "left").select(
        "spell", F.col("doc_id").alias("first_doc_id"), "signal", (F.coalesce("end", "n_all") - F.col("first")).alias("n_docs"),
        inserted_at("doc_id").alias("started_at"), "ended_at")


def spell_returns(spells: DataFrame, prints: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every spell for every symbol, with the prices at its start and end and the return between.

    ``prints`` are distinct counting prints. A price is that of the latest
    print at or before the time, null if there is none. A spell ends where
    the next one starts, so prices are looked up once per spell.
    """
    spells = spells.checkpoint()
    each = spells.crossJoin(F.broadcast(symbols.select("symbol")))  # a handful of chosen symbols
    moments = each.where("started_at IS NOT NULL").select(F.col("spell").cast("string").alias("doc_id"), "symbol", F.col("started_at").alias("event_time"))
    prices = (price_asof(moments, prints).select("symbol", F.col("doc_id").cast("bigint").alias("spell"), F.col("price").alias("start_price")).checkpoint())
    ends = prices.select("symbol", (F.col("spell") - 1).alias("spell"), F.col("start_price").alias("end_price"))
    return (each.join(prices, ["symbol", "spell"], "left").join(ends, ["symbol", "spell"], "left")
            .withColumn("price_return", F.col("end_price") / F.col("start_price") - 1))


def calls_kept(returns: DataFrame) -> DataFrame:
    """Per symbol and signal: spells, those with a known return, and those in which the price moved as called."""
    move = F.col("price_return")
    as_called = F.when(F.col("signal") == "bullish", move > 0).when(F.col("signal") == "bearish", move < 0)
    return returns.groupBy("symbol", "signal").agg(
        F.count(F.lit(1)).alias("n_spells"), F.count("price_return").alias("n_priced"), F.count_if(as_called).alias("n_as_called"))
