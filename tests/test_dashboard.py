"""The dashboard's panels and the measured latencies, by value."""

from __future__ import annotations

from conftest import tables_dir

from moodcast.operators import quotes
from moodcast.operators.latency import LATENCY_COLUMNS
from moodcast.operators.scoring import enrich
from moodcast.plans import analytics, markets, post_topic


def test_every_panel_is_written(spark, tmp_path):
    folder = tables_dir("sf0.001")
    board = markets.sentiment_dashboard(spark, folder, str(tmp_path / "page"))
    assert {r.symbol for r in board.collect()} == {"TSLA", "AAPL", "AMZN", "GOOGL"}
    store = sorted(spark.read.parquet(f"{folder}/scored_posts.parquet").collect(), key=lambda r: r.doc_id)
    feed = spark.read.parquet(str(tmp_path / "page" / "feed")).orderBy("rank").collect()
    assert [(r.user, r.text, r.sentiment, r.score) for r in feed] == [
        (r.user, r.text, r.sentiment, r.score) for r in store[:-11:-1]]
    values = [r.vader_latency for r in store[-200:] if r.vader_latency is not None]
    latency = {r.model: r.latency for r in spark.read.parquet(str(tmp_path / "page" / "latency")).collect()}
    assert abs(latency["VADER"] - sum(values) / len(values)) < 1e-12
    series = spark.read.parquet(str(tmp_path / "page" / "series"))
    assert {r.symbol for r in series.select("symbol").distinct().collect()} <= {"TSLA", "AAPL", "AMZN", "GOOGL"}
    assert series.count() > 0


def test_scorers_are_timed_for_every_good_post(spark):
    folder = tables_dir("sf0.001")
    timed = analytics.scorer_latency(spark, folder)
    assert "Python" not in timed._jdf.queryExecution().executedPlan().toString()
    rows = timed.collect()
    assert len(rows) == post_topic.weak_labels(spark, folder).count() > 0
    assert all(0 < s < 10 for r in rows for s in (r.vader_latency, r.nb_latency, r.lr_latency))


def test_a_call_takes_as_long_in_small_batches(spark):
    """Starting a job must not count: ten posts and ten thousand give figures of one order."""
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    text = "a good day for growth, a bad one for losses, and nothing else to report " * 5

    def measured(n):
        posts = spark.createDataFrame([(i, text) for i in range(n)], "id int, text string").repartition(4).checkpoint()
        return enrich(posts, lexicon, measure_latency=True, keys=("id",)).select(*LATENCY_COLUMNS).first()

    for few, many in zip(measured(10), measured(10_000)):
        assert 0.1 < few / many < 10 and many < 0.01


def test_the_chart_belongs_to_the_fetch_on_the_board(spark):
    """The newest fetch has no bars: the board says so, and no older chart stands beside it."""
    full = '{"Meta Data": {}, "Time Series (5min)": {"2024-05-06 10:00:00": {"4. close": "10.5"}}}'
    rows = [(1, "TSLA", "2024-05-06 15:00:00", full), (2, "TSLA", "2024-05-06 16:00:00", '{"Note": "limit"}'), (3, "AAPL", "2024-05-06 15:00:00", full)]
    payloads = spark.createDataFrame(rows, "fetch_id long, symbol string, t string, payload string").selectExpr(
        "fetch_id", "symbol", "cast(t AS timestamp) AS fetched_at", "payload")
    board = {r.symbol: r.quote_status for r in quotes.newest_fetch_quote(payloads).collect()}
    series = quotes.close_series(payloads, quotes.newest_fetch(payloads)).collect()
    assert board == {"TSLA": "empty", "AAPL": "ok"} and [(r.symbol, r.close) for r in series] == [("AAPL", 10.5)]
    assert {r.symbol for r in quotes.close_series(payloads).collect()} == {"AAPL", "TSLA"}
