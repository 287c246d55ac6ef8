"""Streaming jobs: restarts and replays add nothing; streams equal batch results."""

from __future__ import annotations

import datetime as dt
import os

from conftest import tables_dir
from pyspark.sql import functions as F

from moodcast.plans import store_reports
from moodcast.sources.tables import SCHEMAS
from moodcast.streaming import jobs
from moodcast.streaming.batch_log import BatchLog

DRAIN = {"availableNow": True}
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["post_messages"]).coalesce(1).write.mode("append").parquet(folder)


def message(i, text, user="u1", part=0, ts=None):
    value = ('{"timestamp": %d, "user": "%s", "text": "%s"}' % (1772366400 + i, user, text)).encode()
    return (None, value, "posts", part, i, ts or (T0 + dt.timedelta(seconds=i)), 1)


def test_scoring_restart_and_replay_add_no_rows(spark, tmp_path):
    src = str(tmp_path / "topic")
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    # Made-up posts, one corrupt message and one replayed delivery.
    land(spark, src, [message(i, f"post {i} good") for i in range(5)]
         + [(None, b"{oops", "posts", 0, 5, T0, 1)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src)
    jobs.score_posts(stream, lexicon, out, cp, DRAIN).awaitTermination()
    logs = jobs.scoring_logs(out)
    assert logs["scored"].read(spark).count() == 5
    assert logs["rejects"].read(spark).count() == 1
    # Restart on the same checkpoint with nothing new: no rows added.
    jobs.score_posts(spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src), lexicon,
                     out, cp, DRAIN).awaitTermination()
    assert logs["scored"].read(spark).count() == 5
    # New data with a replayed delivery (same partition and offset) adds only the new post.
    land(spark, src, [message(2, "post 2 good"), message(6, "post 6 bad")])
    jobs.score_posts(spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src), lexicon,
                     out, cp, DRAIN).awaitTermination()
    scored = logs["scored"].read(spark)
    assert scored.count() == 6
    assert scored.select("partition", "offset").distinct().count() == 6
    counts = [r.n_rows for r in logs["batch_counts"].read(spark).orderBy("batch_id").collect()]
    assert sum(counts) == 6 and all(n > 0 for n in counts)
    row = scored.where(F.col("offset") == 6).first()
    assert row.sentiment == "negative" and row.nb_prediction == 2.0 and row.lr_prediction == 0.0
    assert row.vader_latency >= 0 and row.nb_latency >= 0 and row.lr_latency >= 0


def test_a_batch_of_rejects_has_no_count(spark, tmp_path):
    """Made-up messages: three posts, then a batch with nothing but corrupt values."""
    src, out, cp = (str(tmp_path / n) for n in ("topic", "out", "cp"))
    lexicon = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    for rows in ([message(i, "good") for i in range(3)], [(None, b"{oops", "posts", 0, i, T0, 1) for i in (3, 4)]):
        land(spark, src, rows)
        stream = spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src)
        jobs.score_posts(stream, lexicon, out, cp, DRAIN).awaitTermination()
    logs = jobs.scoring_logs(out)
    assert [r.n_rows for r in logs["batch_counts"].read(spark).collect()] == [3]
    assert (logs["scored"].read(spark).count(), logs["rejects"].read(spark).count()) == (3, 2)


def test_scored_posts_come_from_one_set_of_held_messages(spark, tmp_path, monkeypatch):
    """Made-up posts, one delivered twice, one without members and one without a value."""
    plans, write = {}, BatchLog.write

    def noted(log, rows, batch_id):
        plans[os.path.basename(log.path)] = rows._jdf.queryExecution().optimizedPlan().toString()
        write(log, rows, batch_id)

    monkeypatch.setattr(BatchLog, "write", noted)
    src, out, cp = (str(tmp_path / n) for n in ("topic", "out", "cp"))
    land(spark, src, [message(0, "good"), message(0, "good"), (None, b"{}", "posts", 0, 1, T0, 1), (None, None, "posts", 0, 2, T0, 1)])
    lexicon = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    jobs.score_posts(spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src), lexicon, out, cp, DRAIN).awaitTermination()
    logs = jobs.scoring_logs(out)
    assert [(r.offset, r.text) for r in logs["scored"].read(spark).collect()] == [(0, "good")]
    assert sorted((r.offset, r.reason) for r in logs["rejects"].read(spark).collect()) == [(1, "no_text"), (2, "null_value")]
    for name in ("scored", "rejects"):
        held_from = plans[name].index("InMemoryRelation")
        assert plans[name].count("InMemoryRelation") == 1 and "parseJson" not in plans[name][:held_from]


def test_batch_log_replay_overwrites(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), "k string, n bigint")
    log.write(spark.createDataFrame([("a", 1)], "k string, n bigint"), 0)
    log.write(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    log.write(spark.createDataFrame([("a", 2)], "k string, n bigint"), 1)
    assert log.read(spark).count() == 2
    assert [tuple(r) for r in log.latest_per_key(spark, ["k"]).collect()] == [("a", 2)]


def test_a_log_of_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    schema = "k string, n bigint, m bigint"
    log = BatchLog(str(tmp_path / "log"), schema)

    def latest():
        rows = log.latest_per_key(spark, ["k"])
        return rows._jdf.queryExecution().executedPlan().toString().count("Exchange"), {tuple(r) for r in rows.collect()}

    assert latest()[1] == set()
    log.write(spark.createDataFrame([("a", 1, 1), (None, 1, None), ("b", 1, 1)], schema), 3)
    assert latest() == (0, {("a", 1, 1), (None, 1, None), ("b", 1, 1)})
    log.write(spark.createDataFrame([("a", 2, None), (None, 2, 2)], schema), 4)
    shuffles, rows = latest()
    assert shuffles and rows == {("a", 2, None), (None, 2, 2), ("b", 1, 1)}
    twice = BatchLog(str(tmp_path / "twice"), schema)
    twice.write(spark.createDataFrame([("a", 1, 1), ("a", 2, 1)], schema), 0)
    assert [tuple(r) for r in twice.latest_per_key(spark, ["k"], repeated=True).collect()] == [("a", 2, 1)]


def test_recent_mood_stream_equals_batch_in_several_batches(spark, tmp_path):
    folder = tables_dir("sf0.001")
    store = spark.read.parquet(os.path.join(folder, "scored_posts.parquet"))
    src = str(tmp_path / "store")
    store.repartition(5).write.parquet(src)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = (spark.readStream.schema(SCHEMAS["scored_posts"]).option("maxFilesPerTrigger", 1)
              .parquet(src))
    jobs.recent_mood(stream, out, cp, DRAIN).awaitTermination()
    got = jobs.read_recent_mood(spark, out).first()
    want = store_reports.recent_mood_summary(spark, folder).first()
    assert got.asDict() == want.asDict()
    assert BatchLog(os.path.join(out, "summary"), jobs.MOOD_SCHEMA).read(spark) \
        .select("batch_id").distinct().count() >= 2


def test_windowed_sentiment_counts_late_documents(spark, tmp_path):
    src = str(tmp_path / "store")
    # Made-up store rows; the second batch holds a document a day and a half late.
    first = [("d1", 1772366400.0, "positive", 0.5), ("d2", 1772366460.0, "negative", -0.5)]
    late = [("d3", 1772366400.0 - 36 * 3600, "neutral", 0.0), ("d4", 1772366401.0, "positive", 0.7)]
    schema = "doc_id string, timestamp double, sentiment string, score double"
    spark.createDataFrame(first, schema).write.parquet(src + "/a")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        s = spark.readStream.schema(schema).parquet(src + "/*")
        jobs.windowed_sentiment(s, out, cp, DRAIN).awaitTermination()
    run()
    spark.createDataFrame(late, schema).write.parquet(src + "/b")
    run()
    got = {r.window_start: (r.n_docs, r.positive, r.negative, r.neutral)
           for r in jobs.read_windowed_sentiment(spark, out).collect()}
    assert got[dt.datetime(2026, 3, 1, 12, 0)] == (3, 2, 1, 0)
    assert got[dt.datetime(2026, 2, 28, 0, 0)] == (1, 0, 0, 1)


def test_reject_rates_count_each_delivery_once_across_restarts(spark, tmp_path):
    src = str(tmp_path / "topic")
    # Made-up messages: good posts, a corrupt value, a list and a post with blank text.
    land(spark, src, [message(i, f"post {i}") for i in range(3)]
         + [(None, b"{oops", "posts", 0, 3, T0, 1),
            (None, b"[1, 2]", "posts", 0, 4, T0, 1),
            (None, None, "posts", 0, 5, T0 + dt.timedelta(minutes=1), 1)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        s = spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src)
        jobs.reject_rates(s, out, cp, DRAIN).awaitTermination()
    run()
    # A replayed delivery of offset 3 plus one new blank-text post in the first minute.
    land(spark, src, [(None, b"{oops", "posts", 0, 3, T0, 1), message(6, "   ")])
    run()
    run()
    got = {r.minute: r for r in jobs.read_reject_rates(spark, out).collect()}
    first, second = got[T0], got[T0 + dt.timedelta(minutes=1)]
    assert (first.n_messages, first.n_good, first.n_not_json, first.n_not_object,
            first.n_no_text) == (6, 3, 1, 1, 1)
    assert first.reject_rate == 0.5
    assert (second.n_messages, second.n_null_value, second.reject_rate) == (1, 1, 1.0)


def test_only_messages_with_a_dollar_sign_are_remembered_for_mentions(spark, tmp_path):
    """Made-up posts: plain and escaped cashtags, repeats, a price, no user, and odd values."""
    src, log, cp = (str(tmp_path / n) for n in ("topic", "log", "cp"))
    texts = ["$ACME up", "\\u0024acme \\u0024\\u0041CME", "$5 only", "no tag", "", "$OTHER"]
    land(spark, src, [message(i, text, user=f"u{i}") for i, text in enumerate(texts)] + [message(0, "$ACME up", user="u0")]
         + [(None, value, "posts", 0, i, T0, 1) for i, value in enumerate([None, b"", b'{"text": "$ACME"}', b"\xff$ACME", b'"$ACME"'], 10)])
    tickers = spark.createDataFrame([("ACME",)], "symbol string")
    query = jobs.symbol_mentions(spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src), tickers, log, cp, DRAIN)
    query.awaitTermination()
    assert [(r.symbol, r.n_posts, r.n_users) for r in jobs.read_symbol_mentions(spark, log).collect()] == [("ACME", 3, 2)]
    kept = [s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"] if s["operatorName"] == "dedupe"]
    assert max(kept) == 7


def test_posts_of_a_partition_far_behind_are_scored(spark, tmp_path):
    """Made-up posts; partition 1 is two days behind partition 0."""
    src, out, cp = (str(tmp_path / n) for n in ("topic", "out", "cp"))
    lexicon = spark.createDataFrame([("good", 1.9)], "token string, valence double")
    late = T0 - dt.timedelta(days=2)
    batches = [[message(i, "good") for i in range(3)],
               [message(3, "good"), message(0, "good")],
               [message(i, "good", part=1, ts=late) for i in range(5)] + [(None, b'{"timestamp": 1.7e15, "text": "odd time"}', "posts", 1, 9, late, 1)]]
    seen = []
    for rows in batches:
        land(spark, src, rows)
        stream = spark.readStream.schema(SCHEMAS["post_messages"]).parquet(src)
        jobs.score_posts(stream, lexicon, out, cp, DRAIN).awaitTermination()
        seen.append(jobs.scoring_logs(out)["scored"].read(spark).count())
    assert seen == [3, 4, 10]


def test_a_print_out_of_arrival_order_counts(spark, tmp_path):
    """Made-up prints; the second batch arrived a day before the first, and NaN is no price."""
    src, out, cp = (str(tmp_path / n) for n in ("prints", "bars", "cp"))
    tickers = spark.createDataFrame([("TSLA",)], "symbol string")

    def row(i, price, arrived):
        return (i, "TSLA", T0, price, 10, "X", None, arrived)
    for rows in ([row(1, 5.0, T0), row(2, float("nan"), T0)], [row(3, 7.0, T0 - dt.timedelta(days=1)), row(1, 5.0, T0)]):
        spark.createDataFrame(rows, SCHEMAS["price_ticks"]).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMAS["price_ticks"]).parquet(src)
        jobs.intraday_bars(stream, tickers, out, cp, DRAIN).awaitTermination()
    bar = jobs.read_intraday_bars(spark, out).first()
    assert (bar.n_prints, bar.high, bar.volume) == (2, 7.0, 20)
