"""Jobs that write: atomic rescoring, idempotent merge and ingest, publish round trip."""

from __future__ import annotations

import os

import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from moodcast.operators.messages import parse_messages
from moodcast.plans import store_writes
from moodcast.sources import versioned


def test_rescore_publishes_new_versions(spark, tmp_path):
    base = str(tmp_path / "store")
    folder = tables_dir("sf0.001")
    first = store_writes.rescore_store_posts(spark, folder, base)
    second = store_writes.rescore_store_posts(spark, folder, base)
    assert versioned.versions(spark, base) == [0, 1]
    n = spark.read.parquet(f"{folder}/scored_posts.parquet").count()
    assert first.count() == n == second.count()
    bad = first.where(F.col("text").isNotNull() & (F.col("score").isNull()
                      | (F.col("score") < -1) | (F.col("score") > 1)))
    assert bad.count() == 0
    assert first.where(F.col("text").isNull() & F.col("score").isNotNull()).count() == 0


def test_merge_twice_adds_nothing(spark, tmp_path):
    base = str(tmp_path / "store")
    folder = tables_dir("sf0.001")
    once = store_writes.merge_posts_into_store(spark, folder, base)
    twice = store_writes.merge_posts_into_store(spark, folder, base)
    assert once.count() == twice.count()
    assert once.select("doc_id").distinct().count() == once.count()
    added = once.where(F.col("origin") == "messages")
    assert added.count() == added.select("user", "timestamp", "text").distinct().count()


def test_merge_leaves_stored_files_alone(spark, tmp_path):
    base = tmp_path / "store"
    folder = tables_dir("sf0.001")
    store_writes.rescore_store_posts(spark, folder, str(base))
    before = {p: p.stat().st_mtime_ns for p in base.rglob("*.parquet")}
    merged = store_writes.merge_posts_into_store(spark, folder, str(base))
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    landed = spark.read.parquet(f"{folder}/scored_posts.parquet").count()
    assert merged.where("origin = 'store'").count() == landed
    assert merged.where("origin = 'messages'").count() > 0
    # A rescore folds the added rows into one full copy and keeps their origin.
    assert store_writes.rescore_store_posts(spark, folder, str(base)).count() == merged.count()
    assert versioned.read_current(spark, str(base)).where("origin = 'store'").count() == landed


def test_second_writer_of_a_version_fails(spark, tmp_path):
    base = str(tmp_path / "table")
    versioned.commit(spark.range(3), base)
    versioned.commit(spark.range(10, 12), base, 1, versioned.ADDED)
    for kind in (versioned.ALL, versioned.ADDED):
        with pytest.raises(RuntimeError, match="another writer"):
            versioned.commit(spark.range(7), base, 1, kind)
    assert {r.id for r in versioned.read_current(spark, base).collect()} == {0, 1, 2, 10, 11}
    assert os.listdir(f"{base}/version=1") == ["added"]


def test_status_of_earlier_fetches_is_kept(spark, tmp_path):
    """Made-up payloads that arrive in two parts."""
    for part, fetch in (("a", 1), ("b", 2)):
        spark.createDataFrame([(fetch, "TSLA", "{}")], "fetch_id bigint, symbol string, payload string").selectExpr(
            "fetch_id", "symbol", "timestamp'2026-03-02 10:00:00' fetched_at", "payload").write.parquet(
            str(tmp_path / part / "quote_payloads.parquet"))
        store_writes.ingest_quote_bars(spark, str(tmp_path / part), str(tmp_path / "bars"))
    kept = store_writes.ingest_status(spark, str(tmp_path / "bars"))
    assert sorted((r.fetch_id, r.status) for r in kept.collect()) == [(1, "empty"), (2, "empty")]


def test_ingest_twice_changes_nothing(spark, tmp_path):
    base = str(tmp_path / "bars")
    folder = tables_dir("sf0.01")
    a = {tuple(r) for r in store_writes.ingest_quote_bars(spark, folder, base).collect()}
    b = {tuple(r) for r in store_writes.ingest_quote_bars(spark, folder, base).collect()}
    assert a == b and len(a) > 0
    assert store_writes.ingest_status(spark, base).count() > 0


def test_publish_round_trip(spark, tmp_path):
    folder = tables_dir("odd")
    msgs = store_writes.publish_posts(spark, folder, str(tmp_path / "out"))
    decoded = parse_messages(msgs.select(F.lit(0).alias("partition"), F.lit(0).alias("offset"),
                                         F.current_timestamp().alias("timestamp"), "doc_id", "value"))
    store = spark.read.parquet(f"{folder}/scored_posts.parquet")
    j = decoded.join(store.select("doc_id", F.col("timestamp").alias("t0"),
                                  F.col("user").alias("u0"), F.col("text").alias("x0")), "doc_id")
    mismatch = j.where(~F.col("event_seconds").eqNullSafe(F.col("t0"))
                       | ~F.col("user").eqNullSafe(F.col("u0"))
                       | ~F.col("text").eqNullSafe(F.col("x0")))
    assert j.count() == store.count() and mismatch.count() == 0
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert spark.read.text(str(tmp_path / "out")).count() == store.count()


def test_cleaning_a_store_twice_removes_nothing_more(spark, tmp_path):
    base = str(tmp_path / "store")
    once = store_writes.remove_store_replays(spark, tables_dir("sf0.001"), base)
    removed = store_writes.removed_copies(spark, base)
    landed = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "scored_posts.parquet"))
    assert 0 < removed.count() == landed.count() - once.count()
    # Each removed document has its post in the store, under the id it names.
    same = (removed["timestamp"] == once["timestamp"]) & removed["text"].eqNullSafe(once["text"]) & removed["user"].eqNullSafe(once["user"])
    assert removed.join(once, (removed["kept_doc_id"] == once["doc_id"]) & same).count() == removed.count()
    again = store_writes.remove_store_replays(spark, tables_dir("sf0.001"), base)
    assert again.count() == once.count() and store_writes.removed_copies(spark, base).count() == removed.count()
