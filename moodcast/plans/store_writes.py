"""Jobs that write: rescoring and merging the store, publishing posts, landing bars.

Each publishes its result as a new version of a versioned table (see
``moodcast.sources.versioned``) and returns the committed table.
Where a job targets an existing table, the store or bar table to update
can be passed in; otherwise a fresh table under the session's shared
checkpoint folder is seeded from the landed copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.functions.rules import RULE_A, RULE_B, keyword_class
from moodcast.operators import messages, quotes, store
from moodcast.operators.sizing import broadcast_if_small
from moodcast.operators.scoring import enrich
from moodcast.sources import versioned
from moodcast.sources.tables import (
    LEXICON,
    POST_MESSAGES,
    QUOTE_PAYLOADS,
    SCORED_POSTS,
    read_table,
)
from moodcast.sources.topic import post_messages_json, publish
from moodcast.sources.workspace import ensure_checkpoint_dir, run_dir

STORE_COLUMNS = ["doc_id", "timestamp", "user", "text", "sentiment", "score", "vader_latency",
                 "nb_prediction", "nb_latency", "lr_prediction", "lr_latency"]


def rescore(store: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every document re-scored with the current lexicon and keyword rules.

    doc_id, timestamp, user and text are unchanged; a null text gets null
    scores. A bulk rescore does not time the scorers, so the recorded
    latencies are kept, as is ``origin`` where the store has it.
    """
    origin = [c for c in store.columns if c == "origin"]
    cols = [*origin, "doc_id", "timestamp", "user", "text", "vader_latency", "nb_latency", "lr_latency"]
    scored = enrich(store.select(*cols).withColumnsRenamed(
        {c: f"__{c}" for c in ("vader_latency", "nb_latency", "lr_latency")}), lexicon)
    return scored.select(
        *origin, "doc_id", "timestamp", "user", "text", "sentiment", "score",
        F.col("__vader_latency").alias("vader_latency"), "nb_prediction",
        F.col("__nb_latency").alias("nb_latency"), "lr_prediction",
        F.col("__lr_latency").alias("lr_latency"))


def _landed_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed documents, from which a new store starts."""
    landed = read_table(spark, tables_dir, SCORED_POSTS)
    return landed.select(F.lit("store").alias("origin"), *STORE_COLUMNS)


def rescore_store_posts(spark: SparkSession, tables_dir: str, store_path: str | None = None
                        ) -> DataFrame:
    """Re-score the whole store and replace it atomically with the new version."""
    base = store_path or run_dir(spark, "scored-store")
    version = max(versioned.versions(spark, base), default=-1)
    store = (versioned.read_version(spark, base, version) if version >= 0
             else _landed_store(spark, tables_dir))
    rescored = rescore(store, read_table(spark, tables_dir, LEXICON))
    return versioned.commit(rescored, base, version + 1).drop("origin")


REMOVED_COPIES = "removed_copies"


def remove_store_replays(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Remove documents that replayed batches inserted again; cleaning twice removes nothing.

    The cleaned store and the removed documents, each with the doc_id that
    stayed, are published together as one version (see ``removed_copies``).
    """
    ensure_checkpoint_dir(spark)
    base = store_path or run_dir(spark, "scored-store")
    version = max(versioned.versions(spark, base), default=-1)
    docs = versioned.read_version(spark, base, version) if version >= 0 else _landed_store(spark, tables_dir)
    copies = broadcast_if_small(store.replayed_copies(docs).checkpoint())
    cleaned = versioned.commit(docs.join(copies, "doc_id", "left_anti"), base, version + 1,
                               side_tables={REMOVED_COPIES: docs.join(copies, "doc_id")})
    return cleaned.select(*STORE_COLUMNS)


def removed_copies(spark: SparkSession, store_path: str) -> DataFrame | None:
    """Every document that cleanings of the store removed, with ``kept_doc_id``."""
    return versioned.read_side_table(spark, store_path, REMOVED_COPIES)


def publish_posts(spark: SparkSession, tables_dir: str, target: str | None = None,
                  fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Publish every stored post as a keyless UTF-8 JSON message.

    Messages go to a Kafka topic (``fmt="kafka"``) or a folder of JSON lines;
    the returned DataFrame holds (doc_id, key, value) for every document.
    """
    msgs = post_messages_json(read_table(spark, tables_dir, SCORED_POSTS))
    dest = target or os.path.join(run_dir(spark, "published-posts"), "messages")
    publish(msgs, dest, fmt, options)
    return msgs


def new_posts(msgs: DataFrame, store: DataFrame) -> DataFrame:
    """Valid posts (user, timestamp, text) not held by any store document, one per identity."""
    valid = (messages.parse_messages(msgs.select("partition", "offset", "timestamp", "value"))
             .where(F.col("reason").isNull())
             .select("user", F.col("event_seconds").alias("timestamp"), "text"))
    ident = ["user", "timestamp", "text"]
    # A post replayed many times is held by many documents: deduplicate the
    # store's identities (combined map-side) before the anti-join.
    held = store.select(*ident).distinct()
    cond = [valid[c].eqNullSafe(held[c]) for c in ident]
    return valid.dropDuplicates(ident).join(held, cond, "left_anti")


def new_documents(store: DataFrame, msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One scored document for every valid post identity that the store does not hold.

    A doc_id is 8 hex digits of the insert second, as in the store's own ids,
    and 32 of a digest of the identity, so new ids are unique and sort after
    the documents already stored.
    """
    digest = F.sha2(F.to_json(F.struct("user", "timestamp", "text"),
                              {"ignoreNullFields": "false"}), 256)
    second = F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 8, "0")
    fresh = new_posts(msgs, store).withColumn(
        "doc_id", F.lower(F.concat(second, F.substring(digest, 1, 32))))
    return enrich(fresh, lexicon, keys=("doc_id",)).select(
        F.lit("messages").alias("origin"), *STORE_COLUMNS)


def merge_posts_into_store(spark: SparkSession, tables_dir: str, store_path: str | None = None
                           ) -> DataFrame:
    """Append newly landed valid posts to the store; re-running adds nothing.

    Files already in the store are not rewritten.
    """
    base = store_path or run_dir(spark, "scored-store")
    version = max(versioned.versions(spark, base), default=-1)
    if version < 0:
        version = 0
        versioned.commit(_landed_store(spark, tables_dir), base, version)
    added = new_documents(versioned.read_version(spark, base, version),
                          read_table(spark, tables_dir, POST_MESSAGES),
                          read_table(spark, tables_dir, LEXICON))
    return versioned.commit(added, base, version + 1, versioned.ADDED).select(
        "origin", "doc_id", "timestamp", "user", "text", "sentiment", "score",
        "nb_prediction", "lr_prediction")


def ingest_quote_bars(spark: SparkSession, tables_dir: str, bars_path: str | None = None
                      ) -> DataFrame:
    """Merge the bars of every payload into the 5-minute bar table; newest fetch wins.

    The per-fetch status table is written beside the bars. Merging is a
    union with the current table followed by newest-per-key, so re-running
    with the same payloads changes nothing.
    """
    base = bars_path or run_dir(spark, "quote-bars")
    payloads = read_table(spark, tables_dir, QUOTE_PAYLOADS).select(
        "fetch_id", "symbol", "fetched_at", "payload")
    incoming = quotes.counting_bars(payloads).select(
        "symbol", "bar_time", "open", "high", "low", "close", "volume", "fetch_id", "fetched_at")
    bars, states = f"{base}/bars", f"{base}/status"
    version = max(versioned.versions(spark, bars), default=-1)
    if version >= 0:
        incoming = incoming.unionByName(versioned.read_version(spark, bars, version))
    # Fetches of earlier runs keep their status.
    status = quotes.status(payloads)
    recorded = max(versioned.versions(spark, states), default=-1)
    if recorded >= 0:
        earlier = versioned.read_version(spark, states, recorded)
        status = status.unionByName(earlier.join(status.select("fetch_id"), "fetch_id", "left_anti"))
    versioned.commit(status, states, recorded + 1)
    return versioned.commit(quotes.merged_bars(incoming), bars, version + 1).select(
        "symbol", "bar_time", "open", "high", "low", "close", "volume", "fetch_id")


def ingest_status(spark: SparkSession, bars_path: str) -> DataFrame | None:
    """The status of every fetch ingested so far."""
    return versioned.read_current(spark, f"{bars_path}/status")
