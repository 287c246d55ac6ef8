"""Readers for the landed tables.

Each table is a Parquet dataset under a tables folder, named after the table.
Callers select the columns they need right after reading, so Catalyst prunes
the scan to those columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POST_MESSAGES = "post_messages"
SCORED_POSTS = "scored_posts"
PRICE_TICKS = "price_ticks"
QUOTE_PAYLOADS = "quote_payloads"
LABELLED_POSTS = "labelled_posts"
LEXICON = "lexicon"
TICKERS = "tickers"

# Column layout of the landed tables, used where a stream needs its schema
# up front.
SCHEMAS = {
    POST_MESSAGES: "key binary, value binary, topic string, partition int, `offset` bigint, "
                   "timestamp timestamp, timestampType int",
    SCORED_POSTS: "doc_id string, timestamp double, user string, text string, sentiment string, "
                  "score double, vader_latency double, nb_prediction double, nb_latency double, "
                  "lr_prediction double, lr_latency double",
    PRICE_TICKS: "tick_id bigint, symbol string, tick_time timestamp, price double, size bigint, "
                 "venue string, conditions string, received_at timestamp",
    QUOTE_PAYLOADS: "fetch_id bigint, symbol string, fetched_at timestamp, payload string",
    LABELLED_POSTS: "example_id bigint, text string, label string, annotator string, "
                    "labelled_at timestamp",
    LEXICON: "token string, valence double",
    TICKERS: "symbol string, exchange string, currency string, time_zone string, "
             "tick_size double, active boolean, listed_on date",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))

