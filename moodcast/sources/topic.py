"""The post topic: reading it as a stream and publishing posts to it.

In production the topic is a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` and ``subscribe`` options); the rows then carry
Kafka's key, value, topic, partition, offset and timestamp columns. A landed
copy of the topic in Parquet has the same columns and can be replayed as a
file stream, which is how the jobs are exercised without a broker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodcast.sources.tables import SCHEMAS


def stream_glob(path: str) -> str:
    """A glob naming ``path`` itself, so a single landed file can feed a file stream."""
    head, tail = os.path.split(path.rstrip("/"))
    if not tail or "." not in tail:
        return path
    stem, ext = tail.rsplit(".", 1)
    return os.path.join(head, f"{stem}[.]{ext}")


def read_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                options: dict | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A landed table (file or folder) replayed as a stream with its declared schema."""
    opts = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(SCHEMAS[table]).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_glob(path))


def post_messages_json(posts: DataFrame) -> DataFrame:
    """Keyless UTF-8 JSON messages ``{"timestamp", "user", "text"}`` of stored posts.

    Null members are written as JSON null so every message has exactly the
    three members; decoding with the post schema gives the values back.
    """
    value = F.to_json(F.struct("timestamp", "user", "text"), {"ignoreNullFields": "false"})
    return posts.select("doc_id", F.lit(None).cast("binary").alias("key"),
                        F.encode(value, "UTF-8").alias("value"))


def publish(messages: DataFrame, target: str, fmt: str = "text",
            options: dict | None = None) -> None:
    """Write messages to a Kafka topic (``fmt="kafka"``) or a folder of JSON lines."""
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        (messages.select(F.col("value").cast("string").alias("value"))
         .write.mode("errorifexists").text(target))
