"""A table written one micro-batch at a time, safe to replay.

Each micro-batch of a ``foreachBatch`` sink writes its rows under
``<path>/batch_id=<id>`` with overwrite. When a query restarts, Structured
Streaming re-runs the last uncommitted batch with the same id, which simply
replaces that folder, so a replayed batch never adds rows twice.

Readers combine the batches with an associative merge: the latest row per
key (for running aggregates emitted in update mode), sums of partial
aggregates, or a top-n of per-batch top-n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchLog:
    """Per-micro-batch folders under one path, with a known row schema."""

    def __init__(self, path: str, schema: StructType | str):
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing any earlier attempt of the same batch."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def remove(self, spark: SparkSession, batch_id: int) -> None:
        """Remove one batch; for those who wrote it and know that nobody needs it any more."""
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={batch_id}")
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches written so far, with a ``batch_id`` column."""
        if not _exists(spark, self.path):
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumn("batch_id", F.lit(None).cast("bigint"))
        return _read_batches(spark, self.path, self.schema)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Ids of the batches written so far, ascending (a listing, no data read)."""
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        ids = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch_id="):
                ids.append(int(name[len("batch_id="):]))
        return sorted(ids)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows one batch wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def latest_per_key(self, spark: SparkSession, keys: list[str], repeated: bool = False) -> DataFrame:
        """For each key, the row from the newest batch that wrote it.

        A batch of a running aggregate holds each key once. So a log of one
        batch, as a backfill leaves it, is read as it is, without a shuffle.
        With ``repeated``, a batch may hold a key more than once, and the
        greatest of its rows counts.
        """
        df = self.read(spark)
        cols = [c for c in df.columns if c not in keys and c != "batch_id"]
        if not repeated and len(self.batch_ids(spark)) == 1:
            return df.select(*keys, *cols)
        newest = F.max(F.struct("batch_id", *cols)).alias("__m")
        return df.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__m.{c}").alias(c)
                                                             for c in cols])


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    base = spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in base.schema.fields],
                     F.col("batch_id").cast("bigint"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(p))
