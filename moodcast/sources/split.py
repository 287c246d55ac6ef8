"""Writing a job's accepted rows and its rejects as two tables side by side."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_split(accepted: DataFrame, rejects: DataFrame, base: str,
                names: tuple[str, str] = ("accepted", "rejects")) -> dict[str, str]:
    """Write both tables under ``base`` (which must not exist yet); returns their paths."""
    paths = {names[0]: os.path.join(base, names[0]), names[1]: os.path.join(base, names[1])}
    accepted.write.mode("errorifexists").parquet(paths[names[0]])
    rejects.write.mode("errorifexists").parquet(paths[names[1]])
    return paths


def read_split(spark: SparkSession, path: str) -> DataFrame:
    """One side of a split written by ``write_split``."""
    return spark.read.parquet(path)
