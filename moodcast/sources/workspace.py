"""Shared working folders for checkpoints, stream state and intermediate tables.

Jobs that cut lineage, keep stream checkpoints or save models write under the
folder the cluster names in ``spark.checkpoint.dir``. Only when a session has
no such folder is a private temporary folder created and registered instead,
and only in a local session; on a cluster, executors could not share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a local one if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="moodcast-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of a named job."""
    return os.path.join(shared_dir(spark), "moodcast-runs", f"{name}-{uuid.uuid4().hex}")
