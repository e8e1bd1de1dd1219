"""Session settings and shared working folders.

Jobs write their outputs, checkpoints and quarantines under one shared folder.
On a cluster that folder is the one the session names in ``spark.checkpoint.dir``
(it must be visible to every executor).  Only when the session names none, as in
a local test run, does the library pick a fresh local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the JSON operators depend on: a JSON object that repeats a field
# name is still an object, and the last occurrence of the name wins.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Settings for running the jobs on a cluster over large topics.  Adaptive
# execution sizes shuffle partitions from measured map output, turns joins with a
# small side into broadcasts, and splits skewed join partitions (a hot key); the
# RocksDB state store keeps streaming state (positions seen, counts, current
# votes and profiles) on local disk instead of the executor heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    **REQUIRED_CONF,
}


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings in ``REQUIRED_CONF`` to ``spark`` if they differ."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder as the session names it, its scheme included.

    A local session that names none gets a fresh local folder. On a cluster each
    executor would write to its own disk there, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
        root = sc.getCheckpointDir()
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "keyloom-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
