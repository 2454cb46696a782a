"""Session helpers: recommended settings and shared work folders."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
# Streaming state (a week of de-duplication keys) lives in RocksDB on local
# disk rather than on the JVM heap, with changelog checkpoints so a batch
# uploads only what changed.  The state store provider must be chosen
# before a stream's first start; a checkpoint keeps the one it began with.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings in ``RECOMMENDED_CONF`` to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every
    executor can read them back and lost tasks can be recomputed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/starloom/{job}/{uuid.uuid4().hex}"


def new_version(target: str) -> str:
    """A fresh folder below ``target`` for one more load of it.

    A load replaces a table by writing a new version beside the earlier ones,
    which readers may still use and which nothing here removes.  Names sort by
    time; ``starloom.sources.files.current_version`` finds the newest.
    """
    return f"{target.rstrip('/')}/version={time.time_ns()}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
