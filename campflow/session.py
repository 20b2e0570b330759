"""Session helpers: recommended settings and the shared folder for stage tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins at runtime: a side whose
# measured size is under the broadcast threshold is broadcast, larger sides stay
# sort-merge joins, and skewed partitions (one facility may hold a large share
# of all bookings) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream de-duplication keeps every reservation id seen; RocksDB keeps that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "campflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Stage tables and checkpoints go there so that lost executors never lose
    materialised work.  The folder must be set by whoever starts the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running campflow jobs")
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared checkpoint folder for one job's stage tables."""
    return f"{checkpoint_dir(spark)}/campflow-{label}-{uuid.uuid4().hex[:12]}"
