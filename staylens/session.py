"""Session helpers: a tuned local session for scripts and tests, and the
shared checkpoint folder that jobs use to cut lineage or keep stream state."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from. Adaptive execution re-plans joins with
# the sizes it sees at run time (broadcasting only sides that turn out small),
# splits skewed shuffle partitions and merges tiny ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files of DataFrames that are no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (review ids seen, running counts) lives in RocksDB on
    # local disk and in checkpoints, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "staylens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is never replaced; on a cluster it must name storage that every
    executor can reach, and a session without it is refused there. A local session gets
    a fresh folder beside its warehouse (``spark.sql.warehouse.dir``), which is
    then recorded on the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}-checkpoints/{uuid.uuid4().hex}"
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/staylens/{name}/{uuid.uuid4().hex}"
