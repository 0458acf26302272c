"""Session settings and the shared storage folder that jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder where jobs write intermediate and result tables.

    The folder is the cluster's ``spark.checkpoint.dir``: it is reachable from
    every executor, so a table written there survives the loss of the executor
    that wrote it and cuts long lineages.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; use a fresh one.
        root = use_checkpoint_dir_if_unset(spark, tempfile.mkdtemp(prefix="reelrank-"))
    if not root:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def use_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``path`` unless the session already names one."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for: AQE with skew handling and UTC session time."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
