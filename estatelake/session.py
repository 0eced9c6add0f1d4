"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that persist intermediate tables write below it, so every executor
    sees the same files and lost executors do not lose state.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can read"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the cluster's shared folder.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint folder); nothing is invented here.
    """
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared work root for one run's outputs."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast only after counting the rows and finding them bounded.

    Above the bound the DataFrame is returned unchanged and Spark plans a
    shuffle join (adaptive execution may still convert it at run time from
    measured shuffle sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Session settings the jobs are designed around on a large cluster.  Adaptive
# execution picks broadcast or sort-merge joins from measured shuffle sizes,
# splits skewed join partitions (a key holding a large share of rows), and
# coalesces small shuffle partitions; partition sizes are targets, not counts,
# so they hold from gigabytes to hundreds of terabytes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(builder):
    """Apply ``RECOMMENDED_CONF`` to a ``SparkSession.Builder`` (before the session starts)."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
