"""Session helpers: where jobs write their datasets, and a session builder for local work.

Jobs never invent storage locations. Everything they write goes below one shared root:

1. ``spark.vitrina.output.dir`` when the session sets it;
2. otherwise the checkpoint folder of the SparkContext, which Spark derives from
   ``spark.checkpoint.dir`` (a per-application subfolder of the shared folder the cluster names).

On a cluster that folder must be on shared storage (HDFS, object store); executors read back what
the driver's jobs wrote there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.vitrina.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the root folder for datasets written by jobs (see module docstring)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or spark.vitrina.output.dir) on the session"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as checkpoint folder only when the session has none; return the folder in use."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


def dataset_path(spark: SparkSession, name: str) -> str:
    """Stable location below the shared root, for datasets that grow by partitions."""
    return f"{shared_dir(spark)}/vitrina/{name}"


def snapshot_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a new snapshot of ``name``; snapshots are never written over their input."""
    return f"{shared_dir(spark)}/vitrina/{name}/snapshot-{uuid.uuid4().hex}"


def local_session(app: str = "vitrina", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC clock, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
