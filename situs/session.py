"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under one shared
folder: the ``spark.situs.work.dir`` setting when given, else the cluster's
``spark.checkpoint.dir``, else the SQL warehouse folder. Each run takes a
fresh, uniquely named sub-folder so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.situs.work.dir"

# Settings that suit the counting jobs at any scale: adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, and
# skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "situs", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root of the shared folder for this package's written tables."""
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/situs/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder.

    The cluster's setting is kept when present; only an unset session gets a
    folder under the work root.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{work_dir(spark)}/situs/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
