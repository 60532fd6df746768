"""Session settings and the shared work folder.

Jobs that write intermediate or versioned tables put them under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage
(HDFS, S3, ...) and must be set. A local session without that setting gets a
folder below the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; the session time zone is pinned
# so that text dates, windows and day arithmetic never depend on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "podium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Reads ``spark.checkpoint.dir``; when it is unset, sets it to a folder
    below ``spark.sql.warehouse.dir`` so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_podium_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/podium/{label}-{uuid.uuid4().hex[:12]}"
