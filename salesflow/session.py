"""Spark session helpers and the shared work folder.

Jobs that write intermediate or output data into a folder of their own
take it from ``spark.checkpoint.dir``: on a cluster that setting names a
shared, fault-tolerant file system (HDFS, S3, ...), so output survives the
loss of any executor.  Only a local-mode session without that setting gets
a fresh private folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job assumes: UTC wall clock, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "salesflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if LISTING_PARALLELISM not in settings and spark.conf.get(LISTING_PARALLELISM, None) in (None, "10000"):
        spark.conf.set(LISTING_PARALLELISM, str(listing_parallelism(spark)))
    return spark


# Listing a table with many partition directories runs as a Spark job with
# up to this many tasks; Spark's default (10000) makes a local or small
# cluster schedule thousands of tiny listing tasks.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def listing_parallelism(spark: SparkSession) -> int:
    """Tasks for parallel partition discovery: a few per core, at most 10000."""
    return min(10000, max(32, 4 * spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a private folder made
    for this process; a cluster session without it is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared "
                "file system folder before running salesflow jobs"
            )
        root = tempfile.mkdtemp(prefix="salesflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/salesflow/{purpose}-{uuid.uuid4().hex}"
