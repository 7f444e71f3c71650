"""Results of stateful streams, kept as the groups each micro-batch changed.

A stateful aggregation in update mode emits only the groups that new
messages touched.  ``write_changes`` puts those of one micro-batch in a
folder ``v=<batch id>``; a rerun of the batch after a failure adds the same
rows once more.  The current result is one newest row of each group, over
all batches that finished, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.files import file_system


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("append").parquet(f"{path.rstrip('/')}/v={batch_id:012d}")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest micro-batch (below ``before``) that finished writing, or None."""
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return None
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("v=")]
    if before is not None:
        folders = [f for f in folders if int(f.getName()[2:]) < before]
    for folder in sorted(folders, key=lambda p: p.getName(), reverse=True):
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            return int(folder.getName()[2:])
    return None


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row per ``keys``; without a finished batch there are no rows."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(f"{schema}, v long").parquet(path).filter(F.col("v") <= version)
    row = F.struct(*[c for c in changes.columns if c != "v"])
    return changes.groupBy(*keys).agg(F.max_by(row, "v").alias("newest")).select("newest.*")
