"""Find messages that arrived long after newer ones of their partition.

Whether a message is late depends on all messages with a smaller offset,
which may themselves come in any later micro-batch.  So each micro-batch
leaves two things: its messages' positions and times, and the greatest and
smallest time per range of offsets.  From the latter follows the running
maximum before each range, so that every range can be judged by itself,
and ranges whose times all lie above it need not be read at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.streaming.orders import Queries, Trigger
from salesflow.streaming.snapshots import latest_version

OFFSETS_PER_RANGE = 1 << 16
_PLACE = ["topic", "partition", "offset"]
TIMES_SCHEMA = "topic string, partition int, span long, offset long, timestamp timestamp, v long"
SPANS_SCHEMA = "topic string, partition int, span long, least timestamp, greatest timestamp, v long"
LATE_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, greatest_before timestamp"


def follow_arrivals(
    messages: DataFrame,
    path: str,
    checkpoint_root: str,
    trigger: Trigger | None = None,
    offsets_per_range: int = OFFSETS_PER_RANGE,
) -> Queries:
    """Record when the messages of a topic arrived; ``read_late`` tells which were late.

    Keys and values are not looked at.  A micro-batch that runs again after
    a failure replaces what it left before.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        span = F.floor(F.col("offset") / offsets_per_range).alias("span")
        times = f"{path}/times/v={batch_id:012d}"
        batch.select("topic", "partition", span, "offset", "timestamp").write.mode("overwrite").parquet(times)
        written = batch.sparkSession.read.parquet(times)
        written.groupBy("topic", "partition", "span").agg(
            F.min("timestamp").alias("least"), F.max("timestamp").alias("greatest")
        ).write.mode("overwrite").parquet(f"{path}/spans/v={batch_id:012d}")

    w = messages.writeStream.foreachBatch(record).option("checkpointLocation", f"{checkpoint_root}/arrivals")
    return Queries({"arrivals": (trigger or Trigger()).apply(w).start()})


def read_late(spark: SparkSession, path: str, after: str = "1 hour") -> DataFrame:
    """The messages so far whose time is more than ``after`` before the greatest time at a smaller offset.

    The result depends on the messages alone, not on micro-batches or the
    order of arrival.  A message read twice counts once.  No task gets more
    than one range of offsets.

    Columns: ``topic, partition, offset, timestamp, greatest_before``.
    """
    version = latest_version(spark, f"{path}/spans")
    if version is None:
        return spark.createDataFrame([], LATE_SCHEMA)
    span = ["topic", "partition", "span"]
    spans = spark.read.schema(SPANS_SCHEMA).parquet(f"{path}/spans").filter(F.col("v") <= version)
    spans = spans.groupBy(*span).agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    earlier = Window.partitionBy("topic", "partition").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.expr(f"interval {after}")
    doubtful = (
        spans.withColumn("before", F.max("greatest").over(earlier))
        .filter(F.col("least") < F.greatest("before", "greatest") - limit)
        .select(*span, "before")
    )
    times = spark.read.schema(TIMES_SCHEMA).parquet(f"{path}/times").filter(F.col("v") <= version)
    rows = times.join(doubtful, span).dropDuplicates(_PLACE)
    within = Window.partitionBy(*span).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    greatest = F.greatest("before", F.max("timestamp").over(within))
    return (
        rows.withColumn("greatest_before", greatest)
        .filter(F.col("timestamp") < F.col("greatest_before") - limit)
        .select(*_PLACE, "timestamp", "greatest_before")
    )
