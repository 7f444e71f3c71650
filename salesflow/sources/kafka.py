"""Message topic readers and writers.

On a cluster the order topic is Kafka: ``read_topic_stream`` and
``write_topic`` configure Spark's Kafka source and sink (the
``spark-sql-kafka`` package must be on the classpath).  A *captured*
topic is a Parquet folder with the Kafka source's columns; it stands in
for the broker where none is reachable, and the same transforms run on
both because they only see those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas


def kafka_source_options(
    bootstrap: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``starting_offsets`` applies only to a query's first start; after that
    the checkpoint decides.  ``fail_on_data_loss`` makes the query fail when
    offsets were deleted or aged out instead of skipping them.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    opts.update(extra or {})
    return opts


def read_topic_stream(spark: SparkSession, bootstrap: str, topic: str, **kw) -> DataFrame:
    """A streaming DataFrame over a Kafka topic (key, value, topic, partition, offset, timestamp, ...)."""
    return spark.readStream.format("kafka").options(**kafka_source_options(bootstrap, topic, **kw)).load()


def kafka_sink_options(bootstrap: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap, "topic": topic}
    opts.update(extra or {})
    return opts


def write_topic(messages: DataFrame, bootstrap: str, topic: str, **extra: str) -> None:
    """Publish ``key`` and ``value`` rows to a Kafka topic from the executors."""
    (
        messages.select(F.col("key").cast("binary").alias("key"), "value")
        .write.format("kafka")
        .options(**kafka_sink_options(bootstrap, topic, extra))
        .save()
    )


def read_captured_topic(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic as a batch DataFrame with the Kafka source's columns."""
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def read_captured_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A captured topic replayed as a stream; every file of it arrives once."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_messages(messages: DataFrame, path: str) -> None:
    """Append ``key`` (text) and ``value`` rows to a message folder in Parquet."""
    messages.select(F.col("key").cast("string").alias("key"), "value").write.mode("append").parquet(path)


def append_records(messages: DataFrame, path: str, topic: str, partitions: int = 12) -> None:
    """Append ``key`` and ``value`` rows to a captured topic, as a broker would store them.

    A key always goes to the same partition.  Offsets rise within a
    partition but leave gaps.
    """
    key = F.col("key").cast("binary")
    now_ms = F.unix_millis(F.current_timestamp())
    messages.select(
        key.alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.crc32(key), F.lit(partitions)).cast("int").alias("partition"),
        (F.shiftleft(now_ms - F.lit(1_700_000_000_000), 20) + F.monotonically_increasing_id()).alias("offset"),
        F.timestamp_millis(now_ms).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(path)
