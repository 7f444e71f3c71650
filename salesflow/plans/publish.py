"""Publish new orders from the feed table as keyed Avro messages.

One poll:

1. read the stored cursor ``c`` (0 before the first publish);
2. fix the upper bound ``hi`` = greatest order id above ``c``, before
   reading any row, so rows inserted meanwhile wait for the next poll;
3. encode the rows with ``c < order_id <= hi`` and no null field, and
   publish them from the executors; report the others as rejects;
4. store ``hi`` only after the publish succeeded.

A failure before step 4 leaves the cursor where it was, so the next poll
publishes the same increment again: delivery is at least once and never
skips a row above the stored cursor.  ``run_publisher`` repeats the poll on
a processing-time trigger (every 5 seconds by default) with Spark's
streaming scheduler; the cursor lives in a Parquet log on the shared file
system, so a restarted publisher resumes from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import feed as ops
from salesflow.session import work_dir
from salesflow.sources import kafka
from salesflow.sources.files import file_system, saved
from salesflow.sources.tables import Tables
from salesflow.streaming import orders as stream_jobs


class CursorStore:
    """The publish cursor as a log of committed polls.

    A store removes its own previous entry after writing the next one, so
    the log holds one entry per start of the publisher, not one per poll.
    """

    def __init__(self, spark: SparkSession, path: str, start: int = 0):
        self.spark = spark
        self.path = path
        self.start = start
        self._written: str | None = None

    def read(self) -> int:
        if self._is_unused():
            return self.start
        row = self.spark.read.option("recursiveFileLookup", True).parquet(self.path).agg(F.max("cursor").alias("c")).first()
        return self.start if row is None or row["c"] is None else int(row["c"])

    def _is_unused(self) -> bool:
        """Whether no entry was ever finished.  A log that lost its entries is not unused, and reading it fails."""
        fs, folder = file_system(self.spark, self.path)
        if not fs.exists(folder):
            return True
        entries = [e.getPath() for e in fs.listStatus(folder)]
        done = (fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(e, "_SUCCESS")) for e in entries)
        return bool(entries) and not any(done)

    def commit(self, cursor: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        entry = f"{self.path.rstrip('/')}/poll-{uuid.uuid4().hex}"
        self.spark.createDataFrame(
            [(int(cursor), now)], "cursor bigint, committed_at timestamp"
        ).coalesce(1).write.parquet(entry)
        if self._written is not None:
            fs, previous = file_system(self.spark, self._written)
            fs.delete(previous, True)
        self._written = entry


@dataclass
class PollResult:
    cursor_before: int
    cursor_after: int


def publish_once(
    spark: SparkSession,
    feed: DataFrame,
    store: CursorStore,
    publish: Callable[[DataFrame], None],
    rejects: Callable[[DataFrame], None] | None = None,
) -> PollResult:
    """Run one poll: bound, encode, publish, then commit the cursor."""
    cursor = store.read()
    hi = ops.upper_bound(feed, cursor)
    if hi <= cursor:
        return PollResult(cursor, cursor)
    rows = ops.increment(feed, cursor, hi)
    publish(ops.encode_orders(rows))
    if rejects is not None:
        rejects(ops.encode_rejects(rows))
    store.commit(hi)
    return PollResult(cursor, hi)


class PublishedIds:
    """Which orders were published, at one bit for each id, for feeds whose rows commit out of order.

    Like the cursor's, the log holds one entry per start of the publisher.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: str | None = None

    def read(self) -> DataFrame:
        schema = "page long, bits binary"
        fs, folder = file_system(self.spark, self.path)
        if not fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        entries = self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.path)
        return entries.groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits"))

    def add(self, ids: DataFrame) -> None:
        """Note the ``order_id`` of all rows of ``ids``."""
        entry = f"{self.path.rstrip('/')}/poll-{uuid.uuid4().hex}"
        both = self.read().unionByName(ops.id_bitmaps(ids))
        both.groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits")).write.parquet(entry)
        if self._written is not None:
            fs, previous = file_system(self.spark, self._written)
            fs.delete(previous, True)
        self._written = entry


def publish_unsent(feed: DataFrame, published: PublishedIds, publish: Callable[[DataFrame], None]) -> int:
    """Publish every complete row of ``feed`` that was not published before, whatever its id.

    Unlike polling by cursor this finds rows that committed after higher
    ids; in return each poll looks at all ids.  What was sent is noted only
    after it was: an interruption in between sends it again.  Returns the
    number of messages.
    """
    complete = feed.where((F.col("order_id") > 0) & ops.encode_reject_reason().isNull())
    # Fixed before publishing, so that exactly what is sent is noted.
    rows = saved(ops.not_in_bitmaps(complete, published.read()), "orders-unsent")
    count = rows.count()
    if count:
        publish(ops.encode_orders(rows))
        published.add(rows)
    return count


def run_publisher(
    spark: SparkSession,
    read_feed: Callable[[], DataFrame],
    store: CursorStore,
    publish: Callable[[DataFrame], None],
    checkpoint_path: str,
    rejects: Callable[[DataFrame], None] | None = None,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Poll the feed on a processing-time trigger until the query is stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def poll(_batch: DataFrame, _batch_id: int) -> None:
        publish_once(spark, read_feed(), store, publish, rejects)

    return (
        ticks.writeStream.foreachBatch(poll)
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=interval)
        .start()
    )


def kafka_publisher(bootstrap: str, topic: str) -> Callable[[DataFrame], None]:
    return lambda messages: kafka.write_topic(messages, bootstrap, topic)


def _publish_from_start(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Publish the whole feed into a captured topic; returns the paths of topic and rejects."""
    root = work_dir(spark, "order-publish")
    topic, rejects = f"{root}/topic", f"{root}/rejects"
    publish_once(
        spark,
        Tables(spark, tables_dir).order_feed,
        CursorStore(spark, f"{root}/cursor"),
        lambda m: kafka.append_messages(m, topic),
        lambda r: r.write.mode("append").parquet(rejects),
    )
    return topic, rejects


def _read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a run wrote to ``path``; nothing if it had no rows to handle."""
    fs, folder = file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def order_feed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feed from cursor 0 into a captured topic and return its messages."""
    topic, _ = _publish_from_start(spark, tables_dir)
    return _read_written(spark, topic, "key string, value binary")


def order_feed_publish_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders that a publish run could not encode, as it reported them, with the column at fault."""
    _, rejects = _publish_from_start(spark, tables_dir)
    return _read_written(spark, rejects, "order_id long, column string")


def order_feed_publish_late_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every complete order once, also those committed after higher ids, in two runs.

    The second run starts with what the first one noted; it finds the rest,
    late commits included.
    """
    root = work_dir(spark, "order-publish-all")
    feed = Tables(spark, tables_dir).order_feed
    seconds = feed.agg(F.avg(F.unix_seconds("created_at"))).first()[0]
    for visible in (feed.where(F.unix_seconds("created_at") < F.lit(seconds)), feed):
        publish_unsent(visible, PublishedIds(spark, f"{root}/published"), lambda m: kafka.append_messages(m, f"{root}/topic"))
    sent = _read_written(spark, f"{root}/topic", "key string, value binary")
    return sent.select(F.col("key").cast("long").alias("order_id")).join(ops.late_commits(feed), "order_id")


def order_chain_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feed as Avro messages, then land them from the topic as decoded orders."""
    root = work_dir(spark, "order-chain")
    publish_and_land(spark, Tables(spark, tables_dir).order_feed, root)
    return stream_jobs.read_landed(spark, f"{root}/landed")


def publish_and_land(spark: SparkSession, feed: DataFrame, root: str, topic: str = "shop.orders.v1") -> None:
    """Publish what is new in ``feed`` and land what is new in the topic; again, it adds nothing.

    Below ``root`` lie the ``topic``, the ``cursor``, the ``rejects`` and the
    ``landed`` JSON Lines with their checkpoint.
    """
    fs, folder = file_system(spark, f"{root}/topic")
    fs.mkdirs(folder)
    publish_once(
        spark,
        feed,
        CursorStore(spark, f"{root}/cursor"),
        lambda m: kafka.append_records(m, f"{root}/topic", topic),
        lambda r: r.write.mode("append").parquet(f"{root}/rejects"),
    )
    messages = kafka.read_captured_topic_stream(spark, f"{root}/topic")
    stream_jobs.land_orders(
        messages, f"{root}/landed", f"{root}/checkpoints", trigger=stream_jobs.Trigger(available_now=True)
    ).await_all()
