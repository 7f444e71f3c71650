"""Streaming jobs run over the shop tables replayed as streams.

Each function replays a table as a file stream, runs the job with an
``availableNow`` trigger (drain everything, then stop), and returns what
the job's sink committed, read back with the declared schema.  On a
cluster the same jobs take ``read_topic_stream`` and a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import NOTE_SEPARATORS
from salesflow.session import work_dir
from salesflow.sources.tables import Tables
from salesflow.streaming import arrivals, frequent_words, orders, words
from salesflow.streaming.snapshots import read_latest

DRAIN = orders.Trigger(available_now=True)


def _run(queries: orders.Queries) -> None:
    queries.await_all()


def order_stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the topic stream, stamp processing time, land JSON by processing date."""
    root = work_dir(spark, "order-landing")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.land_orders(stream, f"{root}/landed", f"{root}/checkpoints", trigger=DRAIN,
                            console=True, quarantine_path=f"{root}/quarantine"))
    return orders.read_landed(spark, f"{root}/landed")


def corrupt_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is not a valid order record, set aside beside the landed rows."""
    root = work_dir(spark, "order-landing")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.land_orders(stream, f"{root}/landed", f"{root}/checkpoints", trigger=DRAIN,
                            quarantine_path=f"{root}/quarantine"))
    return spark.read.schema(orders.QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")


def order_stream_landing_by_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land decoded orders partitioned by their creation date."""
    root = work_dir(spark, "order-landing-event-date")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.land_orders_by_event_date(stream, f"{root}/landed", f"{root}/checkpoints", DRAIN))
    # An empty creation time makes an empty partition value, which reads back as null.
    return orders.read_landed(spark, f"{root}/landed", orders.EVENT_DATE_SCHEMA).withColumn(
        "date_partition", F.coalesce("date_partition", F.lit(""))
    )


def order_stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic from its start, landing each payload as JSON text in a JSON record."""
    root = work_dir(spark, "order-replay")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.replay_orders(stream, f"{root}/landed", f"{root}/checkpoints", DRAIN, console=True))
    return orders.read_landed(spark, f"{root}/landed", orders.REPLAY_SCHEMA)


def order_stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows received by each of two independent sinks fed by one decoded stream."""
    root = work_dir(spark, "order-fanout")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.fan_out(stream, f"{root}/landed", f"{root}/checkpoints", DRAIN))
    file_rows = orders.read_landed(spark, f"{root}/landed", orders.EVENT_DATE_SCHEMA).count()
    console_rows = orders.printed_rows(spark, f"{root}/checkpoints/console-rows")
    return spark.createDataFrame(
        [("file", file_rows), ("console", console_rows)], "sink string, rows bigint"
    )


def order_stream_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and amount per hour of message time over the decoded stream."""
    root = work_dir(spark, "order-hourly")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.hourly_totals(stream, f"{root}/totals", f"{root}/checkpoints", DRAIN))
    return read_latest(spark, f"{root}/totals", orders.HOURLY_SCHEMA, ["window_start"])


def order_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded stream with redeliveries removed: first arrival of each order."""
    root = work_dir(spark, "order-dedup")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.dedup_orders(stream, f"{root}/orders", f"{root}/checkpoints", DRAIN))
    return read_latest(spark, f"{root}/orders", orders.DEDUP_SCHEMA, ["order_id"])


def order_stream_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running orders and amount per customer, each order counted once."""
    root = work_dir(spark, "order-customer-totals")
    stream = Tables(spark, tables_dir).stream("order_messages")
    _run(orders.customer_totals(stream, f"{root}/totals", f"{root}/checkpoints", DRAIN))
    return orders.read_customer_totals(spark, f"{root}/totals")


def note_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count maintained over note lines arriving as a stream."""
    root = work_dir(spark, "note-word-count-stream")
    t = Tables(spark, tables_dir)
    _run(words.count_words_stream(t.stream("note_lines"), t.stop_words, NOTE_SEPARATORS,
                                  f"{root}/counts", f"{root}/checkpoints", DRAIN))
    return read_latest(spark, f"{root}/counts", words.COUNTS_SCHEMA, ["word"])


def order_stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrived over an hour behind newer ones of their partition."""
    root = work_dir(spark, "order-arrivals")
    _run(arrivals.follow_arrivals(Tables(spark, tables_dir).stream("order_messages"), f"{root}/seen", f"{root}/checkpoints", DRAIN))
    return arrivals.read_late(spark, f"{root}/seen")


ORDER_STREAM_LATE_ARRIVALS_SQL = """
SELECT topic, partition, "offset", timestamp, greatest_before FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS greatest_before
  FROM order_messages)
WHERE timestamp < greatest_before - INTERVAL 1 HOUR
"""


def order_stream_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order stream landed with each order's customer name, email and city."""
    root = work_dir(spark, "order-enrichment")
    t = Tables(spark, tables_dir)
    _run(orders.land_enriched(t.stream("order_messages"), t.shoppers, f"{root}/landed", f"{root}/checkpoints", DRAIN))
    return spark.read.schema(orders.ENRICHED_SCHEMA).parquet(f"{root}/landed")


def frequent_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words of the note lines, kept in state of fixed size."""
    root = work_dir(spark, "frequent-words")
    t = Tables(spark, tables_dir)
    _run(frequent_words.follow_words(t.stream("note_lines"), t.stop_words, NOTE_SEPARATORS,
                                     f"{root}/words", f"{root}/checkpoints", DRAIN))
    return frequent_words.read_frequent(spark, f"{root}/words")
