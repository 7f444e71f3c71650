"""Order messages: decode the topic, stamp, inspect and reconcile.

A message row has the columns a Kafka source delivers (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``); ``value`` is one bare Avro ``OrderRecord`` datum.
Every transform here works on batch and streaming DataFrames alike,
except the aggregates, which a stream runs under an output mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions import avro
from salesflow.functions.money import money_sum
from salesflow.functions.timefmt import publisher_time_text, utc_wall_clock
from salesflow.schemas import ORDER_RECORD_AVSC

ORDER_FIELDS = ["order_id", "customer_id", "amount", "created_at"]
DECODED_COLUMNS = ["kafka_key", "kafka_timestamp"] + ORDER_FIELDS


def with_order_record(messages: DataFrame, mode: str = "PERMISSIVE", engine: str = "expr") -> DataFrame:
    """Add ``data``, the decoded order record, null for null or corrupt values."""
    return avro.decode_record(messages, "value", ORDER_RECORD_AVSC, "data", mode, engine)


def _only_if(condition: Column, value: Column) -> Column:
    """``value`` as a one-row generator, none where ``condition`` is false.

    Exploding ``[value]`` drops rows like a filter would, but Spark doesn't
    push it into the decoding projections, where a filter would be inlined
    with all they compute.  That keeps the generated code of the decode
    stage small.
    """
    return F.explode(F.when(condition, F.array(value)))


def _present(record: str) -> Column:
    """The record as a one-row generator, none when it is null."""
    return _only_if(F.col(record).isNotNull(), F.col(record))


def valid_records(messages: DataFrame, mode: str = "PERMISSIVE", engine: str = "expr") -> DataFrame:
    """Messages whose value is a valid order record, with the fields flattened.

    Keeps every message column and adds the four record fields and
    ``kafka_key``, the key read as UTF-8 text.
    """
    decoded = with_order_record(messages, mode, engine)
    return decoded.select(*messages.columns, _present("data").alias("_d")).select(
        *messages.columns,
        F.col("key").cast("string").alias("kafka_key"),
        *[F.col(f"_d.{f}").alias(f) for f in ORDER_FIELDS],
    )


def decode_messages(messages: DataFrame, mode: str = "PERMISSIVE", engine: str = "expr") -> DataFrame:
    """The envelope and payload of each decodable message.

    Columns: kafka_key (key as UTF-8), kafka_timestamp, order_id,
    customer_id, amount, created_at (as text).  Topic, partition and offset
    are dropped.  Null payloads give no row; corrupt payloads give no row
    in ``PERMISSIVE`` mode and stop the job in ``FAILFAST`` mode.
    """
    envelope = messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("timestamp").alias("kafka_timestamp"),
        "value",
    )
    decoded = with_order_record(envelope, mode, engine)
    return decoded.select("kafka_key", "kafka_timestamp", _present("data").alias("_d")).select(
        "kafka_key", "kafka_timestamp", "_d.*"
    )


def stamp_processing_time(rows: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processing_time`` and its UTC date ``date_partition`` (yyyy-MM-dd).

    ``clock`` defaults to ``current_timestamp()``, which Spark evaluates once
    per query, so one micro-batch carries a single value.
    """
    clock = F.current_timestamp() if clock is None else clock
    return rows.withColumn("processing_time", clock).withColumn(
        "date_partition", F.date_format(utc_wall_clock(F.col("processing_time")), "yyyy-MM-dd")
    )


def corrupt_messages(messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Messages with a non-null value that is not a valid order record."""
    decoded = with_order_record(messages.select("topic", "partition", "offset", "key", "value"),
                                engine=engine)
    corrupt = _only_if(F.col("value").isNotNull() & F.col("data").isNull(), F.lit(True))
    return decoded.select("topic", "partition", "offset", "key", "value", corrupt.alias("corrupt")).drop("corrupt")


def partition_stats(messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Per (topic, partition): messages, offset range, tombstones, corrupt values."""
    decoded = with_order_record(
        messages.select("topic", "partition", "offset", "value"), engine=engine
    )
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.count(F.when(F.col("value").isNotNull() & F.col("data").isNull(), 1)).alias("corrupt"),
    )


def key_mismatches(messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Valid records whose key text is null or differs from the decoded order id."""
    recs = valid_records(messages, engine=engine)
    return recs.where(
        F.col("kafka_key").isNull() | (F.col("kafka_key") != F.col("order_id").cast("string"))
    ).select("topic", "partition", "offset", "kafka_key", "order_id")


def message_lag(messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Per valid record: message timestamp minus created_at, in milliseconds.

    ``created_at`` is read as UTC ``yyyy-MM-dd HH:mm:ss`` with an optional
    fraction of one to nine digits; any other form gives a null lag.  The
    difference is taken in microseconds, which hold every year up to 9999, and
    the remaining digits are subtracted from the result.
    """
    recs = valid_records(messages, engine=engine)
    pattern = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,9}))?\z"
    text = F.col("created_at")
    seconds = F.try_to_timestamp(
        F.concat(F.regexp_extract(text, pattern, 1), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    nanos = F.rpad(F.regexp_extract(text, pattern, 3), 9, "0").cast("bigint")
    created_us = F.unix_micros(seconds) + F.floor(nanos / 1000)
    lag_us = F.unix_micros(F.col("timestamp")) - created_us
    lag = F.when(
        text.rlike(pattern) & seconds.isNotNull(), lag_us / F.lit(1000.0) - nanos % 1000 / F.lit(1_000_000.0)
    )
    return recs.select("partition", "offset", "order_id", lag.alias("lag_ms"))


def redeliveries(messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Order ids carried by more than one valid message, with distinct payloads."""
    recs = valid_records(messages, engine=engine)
    return (
        recs.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("value").alias("payloads"))
        .where(F.col("messages") > 1)
    )


def first_arrivals(records: DataFrame) -> DataFrame:
    """One record per order id: the one with the smallest offset, then partition.

    ``min_by`` over a struct is a partial aggregate, so a batch needs one
    shuffle on ``order_id`` and no sort.
    """
    order = F.struct("offset", "partition")
    row = F.struct(*[c for c in records.columns if c != "order_id"])
    return records.groupBy("order_id").agg(F.min_by(row, order).alias("_r")).select(
        "order_id", "_r.*"
    )


def reconcile(feed: DataFrame, messages: DataFrame, engine: str = "expr") -> DataFrame:
    """Compare the new-orders table with the valid records of the topic.

    status per order id: ``unpublishable`` (feed row with a null field, no
    record), ``missing`` (complete feed row, no record), ``orphan`` (records
    without a feed row), ``altered`` (a record differs from the feed row in
    customer_id, amount or the publisher's rendering of created_at),
    ``matched`` otherwise.  ``messages`` counts the valid records.
    """
    recs = valid_records(messages, engine=engine).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("r_customer_id"),
        F.col("amount").alias("r_amount"),
        F.col("created_at").alias("r_created_at"),
        F.lit(1).alias("_rec"),
    )
    f = feed.select(
        "order_id",
        "customer_id",
        "amount",
        publisher_time_text("created_at").alias("created_text"),
        (
            F.col("customer_id").isNotNull()
            & F.col("amount").isNotNull()
            & F.col("created_at").isNotNull()
        ).alias("_complete"),
        F.lit(1).alias("_feed"),
    )
    j = recs.join(f, "order_id", "full_outer")
    differs = ~(
        F.col("r_customer_id").eqNullSafe(F.col("customer_id"))
        & F.col("r_amount").eqNullSafe(F.col("amount"))
        & F.col("r_created_at").eqNullSafe(F.col("created_text"))
    )
    per_order = j.groupBy("order_id").agg(
        F.count("_rec").alias("messages"),
        F.max("_feed").alias("_feed"),
        F.max(F.col("_complete").cast("int")).alias("_complete"),
        F.max(F.when(F.col("_rec").isNotNull() & F.col("_feed").isNotNull(), differs.cast("int")))
        .alias("_altered"),
    )
    status = (
        F.when((F.col("messages") == 0) & (F.col("_complete") == 0), F.lit("unpublishable"))
        .when(F.col("messages") == 0, F.lit("missing"))
        .when(F.col("_feed").isNull(), F.lit("orphan"))
        .when(F.col("_altered") == 1, F.lit("altered"))
        .otherwise(F.lit("matched"))
    )
    return per_order.select("order_id", status.alias("status"), "messages")


def hourly_totals(records: DataFrame, time_col: str = "kafka_timestamp") -> DataFrame:
    """Messages and amount per one-hour tumbling window of message time."""
    return (
        records.groupBy(F.window(time_col, "1 hour"))
        .agg(F.count(F.lit(1)).alias("messages"), money_sum("amount").alias("amount_total"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "messages",
            "amount_total",
        )
    )
