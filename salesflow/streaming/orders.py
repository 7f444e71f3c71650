"""Structured Streaming jobs over the order topic.

Every job takes a streaming DataFrame with the Kafka source's columns
(``read_topic_stream`` on a cluster, or a captured topic replayed from
files) and output and checkpoint locations.  Sinks are the file sink
(exactly-once through its ``_spark_metadata`` log), a console that prints on
the executors, and files of changed groups for stateful results.  A restart with the same
checkpoint resumes after the last committed micro-batch: nothing is
repeated or lost.

Stateful results (hourly totals, first arrivals, customer totals) keep
their state in the checkpoint's state store.  They drop no late rows, so
their state grows with the number of groups (hours, order ids,
customers), not with the number of messages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.money import money_sum
from salesflow.operators import messages as msg
from salesflow.streaming.snapshots import file_system, read_latest, write_changes

LANDED_SCHEMA = (
    "kafka_key string, kafka_timestamp timestamp, order_id int, customer_id int, "
    "amount double, created_at string, processing_time timestamp, date_partition string"
)
EVENT_DATE_SCHEMA = (
    "kafka_key string, kafka_timestamp timestamp, order_id int, customer_id int, "
    "amount double, created_at string, date_partition string"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"
REPLAY_SCHEMA = "value string"
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, messages bigint, amount_total double"
DEDUP_SCHEMA = (
    "kafka_key string, kafka_timestamp timestamp, order_id int, customer_id int, "
    "amount double, created_at string, partition int, offset bigint"
)
ENRICHED_SCHEMA = (
    "topic string, partition int, offset bigint, kafka_timestamp timestamp, order_id int, customer_id int, "
    "amount double, created_at string, name string, email string, city string"
)
CUSTOMER_ORDERS_SCHEMA = "order_id int, customer_id int, amount double"


@dataclass
class Trigger:
    """How often a query runs: ``available_now`` drains the input and stops."""

    available_now: bool = False
    processing_time: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


@dataclass
class Queries:
    """Handles of the streaming queries one job started, by sink name."""

    handles: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self) -> None:
        for q in self.handles.values():
            q.awaitTermination()

    def stop_all(self) -> None:
        for q in self.handles.values():
            q.stop()


def _start_json(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, partition_by=None, name=None):
    w = df.writeStream.format("json").outputMode("append").option("path", path)
    w = w.option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return trigger.apply(w).start()


def _start_console(df: DataFrame, checkpoint: str, trigger: Trigger, counts_path: str | None = None):
    """Print every row as JSON, on the executor that has it.

    No row is cut off or sent to the driver; a task that is run again prints
    its rows again.  With ``counts_path``, each micro-batch leaves its id and
    the number of its rows there, for ``printed_rows``.
    """

    def show(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0).to_pylist():
                print(row)
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

    def write(batch: DataFrame, batch_id: int) -> None:
        text = F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
        shown = batch.select(text.alias("row")).mapInArrow(show, "rows long")
        if counts_path is None:
            shown.write.format("noop").mode("overwrite").save()
        else:
            count = shown.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
            count.select(F.lit(batch_id).cast("long").alias("batch_id"), "rows").write.mode("append").parquet(counts_path)

    w = df.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def land_orders(
    messages: DataFrame,
    output_path: str,
    checkpoint_root: str,
    mode: str = "PERMISSIVE",
    clock: Column | None = None,
    trigger: Trigger | None = None,
    console: bool = False,
    quarantine_path: str | None = None,
) -> Queries:
    """Decode the order stream, stamp processing time, land JSON by processing date.

    Null payloads give no row; corrupt payloads give no row in
    ``PERMISSIVE`` mode (optionally set aside in ``quarantine_path`` as
    Parquet, with their topic position) and fail the query in ``FAILFAST``
    mode.  ``console`` starts a second, independent query that shows the
    same rows.
    """
    trigger = trigger or Trigger()
    landed = msg.stamp_processing_time(msg.decode_messages(messages, mode), clock)
    out = Queries()
    out.handles["file"] = _start_json(
        landed, output_path, f"{checkpoint_root}/file", trigger, ["date_partition"]
    )
    if console:
        out.handles["console"] = _start_console(landed, f"{checkpoint_root}/console", trigger)
    if quarantine_path:
        bad = msg.corrupt_messages(messages)
        w = bad.writeStream.format("parquet").outputMode("append").option("path", quarantine_path)
        w = w.option("checkpointLocation", f"{checkpoint_root}/quarantine")
        out.handles["quarantine"] = trigger.apply(w).start()
    return out


def land_orders_by_event_date(
    messages: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """Land decoded orders partitioned by creation date, so late rows land in place."""
    trigger = trigger or Trigger()
    rows = msg.decode_messages(messages).withColumn(
        "date_partition", F.substring("created_at", 1, 10)
    )
    return Queries({"file": _start_json(rows, output_path, f"{checkpoint_root}/file", trigger,
                                        ["date_partition"])})


def with_customers(orders: DataFrame, shoppers: DataFrame, spread: int = 8) -> DataFrame:
    """Add ``name``, ``email`` and ``city`` of each order's customer, null for unknown ones.

    Each customer's row is there ``spread`` times, so that the orders of a
    busy customer go to as many tasks; streams don't split them at run time.
    """
    customers = shoppers.filter("customer_id is not null").select(
        F.col("customer_id").alias("known_id"), "name", "email", "city",
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("copy"),
    )
    turn = F.pmod(F.col("offset"), F.lit(spread)).cast("int")
    own = (F.col("customer_id").cast("long") == F.col("known_id")) & (turn == F.col("copy"))
    return orders.join(customers, own, "left").drop("known_id", "copy")


def land_enriched(
    messages: DataFrame, shoppers: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """Land decoded orders with their customers' data, as Parquet.

    Every valid message gives one row, also without a known customer.  The
    customers are read anew in each micro-batch.
    """
    rows = msg.valid_records(messages).withColumnRenamed("timestamp", "kafka_timestamp")
    columns = [c.split()[0] for c in ENRICHED_SCHEMA.split(", ")]
    w = with_customers(rows, shoppers).select(*columns).writeStream.format("parquet").outputMode("append")
    w = w.option("path", output_path).option("checkpointLocation", f"{checkpoint_root}/file")
    return Queries({"file": (trigger or Trigger()).apply(w).start()})


def fan_out(
    messages: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """One decoded stream feeding a file query and a console query.

    Each query has its own checkpoint, so each keeps its own progress and
    a failure of one neither stops nor rewinds the other.  The file sink's
    rows can be counted in its files, those of the console with
    ``printed_rows(spark, f"{checkpoint_root}/console-rows")``.
    """
    trigger = trigger or Trigger()
    decoded = msg.decode_messages(messages)
    return Queries({
        "file": _start_json(decoded, output_path, f"{checkpoint_root}/file", trigger),
        "console": _start_console(decoded, f"{checkpoint_root}/console", trigger, f"{checkpoint_root}/console-rows"),
    })


def printed_rows(spark: SparkSession, counts_path: str) -> int:
    """Rows that a console query received, over all its micro-batches and restarts."""
    fs, folder = file_system(spark, counts_path)
    if not fs.exists(folder):
        return 0
    counts = spark.read.schema("batch_id long, rows long").parquet(counts_path)
    # A batch that was run again has left its count twice.
    return counts.groupBy("batch_id").agg(F.max("rows").alias("rows")).agg(F.sum("rows")).first()[0] or 0


def replay_orders(
    messages: DataFrame,
    output_path: str,
    checkpoint_root: str,
    trigger: Trigger | None = None,
    console: bool = False,
    sink_format: str = "json",
) -> Queries:
    """Land each decoded payload as JSON text.

    With ``sink_format="json"`` each landed line is a JSON record whose
    single field ``value`` holds the payload's JSON text (encoded twice);
    ``"text"`` lands the payload JSON itself, one object per line.  Start
    the source at the earliest offset and fail on lost offsets
    (``kafka_source_options(..., starting_offsets="earliest",
    fail_on_data_loss=True)``) to replay the whole topic.
    """
    trigger = trigger or Trigger()
    decoded = msg.decode_messages(messages)
    payload = decoded.select(F.to_json(F.struct(*msg.ORDER_FIELDS)).alias("value"))
    if sink_format == "text":
        w = payload.writeStream.format("text").outputMode("append").option("path", output_path)
        w = w.option("checkpointLocation", f"{checkpoint_root}/file")
        file_query = trigger.apply(w).start()
    else:
        file_query = _start_json(payload, output_path, f"{checkpoint_root}/file", trigger)
    out = Queries({"file": file_query})
    if console:
        out.handles["console"] = _start_console(
            decoded.select(*msg.ORDER_FIELDS), f"{checkpoint_root}/console", trigger
        )
    return out


def start_changes(df: DataFrame, path: str, checkpoint: str, trigger: Trigger):
    """Keep the result of a stateful stream; ``read_latest`` reads it."""
    w = df.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, path))
    w = w.option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()


def hourly_totals(
    messages: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """Messages and amount per one-hour window of message time; no row dropped as late."""
    rows = msg.decode_messages(messages)
    totals = msg.hourly_totals(rows)
    return Queries({"changes": start_changes(totals, output_path, f"{checkpoint_root}/state", trigger or Trigger())})


def _first_arrival_state(messages: DataFrame) -> DataFrame:
    """Per order id, the valid message with the smallest (offset, partition), kept in state."""
    recs = msg.valid_records(messages).select(
        "kafka_key", F.col("timestamp").alias("kafka_timestamp"), *msg.ORDER_FIELDS,
        "partition", "offset",
    )
    row = F.struct(*[c for c in recs.columns if c != "order_id"])
    return recs.groupBy("order_id").agg(
        F.min_by(row, F.struct("offset", "partition")).alias("_r")
    )


def dedup_orders(
    messages: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """Land one row per order id, from its first arrival (smallest offset, then partition)."""
    first = _first_arrival_state(messages).select("_r.kafka_key", "_r.kafka_timestamp", "order_id",
                                                  "_r.customer_id", "_r.amount", "_r.created_at",
                                                  "_r.partition", "_r.offset")
    return Queries({"changes": start_changes(first, output_path, f"{checkpoint_root}/state", trigger or Trigger())})


def customer_totals(
    messages: DataFrame, output_path: str, checkpoint_root: str, trigger: Trigger | None = None
) -> Queries:
    """Keep each order's customer and amount, from its first arrival, for ``read_customer_totals``."""
    first = _first_arrival_state(messages).select("order_id", "_r.customer_id", "_r.amount")
    return Queries({"changes": start_changes(first, output_path, f"{checkpoint_root}/state", trigger or Trigger())})


def read_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    """Orders and amount per customer so far, each order counted once."""
    first = read_latest(spark, path, CUSTOMER_ORDERS_SCHEMA, ["order_id"])
    return first.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("amount_total")
    )


def read_landed(spark: SparkSession, path: str, schema: str = LANDED_SCHEMA) -> DataFrame:
    """Rows a file sink committed, read with the declared schema."""
    return spark.read.schema(schema).json(path)
