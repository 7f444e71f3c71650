"""Connector options, the continuous publisher, and the plain-text replay sink."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from salesflow.plans import publish
from salesflow.sources import external, kafka
from salesflow.sources.tables import Tables
from salesflow.streaming import orders

import avro_plain as ref


def test_kafka_source_options_for_live_and_replay():
    live = kafka.kafka_source_options("broker:9092", "shop.orders.v1")
    assert live == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "shop.orders.v1",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    replay = kafka.kafka_source_options("b:1", "t", starting_offsets="earliest", fail_on_data_loss=True)
    assert replay["startingOffsets"] == "earliest" and replay["failOnDataLoss"] == "true"


def test_jdbc_options_partitioned_read():
    opts = external.jdbc_options(
        "jdbc:mysql://db/shop", "orders", user="u", password="p",
        partition_column="order_id", lower_bound=1, upper_bound=1000, num_partitions=8, fetch_size=5000,
    )
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "8"
    assert opts["fetchsize"] == "5000" and opts["dbtable"] == "orders"
    with pytest.raises(ValueError):
        external.jdbc_options("jdbc:x", "t", partition_column="id")


def test_continuous_publisher_drains_the_feed(spark, sf0001, scratch_dir):
    feed_path = os.path.join(sf0001, "order_feed.parquet")
    topic = os.path.join(scratch_dir, "topic")
    store = publish.CursorStore(spark, os.path.join(scratch_dir, "cursor"))
    query = publish.run_publisher(
        spark,
        lambda: Tables(spark, sf0001).order_feed,
        store,
        lambda m: kafka.append_messages(m, topic),
        os.path.join(scratch_dir, "ticks"),
        interval="1 second",
    )
    try:
        deadline = time.time() + 60
        top = spark.read.parquet(feed_path).agg(F.max("order_id")).first()[0]
        while time.time() < deadline and store.read() < top:
            time.sleep(1)
    finally:
        query.stop()
    assert store.read() == top
    got = spark.read.parquet(topic)
    complete = spark.read.parquet(feed_path).where(
        "customer_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL")
    assert got.select("key").distinct().count() == complete.count()


def test_replay_as_plain_json_lines(spark, sf0001, scratch_dir):
    stream = Tables(spark, sf0001).stream("order_messages")
    out = os.path.join(scratch_dir, "replay")
    orders.replay_orders(stream, out, os.path.join(scratch_dir, "cp"),
                         orders.Trigger(available_now=True), sink_format="text").await_all()
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    import pyarrow.parquet as pq

    msgs = pq.read_table(os.path.join(sf0001, "order_messages.parquet")).column("value").to_pylist()
    exp = sorted(x for x in (ref.try_decode(v, ref.ORDER_KINDS) for v in msgs) if x)
    assert sorted((d["order_id"], d["customer_id"], d["amount"], d["created_at"]) for d in lines) == exp
