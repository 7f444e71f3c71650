"""Streaming jobs: results against plain-Python expectations, restarts, independence."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow.functions.text import NOTE_SEPARATORS
from salesflow.plans import stream_reports as r
from salesflow.sources import kafka
from salesflow.streaming import orders, words

import avro_plain as ref
from helpers import canonical_rows, spark_rows
from test_word_reports import _lines, _py_words, _stops


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, sf0001):
    d = sf0001 if request.param == "sf0.001" else os.path.join(os.path.dirname(sf0001), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def _messages(tables):
    rows = pq.read_table(os.path.join(tables, "order_messages.parquet")).to_pylist()
    for m in rows:
        m["rec"] = ref.try_decode(m["value"], ref.ORDER_KINDS)
    return rows


def _key(k):
    return None if k is None else k.decode("utf-8", errors="replace")


def _same(df, rows, columns):
    assert canonical_rows(spark_rows(df)) == canonical_rows(pd.DataFrame(rows, columns=columns))


def test_landing(spark, tables):
    got = r.order_stream_landing(spark, tables)
    exp = [(_key(m["key"]), m["timestamp"], *m["rec"]) for m in _messages(tables) if m["rec"]]
    cols = ["kafka_key", "kafka_timestamp", "order_id", "customer_id", "amount", "created_at"]
    _same(got.select(*cols), exp, cols)
    stamps = got.select("processing_time", "date_partition").distinct().collect()
    for s in stamps:
        assert s.date_partition == s.processing_time.strftime("%Y-%m-%d")


def test_quarantine(spark, tables):
    exp = [(m["topic"], m["partition"], m["offset"], m["key"], m["value"])
           for m in _messages(tables) if m["value"] is not None and m["rec"] is None]
    got = r.corrupt_message_quarantine(spark, tables)
    _same(got, exp, got.columns)


def test_landing_by_event_date(spark, tables):
    exp = [(_key(m["key"]), m["timestamp"], *m["rec"], m["rec"][3][:10])
           for m in _messages(tables) if m["rec"]]
    got = r.order_stream_landing_by_event_date(spark, tables)
    _same(got, exp, got.columns)


def test_replay_encodes_twice(spark, tables):
    got = [json.loads(x.value) for x in r.order_stream_replay(spark, tables).collect()]
    exp = [m["rec"] for m in _messages(tables) if m["rec"]]
    assert sorted((d["order_id"], d["customer_id"], d["amount"], d["created_at"]) for d in got) == sorted(exp)
    assert all(set(d) == {"order_id", "customer_id", "amount", "created_at"} for d in got)


def test_fanout_counts(spark, tables):
    n = sum(1 for m in _messages(tables) if m["rec"])
    got = {x.sink: x.rows for x in r.order_stream_fanout(spark, tables).collect()}
    assert got == {"file": n, "console": n}


def test_hourly_totals(spark, tables):
    acc = defaultdict(lambda: [0, 0.0])
    for m in _messages(tables):
        if m["rec"]:
            h = m["timestamp"].replace(minute=0, second=0, microsecond=0)
            acc[h][0] += 1
            acc[h][1] += m["rec"][2]
    exp = [(h, h + pd.Timedelta(hours=1), n, round(a, 2)) for h, (n, a) in acc.items()]
    got = r.order_stream_hourly_totals(spark, tables)
    _same(got, exp, got.columns)


def _first_arrivals(tables):
    best = {}
    for m in _messages(tables):
        if m["rec"]:
            k = m["rec"][0]
            if k not in best or (m["offset"], m["partition"]) < (best[k]["offset"], best[k]["partition"]):
                best[k] = m
    return best


def test_dedup(spark, tables):
    exp = [(_key(m["key"]), m["timestamp"], *m["rec"], m["partition"], m["offset"])
           for m in _first_arrivals(tables).values()]
    got = r.order_stream_dedup(spark, tables)
    _same(got, exp, got.columns)


def test_customer_totals(spark, tables):
    acc = defaultdict(lambda: [0, 0.0])
    for m in _first_arrivals(tables).values():
        acc[m["rec"][1]][0] += 1
        acc[m["rec"][1]][1] += m["rec"][2]
    exp = [(c, n, round(a, 2)) for c, (n, a) in acc.items()]
    got = r.order_stream_customer_totals(spark, tables)
    _same(got, exp, got.columns)


def test_word_count_stream(spark, tables):
    exp = _py_words(_lines(tables), NOTE_SEPARATORS, _stops(tables))
    got = r.note_word_count_stream(spark, tables)
    _same(got, list(exp.items()), ["word", "count"])


def _split_messages(tables, folder, parts):
    t = pq.read_table(os.path.join(tables, "order_messages.parquet"))
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def test_landing_restart_neither_repeats_nor_loses(spark, sf0001, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    pieces = _split_messages(sf0001, topic, 3)
    out, cp = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "cp")
    drain = orders.Trigger(available_now=True)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(topic, f"part-{i}.parquet"))
        stream = kafka.read_captured_topic_stream(spark, topic, max_files_per_trigger=1)
        orders.land_orders(stream, out, cp, trigger=drain).await_all()
    got = orders.read_landed(spark, out)
    cols = ["kafka_key", "kafka_timestamp", "order_id", "customer_id", "amount", "created_at"]
    exp = [(_key(m["key"]), m["timestamp"], *m["rec"]) for m in _messages(sf0001) if m["rec"]]
    _same(got.select(*cols), exp, cols)
    assert got.select("processing_time").distinct().count() == 3


def test_word_count_stream_over_batches_and_restart(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    os.makedirs(src)
    t = pq.read_table(os.path.join(sf0001, "note_lines.parquet"))
    n = t.num_rows
    stops = spark.read.parquet(os.path.join(sf0001, "stop_words.parquet"))
    out, cp = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    drain = orders.Trigger(available_now=True)
    for i in range(3):
        pq.write_table(t.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3), os.path.join(src, f"p{i}.parquet"))
        stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(src)
        words.count_words_stream(stream, stops, NOTE_SEPARATORS, out, cp, drain).await_all()
    from salesflow.streaming.snapshots import read_latest

    got = read_latest(spark, out, words.COUNTS_SCHEMA, ["word"])
    exp = _py_words(_lines(sf0001), NOTE_SEPARATORS, _stops(sf0001))
    _same(got, list(exp.items()), ["word", "count"])


def test_strict_landing_fails_on_corrupt(spark, sf0001, scratch_dir):
    stream = spark.readStream.schema(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int").parquet(os.path.join(sf0001, "order_messages.parquet*"))
    qs = orders.land_orders(stream, os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c"),
                            mode="FAILFAST", trigger=orders.Trigger(available_now=True))
    with pytest.raises(Exception, match="Malformed Avro"):
        qs.await_all()


def _topic(folder, rows):
    """Write one file per message of ``rows``: (offset, order id, customer id, amount)."""
    os.makedirs(folder, exist_ok=True)
    for offset, order_id, customer_id, amount in rows:
        value = ref.encode((order_id, customer_id, amount, "2025-01-01 00:00:00"), ref.ORDER_KINDS)
        message = {
            "key": [str(order_id).encode()], "value": [value], "topic": ["orders"], "partition": pa.array([0], pa.int32()),
            "offset": [offset], "timestamp": pa.array([1_735_689_600_000_000 + offset], pa.timestamp("us", "UTC")),
            "timestampType": pa.array([0], pa.int32()),
        }
        pq.write_table(pa.table(message), os.path.join(folder, f"m-{offset:04d}.parquet"))


def test_both_fanout_sinks_count_every_batch_of_a_long_run(spark, scratch_dir):
    topic, out, cp = (os.path.join(scratch_dir, x) for x in ("topic", "out", "cp"))
    for part in (range(0, 102), range(102, 105)):
        _topic(topic, [(i, i, 1, 1.0) for i in part])
        stream = kafka.read_captured_topic_stream(spark, topic, max_files_per_trigger=1)
        orders.fan_out(stream, out, cp, orders.Trigger(available_now=True)).await_all()
    assert orders.read_landed(spark, out, orders.EVENT_DATE_SCHEMA).count() == 105
    assert orders.printed_rows(spark, f"{cp}/console-rows") == 105


def test_stateful_streams_write_only_changed_groups(spark, scratch_dir):
    topic, out, cp = (os.path.join(scratch_dir, x) for x in ("topic", "out", "cp"))
    # The second run repeats order 1 and brings amounts that are no whole cents.
    for rows in ([(0, 1, 7, 5.0), (1, 2, 8, 2.5)], [(2, 1, 7, 9.0), (3, 3, 8, 0.004), (4, 4, 8, 0.004), (5, 5, 9, 1e300)]):
        _topic(topic, rows)
        stream = kafka.read_captured_topic_stream(spark, topic)
        orders.customer_totals(stream, out, cp, orders.Trigger(available_now=True)).await_all()
    written = spark.read.parquet(out).groupBy("v").agg(F.collect_set("order_id").alias("ids")).collect()
    assert 2 not in {r.v: r.ids for r in written}[1]
    got = {r.customer_id: (r.orders, r.amount_total) for r in orders.read_customer_totals(spark, out).collect()}
    assert got == {7: (1, 5.0), 8: (3, pytest.approx(2.508)), 9: (1, 1e300)}
