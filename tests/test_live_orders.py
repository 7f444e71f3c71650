"""Late arrivals, enriched orders, frequent words, late commits and the publishing chain."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from helpers import canonical_rows, spark_rows
from test_word_reports import _lines, _py_words, _stops

from salesflow.functions.text import NOTE_SEPARATORS
from salesflow.operators import feed as feed_ops
from salesflow.operators import messages as msg
from salesflow.plans import publish, stream_reports
from salesflow.sources import kafka
from salesflow.sources.tables import Tables
from salesflow.streaming import arrivals, frequent_words, orders

DRAIN = orders.Trigger(available_now=True)


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_late_arrivals_in_any_order_and_after_restarts(spark, scratch_dir):
    start, rng = dt.datetime(2025, 1, 1), random.Random(3)
    rows = [(None, None, "t", p, o, start + dt.timedelta(minutes=o - (90 if rng.random() < 0.1 else rng.randrange(70))), 0)
            for p in (0, 1) for o in range(0, 400, 3)]
    rows.append((None, None, "t", 2, 60, start, 0))
    rows.append((None, None, "t", 2, 61, start - dt.timedelta(hours=1), 0))
    expected = set()
    for r in rows:
        before = max((x[5] for x in rows if x[3] == r[3] and x[4] < r[4]), default=None)
        if before and r[5] < before - dt.timedelta(hours=1):
            expected.add((*r[2:6], before))
    assert len(expected) > 10
    rng.shuffle(rows)
    topic = f"{scratch_dir}/topic"
    for i in range(4):
        spark.createDataFrame(rows[i::4], Tables(spark, os.environ["TEST_DATA_DIR"] + "/odd").order_messages.schema).coalesce(2).write.mode("append").parquet(topic)
        stream = kafka.read_captured_topic_stream(spark, topic, max_files_per_trigger=1)
        arrivals.follow_arrivals(stream, f"{scratch_dir}/seen", f"{scratch_dir}/cp", DRAIN, offsets_per_range=50).await_all()
    got = [tuple(r) for r in arrivals.read_late(spark, f"{scratch_dir}/seen").collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_enriched_orders(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    shoppers = {r.customer_id: (r.name, r.email, r.city) for r in t.shoppers.collect()}
    expected = sorted((r.topic, r.partition, r.offset, r.order_id, *shoppers.get(r.customer_id, (None,) * 3))
                      for r in msg.valid_records(t.order_messages).collect())
    got = stream_reports.order_stream_enrichment(spark, tables)
    pick = lambda df: sorted((r.topic, r.partition, r.offset, r.order_id, r.name, r.email, r.city) for r in df.collect())
    assert str(pick(got)) == str(expected)
    assert any(r[4] is None for r in expected)
    # A stream that stops and goes on with new files repeats nothing.
    topic, half = f"{scratch_dir}/topic", t.order_messages.randomSplit([0.5, 0.5], 1)
    for part in half:
        part.coalesce(1).write.mode("append").parquet(topic)
        orders.land_enriched(kafka.read_captured_topic_stream(spark, topic), t.shoppers, f"{scratch_dir}/out", f"{scratch_dir}/cp", DRAIN).await_all()
    assert str(pick(spark.read.parquet(f"{scratch_dir}/out"))) == str(expected)


def check_frequent(got, exact, error):
    top = exact.most_common()
    least = top[19][1] if len(top) > 19 else 0
    assert [r["rank"] for r in got] == list(range(1, min(20, len(top)) + 1))
    assert [(-r["count"], r["word"]) for r in got] == sorted((-r["count"], r["word"]) for r in got)
    assert all(abs(r["count"] - exact[r["word"]]) <= error and exact[r["word"]] >= least - 2 * error for r in got)
    assert {w for w, n in top if n > least + 2 * error} <= {r["word"] for r in got}


def test_frequent_words(spark, tables):
    exact = Counter(_py_words(_lines(tables), NOTE_SEPARATORS, _stops(tables)))
    got = stream_reports.frequent_words_stream(spark, tables).orderBy("rank").collect()
    check_frequent(got, exact, exact.total() / 1000)


def test_frequent_words_in_small_state(spark, scratch_dir):
    # Made-up words: many that occur once, and some that stand out.
    rng, exact = random.Random(5), Counter()
    stops = spark.createDataFrame([(" The ",)], "word string")
    size = []
    for part in range(4):
        words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)] + [f"top{i}" for i in range(30) for _ in range(100 * (i + 1))]
        exact.update(words)
        lines = [(" ".join(words[i : i + 50]) + " the",) for i in range(0, len(words), 50)]
        spark.createDataFrame(lines, "value string").coalesce(2).write.mode("append").text(f"{scratch_dir}/lines")
        stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).text(f"{scratch_dir}/lines")
        frequent_words.follow_words(stream, stops, " ", f"{scratch_dir}/words", f"{scratch_dir}/cp", DRAIN, tracked=3_000).await_all()
        kept = sorted(os.listdir(f"{scratch_dir}/words"))
        assert len(kept) == 2
        size.append(sum(os.path.getsize(f"{scratch_dir}/words/{kept[-1]}/{f}") for f in os.listdir(f"{scratch_dir}/words/{kept[-1]}")))
    assert size[-1] < 1.5 * size[0]
    check_frequent(frequent_words.read_frequent(spark, f"{scratch_dir}/words").orderBy("rank").collect(), exact, exact.total() / 1000)


def test_every_complete_order_is_sent_once(spark, scratch_dir):
    when = dt.datetime(2025, 6, 1)
    feed = lambda ids: spark.createDataFrame([(i, 1, 1.0, when) for i in ids], "order_id long, customer_id long, amount double, created_at timestamp")
    sent = []
    record = lambda m: sent.extend(int(r.key) for r in m.collect())
    steps = [[1, 2, 40_000], [1, 2, 3, 40_000, 32_768, 32_769], [1, 2, 3, 40_000, 32_768, 32_769], [0, -4, 2**31, 2**31 - 1, 7]]
    for ids in steps:
        # A store of its own each time, as after a restart.
        publish.publish_unsent(feed(ids), publish.PublishedIds(spark, f"{scratch_dir}/ids"), record)
    assert sorted(sent) == [1, 2, 3, 7, 32_768, 32_769, 40_000, 2**31 - 1]
    # What could not be sent is not noted.
    store = publish.PublishedIds(spark, f"{scratch_dir}/ids")
    with pytest.raises(ZeroDivisionError):
        publish.publish_unsent(feed([9]), store, lambda m: 1 / 0)
    assert publish.publish_unsent(feed([9]), store, record) == 1
    assert feed_ops.not_in_bitmaps(feed([9, 10]), store.read()).first().order_id == 10


def test_chain_lands_each_order_once(spark, tables, scratch_dir):
    t = Tables(spark, tables)
    for _ in range(2):
        publish.publish_and_land(spark, t.order_feed, scratch_dir)
    landed = orders.read_landed(spark, f"{scratch_dir}/landed")
    got = canonical_rows(spark_rows(landed.select("kafka_key", "order_id", "customer_id", "amount", "created_at")))
    encodable = t.order_feed.filter("order_id > 0").join(feed_ops.encode_rejects(t.order_feed), "order_id", "left_anti")
    expected = encodable.join(feed_ops.created_text(t.order_feed), "order_id").selectExpr(
        "string(order_id) as kafka_key", "int(order_id) as order_id", "int(customer_id) as customer_id", "amount", "created_text")
    assert got == canonical_rows(spark_rows(expected)) and got
    assert landed.filter("kafka_timestamp is null or processing_time < kafka_timestamp or date_partition is null").isEmpty()


def test_chain_with_nothing_to_publish(spark, scratch_dir):
    empty = Tables(spark, os.environ["TEST_DATA_DIR"] + "/odd").order_feed.limit(0)
    publish.publish_and_land(spark, empty, scratch_dir)
    assert orders.read_landed(spark, f"{scratch_dir}/landed").isEmpty()
