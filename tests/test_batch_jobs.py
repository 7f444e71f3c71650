"""Batch chain jobs: written outputs read back, layouts, pruning and idempotence."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow.operators import sales as ops
from salesflow.plans import publish
from salesflow.sources import files
from salesflow.sources.tables import Tables

import avro_plain as ref
from helpers import canonical_rows, java_timestamp_text, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, sf0001):
    d = sf0001 if request.param == "sf0.001" else os.path.join(os.path.dirname(sf0001), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def test_upsert_on_made_up_rows(spark):
    # Made-up rows: key (1, 10, 1) is updated, (2, 13, 8) is new.
    cols = "customer_id long, order_id long, item_id long, quantity int"
    current = spark.createDataFrame([(1, 10, 1, 2), (1, 10, 2, 3), (2, 12, 5, None)], cols)
    incoming = spark.createDataFrame([(1, 10, 1, 8), (2, 13, 8, 1)], cols)
    merged = ops.upsert(current, incoming)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, 10, 1, 8), (1, 10, 2, 3), (2, 12, 5, None), (2, 13, 8, 1)]
    again = sorted(tuple(r) for r in ops.upsert(merged, incoming).collect())
    assert again == got


def test_conflicting_incoming_keys_are_refused(spark):
    cols = "customer_id long, order_id long, item_id long, quantity int"
    rows = spark.createDataFrame([(1, 10, 1, 2), (1, 10, 1, 3)], cols)
    with pytest.raises(ValueError, match="occurring more than once"):
        ops.check_unique_keys(rows)
    nulls = spark.createDataFrame([(1, None, 1, 2)], cols)
    with pytest.raises(ValueError, match="null key"):
        ops.check_unique_keys(nulls)


def test_made_up_product_totals(spark):
    # Made-up tables: customer 3 has no orders, order 14 no customer, item 5 null quantity.
    shoppers = spark.createDataFrame([(1, "a", "a@x", "X"), (2, "b", "b@x", "Y"), (3, "c", None, None)],
                                     "customer_id long, name string, email string, city string")
    orders = spark.createDataFrame(
        [(10, 1, None, 100.0), (11, 1, None, 40.5), (12, 2, None, None), (13, 2, None, 7.0),
         (14, None, None, 9.0)], "order_id long, customer_id long, order_date date, amount double")
    lines = spark.createDataFrame(
        [(1, 10, "bolt", 2), (2, 10, "nut", 3), (3, 10, "bolt", 2), (4, 11, "bolt", 1),
         (5, 12, "gear", None), (6, 11, None, 4), (7, 14, "nut", 9)],
        "item_id long, order_id long, product_name string, quantity int")
    sales = ops.sales_rows(shoppers, orders, lines)
    assert sales.count() == 6
    got = {r.product_name: (r.total_quantity, r.total_revenue) for r in ops.product_totals(sales).collect()}
    assert got == {"bolt": (5, 240.5), "nut": (3, 100.0), "gear": (None, None), None: (4, 40.5)}


def test_publish_encodes_every_complete_row(spark, tables):
    got = publish.order_feed_publish(spark, tables)
    feed = pq.read_table(os.path.join(tables, "order_feed.parquet")).to_pylist()
    exp = []
    for f in feed:
        if f["order_id"] <= 0 or any(f[c] is None for c in ("customer_id", "amount", "created_at")):
            continue
        if not all(-(2**31) <= f[c] < 2**31 for c in ("order_id", "customer_id")):
            continue
        rec = (f["order_id"], f["customer_id"], f["amount"], java_timestamp_text(f["created_at"]))
        exp.append((str(f["order_id"]), ref.encode(rec, ref.ORDER_KINDS)))
    assert canonical_rows(spark_rows(got)) == canonical_rows(pd.DataFrame(exp, columns=["key", "value"]))


def test_publish_resumes_from_stored_cursor(spark, sf0001, scratch_dir):
    feed = Tables(spark, sf0001).order_feed
    store = publish.CursorStore(spark, os.path.join(scratch_dir, "cursor"))
    topic = os.path.join(scratch_dir, "topic")
    sent = []

    def failing(_):
        raise RuntimeError("broker unavailable")

    first = feed.where("order_id <= 100")
    publish.publish_once(spark, first, store, lambda m: sent.append(m.count()))
    assert store.read() == first.agg(F.max("order_id")).first()[0]
    with pytest.raises(RuntimeError):
        publish.publish_once(spark, feed, store, failing)
    assert store.read() == first.agg(F.max("order_id")).first()[0]
    publish.publish_once(spark, feed, store, lambda m: m.write.mode("append").parquet(topic))
    rest = spark.read.parquet(topic)
    assert rest.where("cast(key as bigint) <= 100").count() == 0
    assert store.read() == feed.agg(F.max("order_id")).first()[0]


def test_whole_extract_keeps_odd_customers_and_split_ones(spark, scratch_dir):
    # Made-up rows: a null customer, a negative id, and one customer whose rows go to several tasks.
    rows = [(None, 1, 1.5, "bolt", 2), (-7, 2, None, None, None)] + [(3, n, 1.0, "nut", 1) for n in range(500)]
    extract = spark.createDataFrame(rows, files.schemas.SALES_EXTRACT)
    path = os.path.join(scratch_dir, "extract")
    files.write_extract(extract, path, num_partitions=4)
    files.write_extract(extract, path, num_partitions=4)
    assert len(glob.glob(os.path.join(path, "customer_id=3", "*.parquet"))) > 1
    assert not glob.glob(os.path.join(path, "_task-*")) and os.path.exists(os.path.join(path, "_SUCCESS"))
    for read in (files.read_whole_extract, files.read_extract):
        assert sorted(map(str, read(spark, path).collect())) == sorted(map(str, extract.collect()))


def test_many_customers_take_few_tasks_and_no_listing(spark, scratch_dir):
    # Made-up rows, one for each of 3000 customers.
    path = os.path.join(scratch_dir, "extract")
    rows = spark.range(3000).selectExpr("id customer_id", "id order_id", "1.5D amount", "'nut' product_name", "1 quantity")
    files.write_extract(rows, path)
    assert len({os.path.basename(f) for f in glob.glob(os.path.join(path, "*", "*.parquet"))}) <= 8
    whole = files.read_whole_extract(spark, path)
    assert whole.inputFiles() == []  # Spark holds no list of all files
    assert whole.exceptAll(rows).count() == 0 and whole.count() == 3000


def test_failed_export_leaves_no_rows(spark, scratch_dir):
    # Made-up rows, one of which fails the job.
    path = os.path.join(scratch_dir, "extract")
    rows = spark.createDataFrame([(n, n, 1.0, "nut", 1) for n in range(50)], files.schemas.SALES_EXTRACT)
    failing = rows.withColumn("quantity", F.when(F.col("order_id") == 49, F.raise_error(F.lit("broken")).cast("int")).otherwise(1))
    with pytest.raises(Exception, match="broken"):
        files.write_extract(failing, path, num_partitions=4)
    assert not glob.glob(os.path.join(path, "customer_id=*"))
