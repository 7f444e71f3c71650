"""Valid but unusual messages, words and logs, with hand-worked results."""

import datetime as dt
import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from salesflow.operators import messages, sales, words
from salesflow.plans import sales_reports
from salesflow.plans.publish import CursorStore

UTC = dt.timezone.utc


def test_lag_of_extreme_times(spark, monkeypatch):
    stamped = dt.datetime(2025, 1, 1, tzinfo=UTC)
    created = ["2024-12-31 23:59:59.9999995", "9999-12-31 00:00:00.0", "2025-01-01 00:00:00\n"]
    rows = spark.createDataFrame(
        [(0, i, i, t, stamped) for i, t in enumerate(created)],
        "partition int, offset long, order_id int, created_at string, timestamp timestamp",
    )
    monkeypatch.setattr(messages, "valid_records", lambda df, engine: df)
    lag = {r.offset: r.lag_ms for r in messages.message_lag(rows).collect()}
    days = (dt.datetime(9999, 12, 31, tzinfo=UTC) - stamped).days
    assert lag == {0: pytest.approx(0.0005), 1: -days * 86_400_000.0, 2: None}


def test_counts_of_words_with_line_separators_are_read_back(spark):
    rows = [("a\u0085b", 2), ("x ", 1), ("p,q", 3)]
    counts = spark.createDataFrame(rows, "word string, count long")
    assert sorted(map(tuple, words.parse_counts(words.format_counts(counts)).collect())) == sorted(rows)


def test_rejected_lines_have_the_first_reason_that_applies(spark):
    shoppers = spark.createDataFrame([(1,)], "customer_id long")
    orders = spark.createDataFrame([(10, 1), (11, None), (12, 9)], "order_id long, customer_id long")
    lines = spark.createDataFrame([(1, 10), (2, 11), (3, 12), (4, 13), (5, None), (5, None)], "item_id long, order_id long")
    got = {r.item_id: r.reason for r in sales.join_rejects(shoppers, orders, lines).collect()}
    assert got == {2: "null customer_id", 3: "unknown customer", 4: "unknown order", 5: "null order_id"}


def test_damaged_cursor_log_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cursor")
    assert CursorStore(spark, path, start=7).read() == 7
    os.mkdir(path)
    with pytest.raises(AnalysisException):
        CursorStore(spark, path).read()


def test_estimated_customers_are_close(spark, sf001):
    got = sales_reports.approx_customers_per_product(spark, sf001)
    exact = sales_reports._valid_lines(sales_reports.Tables(spark, sf001)).groupBy("product_name").agg(
        F.countDistinct("customer_id").alias("exact")
    ).withColumnRenamed("product_name", "p")
    both = got.join(exact, F.col("product_name").eqNullSafe(F.col("p")))
    assert both.count() == exact.count()
    assert both.filter("abs(customers - exact) > 0.05 * exact").count() == 0


def test_order_amount_quantiles_have_the_right_rank(spark, sf001):
    row = sales_reports.order_amount_quantiles(spark, sf001).first()
    amounts = spark.read.parquet(os.path.join(sf001, "purchase_orders.parquet")).filter("amount is not null")
    total = amounts.count()
    for value, share in zip(row, (0.5, 0.9, 0.99)):
        below, upto = amounts.filter(F.col("amount") < value).count(), amounts.filter(F.col("amount") <= value).count()
        assert below / total <= share + 0.01 and upto / total >= share - 0.01


def test_cursor_log_stays_small_over_many_polls_and_a_restart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cursor")
    for first in (1, 5):
        store = CursorStore(spark, path)
        for cursor in range(first, first + 4):
            store.commit(cursor)
            assert store.read() == cursor
    assert len(os.listdir(path)) == 2
