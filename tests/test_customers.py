"""Customer history, retention, name variants and publish rejects, with hand-worked results."""

import datetime as dt

from salesflow.operators.customers import apply_extract, cohort_retention
from salesflow.plans import publish, sales_reports

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
SHOPPER = "customer_id long, name string, email string, city string"


def test_history_keeps_versions_and_is_stable(spark):
    first = spark.createDataFrame(
        [(1, "A", None, "Oslo"), (2, "B", "b@x", "Rome"), (3, "C", "c@x", None), (3, "C", "c@x", None)], SHOPPER)
    later = spark.createDataFrame([(1, "A", None, "Oslo"), (2, "B", "b@x", "Bonn"), (4, "D", "d@x", "Kiel")], SHOPPER)
    once = apply_extract(apply_extract(None, first, D1), later, D2)
    expected = {
        (1, D1, "A", None, "Oslo", None), (2, D1, "B", "b@x", "Rome", D2), (2, D2, "B", "b@x", "Bonn", None),
        (3, D1, "C", "c@x", None, D2), (4, D2, "D", "d@x", "Kiel", None),
    }
    for history in (once, apply_extract(once, later, D2)):
        rows = [tuple(r) for r in history.collect()]
        assert len(rows) == 5 and set(rows) == expected


def test_retention(spark):
    shoppers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id long")
    orders = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 31)), (1, dt.datetime(2025, 3, 1)), (1, dt.datetime(2025, 3, 9)),
         (2, dt.datetime(2025, 1, 1)), (3, None), (9, dt.datetime(2025, 1, 5))],
        "customer_id long, order_date timestamp")
    jan = dt.date(2025, 1, 1)
    assert {tuple(r) for r in cohort_retention(shoppers, orders).collect()} == {(jan, 0, 2, 2, 1.0), (jan, 2, 1, 2, 0.5)}


def test_totals_by_normalized_name(spark):
    sales = spark.createDataFrame(
        [("Tea", 1, 0.1), ("tea ", 2, 0.2), ("Tea", 1, None), (None, 5, 1.0), ("Cup", None, None)],
        "product_name string, quantity int, amount double")
    got = {r.product_name: tuple(r)[1:] for r in sales_reports.totals_by_normalized_name(sales).collect()}
    assert got == {
        "Tea": (2, 0.1, "tea", 4, 0.3, 2), "tea ": (2, 0.2, "tea", 4, 0.3, 2),
        None: (5, 1.0, None, 5, 1.0, 1), "Cup": (None, None, "cup", None, None, 1),
    }


def test_published_and_rejected_orders_are_all_orders(spark, sf0001):
    sent = {int(r.key) for r in publish.order_feed_publish(spark, sf0001).collect()}
    rejected = {r.order_id for r in publish.order_feed_publish_rejects(spark, sf0001).collect()}
    feed = {r.order_id for r in publish.Tables(spark, sf0001).order_feed.filter("order_id > 0").collect()}
    assert not sent & rejected and sent | rejected == feed
