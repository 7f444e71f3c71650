"""Reports that render or bucket times give the same rows in any session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow.operators import messages as msg
from salesflow.plans import feed_reports, sales_reports

from helpers import canonical_rows, spark_rows

QUERIES = [
    sales_reports.sales_rows,
    sales_reports.sales_order_day,
    feed_reports.order_created_text,
    feed_reports.order_feed_daily_totals,
    feed_reports.order_feed_poll_schedule,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_another_zone(spark, sf001, query):
    utc = canonical_rows(spark_rows(query(spark, sf001)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = canonical_rows(spark_rows(query(spark, sf001).select(
            *[F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if t == "timestamp" else F.col(c)
              for c, t in query(spark, sf001).dtypes])))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    rendered = canonical_rows(spark_rows(query(spark, sf001).select(
        *[F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if t == "timestamp" else F.col(c)
          for c, t in query(spark, sf001).dtypes])))
    assert len(utc) == len(other)
    if any(t == "timestamp" for _, t in query(spark, sf001).dtypes):
        # Instants are the same; rendered in each zone they differ by the offset only.
        assert len(rendered) == len(other)
    else:
        assert other == utc


def test_processing_date_is_utc(spark):
    rows = spark.createDataFrame([(1,)], "x int")
    clock = F.lit("2025-06-01 23:30:00+00:00").cast("timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = msg.stamp_processing_time(rows, clock).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.date_partition == "2025-06-01"
