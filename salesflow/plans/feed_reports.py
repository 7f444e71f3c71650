"""Reports over the new-orders feed: cursor, increments, polls and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.money import MONEY_DECIMAL, money_sum
from salesflow.functions.timefmt import utc_date
from salesflow.operators import feed as ops
from salesflow.operators import scans
from salesflow.sources.tables import Tables


def order_feed_cursor(spark: SparkSession, tables_dir: str, cursor: int = 0) -> DataFrame:
    """Rows pending above the cursor, and the cursor after publishing them."""
    return ops.pending_above(Tables(spark, tables_dir).order_feed, cursor)


ORDER_FEED_CURSOR_SQL = """
SELECT COUNT(*) AS pending, COALESCE(MAX(order_id), 0) AS next_cursor
FROM order_feed WHERE order_id > 0
"""


def orders_increment(spark: SparkSession, tables_dir: str, cursor: int = 0) -> DataFrame:
    """Feed rows above the cursor and up to a bound fixed before reading them."""
    feed = Tables(spark, tables_dir).order_feed
    hi = ops.upper_bound(feed, cursor)
    return ops.increment(feed, cursor, hi)


ORDERS_INCREMENT_SQL = """
SELECT * FROM order_feed
WHERE order_id > 0 AND order_id <= (SELECT MAX(order_id) FROM order_feed)
"""


def order_feed_encode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the publisher must not encode, with the first offending column."""
    return ops.encode_rejects(Tables(spark, tables_dir).order_feed)


ORDER_FEED_ENCODE_REJECTS_SQL = """
SELECT order_id, "column" FROM (
  SELECT order_id,
         CASE WHEN order_id IS NULL OR order_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'order_id'
              WHEN customer_id IS NULL OR customer_id NOT BETWEEN -2147483648 AND 2147483647
                THEN 'customer_id'
              WHEN amount IS NULL THEN 'amount'
              WHEN created_at IS NULL THEN 'created_at' END AS "column"
  FROM order_feed
) t WHERE "column" IS NOT NULL
"""


def order_created_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new order's created_at as the text the publisher sends."""
    return ops.created_text(Tables(spark, tables_dir).order_feed)


ORDER_CREATED_TEXT_SQL = """
SELECT order_id,
       regexp_replace(strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '')
         AS created_text
FROM order_feed WHERE created_at IS NOT NULL
"""


def order_feed_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New orders and their amount per UTC day of creation."""
    feed = Tables(spark, tables_dir).order_feed
    return feed.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("amount_total")
    )


ORDER_FEED_DAILY_TOTALS_SQL = f"""
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, COUNT(*) AS orders,
       CAST(SUM(CAST(amount AS {MONEY_DECIMAL})) AS DOUBLE) AS amount_total
FROM order_feed GROUP BY 1
"""


def order_feed_poll_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay 5-second polling: the poll that publishes each order, or none."""
    sched = ops.poll_schedule(Tables(spark, tables_dir).order_feed)
    return sched.select("order_id", "poll_time", "emitted")


# Polls: ceil(created_at / 5 s) * 5 s; cursor before a poll is the greatest
# id of all rows polled earlier.
_POLLS_SQL = """
WITH r AS (
  SELECT order_id,
         CASE WHEN created_at IS NULL THEN NULL
              ELSE CAST(ceil(epoch_us(created_at) / 5000000.0) AS BIGINT) * 5000000 END AS poll_us
  FROM order_feed
), p AS (
  SELECT poll_us, MAX(order_id) AS poll_max FROM r WHERE poll_us IS NOT NULL GROUP BY poll_us
), c AS (
  SELECT poll_us, GREATEST(0, COALESCE(MAX(poll_max) OVER (ORDER BY poll_us
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS cursor_before
  FROM p
), s AS (
  SELECT r.order_id, r.poll_us, c.cursor_before,
         COALESCE(r.order_id > c.cursor_before, false) AS emitted
  FROM r LEFT JOIN c ON r.poll_us = c.poll_us
)
"""

ORDER_FEED_POLL_SCHEDULE_SQL = (
    _POLLS_SQL
    + """
SELECT order_id,
       CASE WHEN emitted THEN make_timestamp(poll_us) END AS poll_time,
       emitted
FROM s
"""
)


def order_feed_poll_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second poll that publishes rows: rows emitted and the cursor after."""
    return ops.poll_sizes(ops.poll_schedule(Tables(spark, tables_dir).order_feed))


ORDER_FEED_POLL_SIZES_SQL = (
    _POLLS_SQL
    + """
SELECT make_timestamp(poll_us) AS poll_time, COUNT(*) AS rows,
       GREATEST(MAX(order_id), MAX(cursor_before)) AS cursor
FROM s WHERE emitted GROUP BY poll_us
"""
)


def order_feed_scan_ranges(spark: SparkSession, tables_dir: str, ranges: int = 16) -> DataFrame:
    """Read the feed through id ranges of nearly equal size, and count the rows that each one gave."""
    feed = Tables(spark, tables_dir).order_feed
    bounds = scans.range_bounds(feed, "order_id", ranges)
    read = scans.read_ranges(feed.filter, scans.range_predicates("order_id", bounds))
    limits = spark.createDataFrame(
        list(zip(range(1, len(bounds) + 2), [None, *bounds], [*bounds, None])), "range int, lower long, upper long"
    )
    return limits.join(read.groupBy("range").agg(F.count(F.lit(1)).alias("rows")), "range")


# Of the rows that can be published: each order's first poll, and whether an earlier one sent a greater id.
ORDER_FEED_PUBLISH_LATE_COMMITS_SQL = """
WITH r AS (
  SELECT order_id, CAST(ceil(epoch_us(created_at) / 5000000.0) AS BIGINT) * 5000000 AS poll_us
  FROM order_feed
  WHERE order_id BETWEEN 1 AND 2147483647 AND customer_id BETWEEN -2147483648 AND 2147483647
    AND amount IS NOT NULL AND created_at IS NOT NULL
), p AS (SELECT poll_us, MAX(order_id) AS greatest FROM r GROUP BY poll_us)
, c AS (SELECT poll_us, MAX(greatest) OVER (ORDER BY poll_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sent FROM p)
SELECT order_id, make_timestamp(poll_us) AS poll_time, COALESCE(sent > order_id, false) AS late
FROM r JOIN c USING (poll_us)
"""
