"""Feed reports: SQL statements, and the poll replay against a literal poll loop."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from salesflow.operators import feed as feed_ops
from salesflow.plans import feed_reports as r

from helpers import assert_matches_sql, canonical_rows, spark_rows

CASES = [
    (r.order_feed_cursor, r.ORDER_FEED_CURSOR_SQL),
    (r.orders_increment, r.ORDERS_INCREMENT_SQL),
    (r.order_feed_encode_rejects, r.ORDER_FEED_ENCODE_REJECTS_SQL),
    (r.order_created_text, r.ORDER_CREATED_TEXT_SQL),
    (r.order_feed_daily_totals, r.ORDER_FEED_DAILY_TOTALS_SQL),
    (r.order_feed_poll_schedule, r.ORDER_FEED_POLL_SCHEDULE_SQL),
    (r.order_feed_poll_sizes, r.ORDER_FEED_POLL_SIZES_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001):
    d = sf001 if request.param == "sf0.01" else os.path.join(os.path.dirname(sf001), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_feed_report_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


def _simulate_polls(rows, period_us=5_000_000):
    """Run the poll loop literally: one poll per period over the whole time span."""
    visible = sorted(
        (r for r in rows if r["created_at"] is not None), key=lambda r: r["created_at"]
    )
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def us(t):
        return (t - epoch) // dt.timedelta(microseconds=1)

    result = {r["order_id"]: (None, False) for r in rows}
    sizes = []
    cursor = 0
    i = 0
    pending = []
    if not visible:
        return result, sizes
    poll = -(-us(visible[0]["created_at"]) // period_us) * period_us
    while i < len(visible) or pending:
        while i < len(visible) and us(visible[i]["created_at"]) <= poll:
            pending.append(visible[i])
            i += 1
        emitted = [r for r in pending if r["order_id"] > cursor]
        if emitted:
            cursor = max(cursor, max(r["order_id"] for r in emitted))
            t = epoch + dt.timedelta(microseconds=poll)
            for r in emitted:
                result[r["order_id"]] = (t, True)
            sizes.append((t, len(emitted), cursor))
        pending = []
        if i < len(visible):
            nxt = -(-us(visible[i]["created_at"]) // period_us) * period_us
            poll = max(poll + period_us, nxt)
        else:
            break
    return result, sizes


def test_poll_replay_equals_poll_loop(spark, tables):
    rows = pq.read_table(os.path.join(tables, "order_feed.parquet")).to_pylist()
    sched, sizes = _simulate_polls(rows)
    got = r.order_feed_poll_schedule(spark, tables)
    exp = pd.DataFrame([(k, v[0], v[1]) for k, v in sched.items()],
                       columns=["order_id", "poll_time", "emitted"])
    assert canonical_rows(spark_rows(got)) == canonical_rows(exp)
    got_sizes = r.order_feed_poll_sizes(spark, tables)
    exp_sizes = pd.DataFrame(sizes, columns=["poll_time", "rows", "cursor"])
    assert canonical_rows(spark_rows(got_sizes)) == canonical_rows(exp_sizes)


def test_poll_replay_on_made_up_rows(spark):
    # Made-up feed: id 3 commits a poll later than id 4, id 5 has no commit time.
    t0 = dt.datetime(2025, 6, 1, 0, 0, 0)
    rows = [
        (1, 1, 1.0, t0 + dt.timedelta(seconds=1)),
        (2, 1, 1.0, t0 + dt.timedelta(seconds=5)),
        (4, 1, 1.0, t0 + dt.timedelta(seconds=6)),
        (3, 1, 1.0, t0 + dt.timedelta(seconds=11)),
        (5, 1, 1.0, None),
        (6, 1, 1.0, t0 + dt.timedelta(seconds=12)),
    ]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, amount double, created_at timestamp")
    got = {r.order_id: (r.poll_time, r.emitted) for r in feed_ops.poll_schedule(df).collect()}
    assert got[1] == (t0 + dt.timedelta(seconds=5), True)
    assert got[2] == (t0 + dt.timedelta(seconds=5), True)
    assert got[4] == (t0 + dt.timedelta(seconds=10), True)
    assert got[3] == (None, False)
    assert got[5] == (None, False)
    assert got[6] == (t0 + dt.timedelta(seconds=15), True)


def test_increments_are_disjoint_and_cover(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "order_feed.parquet"))
    total = feed.where("order_id > 0").count()
    cursor, seen = 0, 0
    ids = set()
    for _ in range(3):
        bound = min(feed_ops.upper_bound(feed, cursor), cursor + 2000)
        part = [r.order_id for r in feed_ops.increment(feed, cursor, bound).collect()]
        assert not ids & set(part)
        ids |= set(part)
        seen += len(part)
        cursor = bound
    hi = feed_ops.upper_bound(feed, cursor)
    rest = feed_ops.increment(feed, cursor, hi).count()
    assert seen + rest == total


def test_increment_bounds_reach_the_scan(spark, tables):
    feed = spark.read.parquet(os.path.join(tables, "order_feed.parquet"))
    plan = feed_ops.increment(feed, 10, 20)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(order_id,10)" in plan and "LessThanOrEqual(order_id,20)" in plan
