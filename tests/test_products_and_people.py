"""Recommendations, forecasts, persons and scan ranges against plain Python."""

import datetime as dt
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow.operators import baskets, forecast, identities, scans
from salesflow.plans import customer_reports, feed_reports, sales_reports


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def column_rows(tables, name, *columns):
    table = pq.read_table(os.path.join(tables, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns), strict=True))


def plain_recommendations(lines):
    held = defaultdict(set)
    for order, name in lines:
        name = name and re.sub(r"\s+", " ", unicodedata.normalize("NFC", name)).strip().lower()
        if order is not None and name:
            held[order].add(name)
    orders, together = Counter(), Counter()
    for names in held.values():
        orders.update(names)
        together.update(combinations(sorted(names), 2))
    partners = defaultdict(list)
    for (a, b), n in together.items():
        share = Fraction(n, orders[a] + orders[b] - n)
        partners[a].append((-share, b, n))
        partners[b].append((-share, a, n))
    return {(p, rank, other, n, float(-share)) for p, found in partners.items()
            for rank, (share, other, n) in enumerate(sorted(found)[:5], 1)}


def test_recommendations(spark, tables):
    got = sales_reports.product_recommendations(spark, tables)
    assert got.columns == ["product", "rank", "recommended", "together", "similarity"]
    assert {tuple(r) for r in got.collect()} == plain_recommendations(column_rows(tables, "order_lines", "order_id", "product_name"))


def test_a_large_order_is_dealt_out(spark):
    items = spark.range(900).select(F.lit(1).alias("order_id"), F.col("id").alias("number"))
    small = spark.createDataFrame([(2, 5), (2, 7), (3, 5)], "order_id int, number long")
    pairs = baskets.shared_orders(items.unionByName(small), products_per_task=100)
    assert pairs.count() == 900 * 899 // 2
    assert [tuple(r) for r in pairs.filter("together > 1").collect()] == [(5, 7, 2)]


def test_fractions_sort_exactly(spark):
    big = 2**33 - 3
    rows = [(big - 2, big - 1), (big - 1, big), (1, 3), (2, 6), (big // 3, big), (0, 5), (5, 5)]
    found = spark.createDataFrame(rows, "a long, b long").withColumn("f", baskets.exact_fraction(F.col("a"), F.col("b"))).collect()
    for x, y in combinations(found, 2):
        a, b = Fraction(x.a, x.b), Fraction(y.a, y.b)
        assert ((tuple(x.f) > tuple(y.f)) - (tuple(x.f) < tuple(y.f))) == (a > b) - (a < b)


def plain_persons(accounts):
    person = {c: c for c, _ in accounts if c is not None}

    def find(c):
        while person[c] != c:
            c = person[c]
        return c

    first = {}
    for c, email in accounts:
        address = (email or "").strip().lower()
        if c is not None and re.fullmatch(r"[^@]+@[^@]+", address):
            one, other = sorted((find(c), find(first.setdefault(address, c))))
            person[other] = one
    size = Counter(map(find, person))
    return {(c, find(c), size[find(c)]) for c in person}


def test_persons(spark, tables):
    accounts = [r for name in ("shoppers", "shoppers_later") for r in column_rows(tables, name, "customer_id", "email")]
    assert {tuple(r) for r in customer_reports.customer_identities(spark, tables).collect()} == plain_persons(accounts)


def test_persons_behind_a_long_chain(spark):
    # Made-up addresses, each shared by two neighbours of a chain in mixed order, and one by many accounts.
    place = [(i * 7) % 101 for i in range(101)]
    accounts = [(place[i], f" A{i + k}@x ") for i in range(101) for k in (0, 1)]
    accounts += [(1_000 + i, "all@x") for i in range(300)] + [(5_000, "n/a"), (5_001, "n/a"), (5_002, "a@b@c"), (5_003, None), (None, "A1@x")]
    frame = spark.createDataFrame(accounts, "customer_id long, email string")
    assert {tuple(r) for r in identities.persons(frame).collect()} == plain_persons(accounts)
    assert identities.persons(frame.limit(0)).isEmpty()


def test_forecast(spark):
    months = [dt.date(2025, m, 1) for m in range(1, 8)]
    sold = {"steady": [5] * 7, "rising": [1, 2, 4, 6, 9, 12, 15], "gone": [8, 0, 0, 0, 0, 0, 0], "new": [None] * 6 + [3]}
    rows = [(p, m, q) for p, quantities in sold.items() for m, q in zip(months, quantities, strict=True) if q]
    got = {r["product"]: r for r in forecast.forecast_demand(spark.createDataFrame(rows, "product string, month date, quantity long")).collect()}
    for product, quantities in sold.items():
        series, best = [q for q in quantities if q is not None], []
        for weight in forecast.WEIGHTS:
            level, errors = series[0], []
            for q in series[1:]:
                errors.append((q - level) ** 2)
                level += weight * (q - level)
            best.append((math.sqrt(sum(errors) / max(len(errors), 1)), weight, level))
        error, _, level = min(best)
        r = got[product]
        assert (r.month, r.months) == (dt.date(2025, 8, 1), len(series))
        assert (r.quantity, r.typical_error) == (pytest.approx(level), pytest.approx(error))


def test_forecasts_beat_the_last_month(spark, sf001):
    """Forecasts of a held-out month are closer than last month's quantities."""
    t = sales_reports.Tables(spark, sf001)
    monthly = forecast.monthly_quantities(t.purchase_orders, t.order_lines).cache()
    held, last = dt.date(2025, 12, 1), dt.date(2025, 11, 1)
    actual = {r["product"]: r.quantity for r in monthly.filter(F.col("month") == held).collect()}
    naive = {r["product"]: r.quantity for r in monthly.filter(F.col("month") == last).collect()}
    made = forecast.forecast_demand(monthly.filter(F.col("month") < held)).collect()
    off = lambda guess: sum((actual.get(r["product"], 0) - guess(r)) ** 2 for r in made)
    assert off(lambda r: r.quantity) < off(lambda r: naive.get(r["product"], 0))


def test_scan_ranges(spark, tables):
    ids = [i for i, in column_rows(tables, "order_feed", "order_id")]
    got = sorted(feed_reports.order_feed_scan_ranges(spark, tables).collect())
    assert [r.range for r in got] == list(range(1, 17))
    assert got[0].lower is None and got[-1].upper is None
    assert all(a.upper == b.lower for a, b in zip(got, got[1:]))
    for r in got:
        held = [i for i in ids if (r.lower is None or i >= r.lower) and (r.upper is None or i < r.upper)]
        assert len(held) == r.rows and abs(r.rows - len(ids) / 16) <= 0.05 * len(ids) / 16 + 1


@pytest.mark.parametrize("rows", [0, 1, 3, 16, 17, 40])
def test_scan_ranges_of_few_uneven_ids(spark, rows):
    ids = spark.range(rows).select((F.col("id") * F.col("id") * F.col("id") - 5).alias("order_id"))
    bounds = scans.range_bounds(ids, "order_id")
    read = scans.read_ranges(ids.unionByName(spark.createDataFrame([(None,)], "order_id long")).filter, scans.range_predicates("order_id", bounds))
    counts = Counter(r.range for r in read.filter("order_id is not null").collect())
    assert len(bounds) + 1 == max(1, min(16, rows)) and counts.total() == rows
    assert all(abs(n - rows / len(counts)) <= 1 for n in counts.values())
    assert read.filter("order_id is null").count() == 1
