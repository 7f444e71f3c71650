"""Sales reports against their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from salesflow.plans import sales_reports as r
from salesflow.sources.tables import Tables

from helpers import assert_matches_sql

CASES = [
    (r.customer_orders, r.CUSTOMER_ORDERS_SQL),
    (r.sales_rows, r.SALES_ROWS_SQL),
    (r.product_totals, r.PRODUCT_TOTALS_SQL),
    (r.product_totals_by_city, r.PRODUCT_TOTALS_BY_CITY_SQL),
    (r.monthly_product_quantity, r.MONTHLY_PRODUCT_QUANTITY_SQL),
    (r.top_products_by_quantity, r.TOP_PRODUCTS_BY_QUANTITY_SQL),
    (r.product_order_revenue, r.PRODUCT_ORDER_REVENUE_SQL),
    (r.customer_revenue, r.CUSTOMER_REVENUE_SQL),
    (r.city_revenue, r.CITY_REVENUE_SQL),
    (r.daily_order_totals, r.DAILY_ORDER_TOTALS_SQL),
    (r.order_size_histogram, r.ORDER_SIZE_HISTOGRAM_SQL),
    (r.orders_without_lines, r.ORDERS_WITHOUT_LINES_SQL),
    (r.customers_without_orders, r.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (r.sales_rows_per_customer, r.SALES_ROWS_PER_CUSTOMER_SQL),
    (r.sales_order_day, r.SALES_ORDER_DAY_SQL),
    (r.sales_key_violations, r.SALES_KEY_VIOLATIONS_SQL),
    (r.sales_join_rejects, r.SALES_JOIN_REJECTS_SQL),
    (r.sales_stale_rows, r.SALES_STALE_ROWS_SQL),
    (r.sales_upsert_changes, r.SALES_UPSERT_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, sf001, query, sql):
    import os

    odd = os.path.join(os.path.dirname(sf001), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches_sql(query(spark, odd), sql, odd)


def test_product_name_variants(spark, sf001):
    import re
    import unicodedata
    from collections import Counter, defaultdict

    import pandas as pd
    import pyarrow.parquet as pq

    from helpers import canonical_rows, spark_rows

    names = pq.read_table(os.path.join(sf001, "order_lines.parquet")).column("product_name").to_pylist()
    rows = Counter(n for n in names if n is not None)
    groups = defaultdict(set)
    for n in rows:
        groups[re.sub(r"\s+", " ", unicodedata.normalize("NFC", n)).strip(" ").lower()].add(n)
    exp = [(k, len(v), sum(rows[x] for x in v)) for k, v in groups.items() if len(v) > 1]
    got = r.product_name_variants(spark, sf001)
    assert canonical_rows(spark_rows(got)) == canonical_rows(
        pd.DataFrame(exp, columns=["normalized", "spellings", "rows"]))


def test_order_revenue_takes_more_tasks_for_more_lines(spark, sf0001, monkeypatch):
    monkeypatch.setattr(r, "LINES_PER_TASK", 100)
    plan = r.product_order_revenue(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    lines = Tables(spark, sf0001).order_lines.count()
    assert "hashpartitioning(order_id#" in plan and f", {-(-lines // 100)}), REPARTITION_BY_NUM" in plan
