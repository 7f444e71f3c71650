"""Loads of the parted sales table: their history, incremental totals, erasure, files left alone."""

import os

import pyarrow.parquet as pq
import pytest
from helpers import assert_matches_sql, canonical_rows, spark_rows

from salesflow.operators import sales as ops
from salesflow.plans import table_loads
from salesflow.schemas import SALES_TABLE
from salesflow.sources import sales_table
from salesflow.sources.sales_table import SalesTable


@pytest.mark.parametrize("name", ["sales_table_load_history", "product_report_refresh", "customer_erasure"])
def test_reports_match_sql(spark, sf001, name):
    assert_matches_sql(getattr(table_loads, name)(spark, sf001), getattr(table_loads, f"{name.upper()}_SQL"), sf001)


def sales(spark, rows):
    """Sales rows from (customer, order, item, name, product, quantity, amount)."""
    full = [(c, o, i, name, f"{name}@x" if name else None, "Kiel", None, amount, product, quantity)
            for c, o, i, name, product, quantity, amount in rows]
    return spark.createDataFrame(full, SALES_TABLE)


def data_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{folder}/rows") for f in names if f.startswith("part-")}


FIRST = [(1, 5, 1, "A", "Tea", 2, 1.5), (1, 15, 2, "A", "Cup", None, None), (2, 25, 3, "B", None, 1, 0.1), (2, 35, 4, "B", "Pot", 1, 9.0)]


def test_a_load_touches_changed_parts_only(spark, scratch_dir):
    table = SalesTable(spark, f"{scratch_dir}/t", orders_per_part=10)
    totals = table_loads.StoredTotals(table, f"{scratch_dir}/totals")
    table.create(sales(spark, FIRST))
    before = data_files(table.path)
    totals.refresh()
    # One row changes, one moves to another product, one is new, one comes as it is, twice.
    later = [(1, 15, 2, "A", "Cup", 7, 0.004), (2, 35, 4, "B", "Tea", 1, 9.0), (3, 99, 5, "C", "Tea", None, 2.0), FIRST[0], FIRST[0]]
    assert table.upsert(sales(spark, later)) == 1
    left = data_files(table.path)
    assert {f.split("part=")[1][0] for f in before & left} == {"0", "2"} and len(before & left) == 2
    assert {r.item_id: r.change for r in table.changes(1).collect()} == {1: "unchanged", 2: "updated", 4: "updated", 5: "inserted"}
    expected = ops.upsert(sales(spark, FIRST), sales(spark, later).distinct())
    assert canonical_rows(spark_rows(table.read())) == canonical_rows(spark_rows(expected))
    recount = canonical_rows(spark_rows(ops.product_totals(expected)))
    assert canonical_rows(spark_rows(totals.read(totals.refresh()))) == recount
    assert "Pot" not in [r[0] for r in recount]
    # The same load again changes neither rows, files nor totals.
    assert table.upsert(sales(spark, later)) == 2
    assert data_files(table.path) == left
    assert canonical_rows(spark_rows(totals.read(totals.refresh()))) == recount


def test_rows_and_logs_are_joined_without_shuffles(spark, scratch_dir):
    table = SalesTable(spark, f"{scratch_dir}/t", orders_per_part=10)
    table.create(sales(spark, FIRST))
    # Two lines of one order, of which the first load brings one and the second both.
    lines = [(1, 5, 1, "A", "Tea", 3, 1.5), (1, 5, 9, "A", "Jar", 1, 1.5)]
    table.upsert(sales(spark, lines[:1]))
    table.upsert(sales(spark, lines))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = table_loads.load_history(table, 1, 2)
        plan = history._jdf.queryExecution().executedPlan().toString()
        changes = {r.item_id: (r.first_change, r.second_change) for r in history.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert changes == {1: ("updated", "unchanged"), 9: (None, "inserted"), **{n: ("kept", "kept") for n in (2, 3, 4)}}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("sales_")]


def test_rows_logs_and_incoming_rows_are_written_densely(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sales_table, "work_dir", lambda _, purpose: f"{scratch_dir}/{purpose}")
    table = SalesTable(spark, f"{scratch_dir}/t", orders_per_part=10)
    table.create(sales(spark, FIRST))
    table.upsert(sales(spark, [(1, 5, 1, "A", "Tea", 9, 1.5)]))
    for folder in (f"{table.path}/rows", f"{table.path}/changes/load=1", f"{scratch_dir}/sales-incoming"):
        written = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
        groups = [m.row_group(g) for m in map(pq.read_metadata, written) for g in range(m.num_row_groups)]
        assert {g.column(c).compression for g in groups for c in range(g.num_columns)} == {"ZSTD"}


def test_buckets_divide_the_shuffle_partitions(spark, scratch_dir):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n, buckets in ((8, "8"), (200, "100"), (211, "128")):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            SalesTable(spark, f"{scratch_dir}/{n}").create(sales(spark, FIRST))
            assert [f for f in os.listdir(f"{scratch_dir}/{n}/buckets") if f[0] != "."] == [buckets]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_an_interrupted_load_is_finished(spark, scratch_dir, monkeypatch):
    table = SalesTable(spark, f"{scratch_dir}/t", orders_per_part=10)
    table.create(sales(spark, FIRST))
    later = sales(spark, [(1, 5, 1, "A", "Tea", 9, 1.5)])
    with monkeypatch.context() as m:
        m.setattr(SalesTable, "_write", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.upsert(later)
    assert table.loads() == 0
    assert table.upsert(later) == 1
    assert table.changes(1).first().old.quantity == 2
    assert table.read().filter("quantity = 9").count() == 1


def test_bad_keys_stop_a_load(spark, scratch_dir):
    table = SalesTable(spark, f"{scratch_dir}/t")
    table.create(sales(spark, FIRST))
    before = data_files(table.path)
    for bad in ([(1, 5, 1, "A", "Tea", 2, 1.5), (1, 5, 1, "A", "Tea", 3, 1.5)], [(1, 5, None, "A", "Tea", 2, 1.5)]):
        with pytest.raises(ValueError):
            table.upsert(sales(spark, bad))
    assert data_files(table.path) == before and table.loads() == 0


def test_erasure_leaves_no_name_in_any_file(spark, scratch_dir):
    table = SalesTable(spark, f"{scratch_dir}/t", orders_per_part=10)
    table.create(sales(spark, FIRST))
    closed = spark.createDataFrame([(1,), (1,), (77,)], "customer_id long")
    table_loads.erase_customers(table, closed)
    left = data_files(table.path)
    for path, _, names in os.walk(table.path):
        for name in names:
            assert b"A@x" not in open(os.path.join(path, name), "rb").read()
            if name.endswith(".parquet"):  # values may be packed beyond recognition
                assert "A@x" not in str(pq.ParquetFile(os.path.join(path, name)).read().to_pylist())
    assert {(r.customer_id, r.name, r.city) for r in table.read().collect()} == {(1, None, "Kiel"), (2, "B", "Kiel")}
    table_loads.erase_customers(table, closed)
    assert data_files(table.path) == left
