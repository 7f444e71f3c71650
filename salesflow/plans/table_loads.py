"""Jobs over the parted sales table: repeated loads, their history, incremental totals, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import sales as ops
from salesflow.schemas import SALES_KEY
from salesflow.session import work_dir
from salesflow.sources import files
from salesflow.sources.sales_table import SalesTable, same_key
from salesflow.sources.tables import Tables


def load_history(table: SalesTable, first: int, second: int) -> DataFrame:
    """Every row of the table with what two successive loads did to its key.

    ``first_change`` and ``second_change`` are ``inserted``, ``updated``,
    ``unchanged`` or, for keys that a load did not bring, ``kept``.  The
    former is null for keys that only the second load added.
    """
    rows = table.read()
    for load, name in ((first, "first_change"), (second, "second_change")):
        log = table.changes(load).select(*SALES_KEY, F.col("change").alias(name)).alias("log")
        rows = rows.alias("row").join(log, same_key("row", "log"), "left").select("row.*", name)
    came_later = F.col("second_change").eqNullSafe("inserted")
    return rows.select(
        *ops.SALES_COLUMNS,
        F.when(~came_later, F.coalesce("first_change", F.lit("kept"))).alias("first_change"),
        F.coalesce("second_change", F.lit("kept")).alias("second_change"),
    )


class StoredTotals:
    """Product totals beside a sales table, one version per load.

    The first version counts all rows; each later one applies the changes
    of the loads since.
    """

    def __init__(self, table: SalesTable, path: str):
        self.table = table
        self.path = path

    def _sums(self, load: int) -> DataFrame:
        return self.table.spark.read.parquet(f"{self.path}/load={load}")

    def _versions(self) -> list[int]:
        fs, folder = files.file_system(self.table.spark, self.path)
        names = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [p for p in names if fs.exists(self.table.spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted(int(p.getName().removeprefix("load=")) for p in done)

    def refresh(self) -> int:
        """Bring the totals up to the table's last load; returns its number."""
        last, versions = self.table.loads(), self._versions()
        if not versions:
            ops.product_sums(self.table.read()).write.mode("overwrite").parquet(f"{self.path}/load={last}")
        elif versions[-1] < last:
            sums = self._sums(versions[-1])
            for load in range(versions[-1] + 1, last + 1):
                sums = ops.apply_changes(sums, self.table.changes(load))
            sums.write.mode("overwrite").parquet(f"{self.path}/load={last}")
        return last

    def read(self, load: int) -> DataFrame:
        return ops.totals_from_sums(self._sums(load))


def erase_customers(table: SalesTable, closed: DataFrame) -> int:
    """Set name and email of the customers in ``closed`` to null in all their sales.

    Parts that hold none of them, or only erased rows, keep their files; the
    files of all others are replaced.  Erasing again changes nothing.
    """
    rows = table.read().filter("name is not null or email is not null")
    named = rows.join(closed.select("customer_id").distinct(), "customer_id", "left_semi")
    erased = named.withColumn("name", F.lit(None).cast("string")).withColumn("email", F.lit(None).cast("string"))
    return table.upsert(erased)


def _loaded_twice(spark: SparkSession, tables_dir: str, totals: bool = False) -> tuple[SalesTable, StoredTotals]:
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "sales-loads")
    table = SalesTable(spark, f"{root}/table")
    reports = StoredTotals(table, f"{root}/totals")
    table.create(t.sales_snapshot)
    table.upsert(ops.sales_rows(t.shoppers, t.purchase_orders, t.order_lines))
    if totals:
        reports.refresh()
    table.upsert(ops.sales_rows(t.shoppers_later, t.purchase_orders_later, t.order_lines_later))
    return table, reports


def sales_table_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales table from two extracts a month apart, and show what each load did to every row."""
    table, _ = _loaded_twice(spark, tables_dir)
    return load_history(table, 1, 2)


def product_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals after a later extract, updated from its changes alone, beside those before it."""
    _, reports = _loaded_twice(spark, tables_dir, totals=True)
    now = reports.read(reports.refresh())
    before = reports.read(1).select(
        F.col("product_name").alias("before"),
        F.col("total_quantity").alias("previous_quantity"),
        F.col("total_revenue").alias("previous_revenue"),
    )
    return now.join(before, F.col("product_name").eqNullSafe(F.col("before")), "left").drop("before")


def customer_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales table after erasing name and email of accounts that the shop has closed."""
    t = Tables(spark, tables_dir)
    table = SalesTable(spark, work_dir(spark, "sales-erasure"))
    table.create(t.sales_snapshot)
    closed = table.read().select("customer_id").distinct().join(t.shoppers_later, "customer_id", "left_anti")
    erase_customers(table, closed)
    return table.read()


# What the loads leave behind, over views named like the tables.

_INCOMING = """
SELECT DISTINCT c.customer_id, o.order_id, l.item_id, c.name, c.email, c.city,
       timezone('UTC', CAST(o.order_date AS TIMESTAMP)) AS order_date, o.amount, l.product_name, l.quantity
FROM order_lines{0} l
JOIN purchase_orders{0} o ON l.order_id = o.order_id
JOIN shoppers{0} c ON o.customer_id = c.customer_id
"""
_SAME_KEY = "i.customer_id = s.customer_id AND i.order_id = s.order_id AND i.item_id = s.item_id"
_SAME_VALUES = " AND ".join(
    f"i.{c} IS NOT DISTINCT FROM s.{c}" for c in ("name", "email", "city", "order_date", "amount", "product_name", "quantity")
)
_COLUMNS = ", ".join(f"CASE WHEN i.item_id IS NULL THEN s.{c} ELSE i.{c} END AS {c}" for c in ops.SALES_COLUMNS)
_CHANGE = f"""CASE WHEN s.item_id IS NULL THEN 'inserted' WHEN i.item_id IS NULL THEN 'kept'
     WHEN {_SAME_VALUES} THEN 'unchanged' ELSE 'updated' END"""

_LOADS_SQL = f"""
WITH one AS ({_INCOMING.format("")}), two AS ({_INCOMING.format("_later")}),
after_one AS (SELECT {_COLUMNS}, {_CHANGE} AS first_change FROM one i FULL JOIN sales_snapshot s ON {_SAME_KEY}),
after_two AS (SELECT {_COLUMNS}, s.first_change, {_CHANGE} AS second_change FROM two i FULL JOIN after_one s ON {_SAME_KEY})
"""

SALES_TABLE_LOAD_HISTORY_SQL = _LOADS_SQL + "SELECT * FROM after_two"

_TOTALS = """
SELECT product_name, CAST(SUM(quantity) AS BIGINT) AS q, CAST(SUM(CAST(amount AS decimal(28,2))) AS DOUBLE) AS r
FROM {} GROUP BY product_name
"""

PRODUCT_REPORT_REFRESH_SQL = _LOADS_SQL + f"""
SELECT n.product_name, n.q AS total_quantity, n.r AS total_revenue, p.q AS previous_quantity, p.r AS previous_revenue
FROM ({_TOTALS.format("after_two")}) n
LEFT JOIN ({_TOTALS.format("after_one")}) p ON n.product_name IS NOT DISTINCT FROM p.product_name
"""

CUSTOMER_ERASURE_SQL = """
SELECT s.customer_id, s.order_id, s.item_id,
       CASE WHEN c.customer_id IS NOT NULL THEN s.name END AS name,
       CASE WHEN c.customer_id IS NOT NULL THEN s.email END AS email,
       s.city, s.order_date, s.amount, s.product_name, s.quantity
FROM sales_snapshot s LEFT JOIN shoppers_later c ON s.customer_id = c.customer_id
"""
