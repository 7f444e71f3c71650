"""Reports over the shop tables: customers, orders, order lines and the sales table.

Each report is a function of ``(spark, tables_dir)`` returning a lazy
DataFrame.  Where a report's result can be stated in SQL, a ``*_SQL``
constant beside it gives that statement over views named like the tables;
the tests compare the two.

Plans aggregate before they join wherever the join key is skewed (a few
accounts place a large share of all orders): the partial aggregate
collapses each hot key to one row per map task, so the following join and
its shuffle see at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.money import MONEY_DECIMAL, joined_money, money_parts, money_sum
from salesflow.functions.names import normalized_name
from salesflow.functions.timefmt import local_date
from salesflow.operators import sales as ops
from salesflow.operators.baskets import recommend_products
from salesflow.operators.forecast import forecast_demand, monthly_quantities
from salesflow.sources.tables import Tables

# Sales rows: lines joined to orders and to the orders' customers.
_SALES_FROM = """
FROM order_lines l
JOIN purchase_orders o ON l.order_id = o.order_id
JOIN shoppers c ON o.customer_id = c.customer_id
"""


def _sales(t: Tables) -> DataFrame:
    return ops.sales_rows(t.shoppers, t.purchase_orders, t.order_lines)


def _valid_lines(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Order lines whose order has a known customer, with the order's columns.

    For reports that need no customer column, a semi join on the customer
    key keeps the shoppers side to its key column.
    """
    orders = t.purchase_orders.join(
        t.shoppers.select("customer_id"), "customer_id", "left_semi"
    )
    return (t.order_lines if lines is None else lines).join(orders, "order_id", "inner")


# Lines that one task joins and makes distinct in memory.
LINES_PER_TASK = 1_000_000


def _spread_by_order(lines: DataFrame) -> DataFrame:
    """``lines`` in as many partitions by order as keep a task's memory the same for any number of lines."""
    known = lines.filter("order_id is not null")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return known.repartition(max(tasks, -(-lines.count() // LINES_PER_TASK)), "order_id")


# ---------------------------------------------------------------- joins


def customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order whose customer exists, with the customer's columns."""
    t = Tables(spark, tables_dir)
    return ops.customer_orders(t.shoppers, t.purchase_orders)


CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.name, c.email, c.city, o.order_id, o.order_date, o.amount
FROM shoppers c JOIN purchase_orders o ON c.customer_id = o.customer_id
"""


def sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat sales rows: every order line with its order and customer, copies kept."""
    return _sales(Tables(spark, tables_dir))


SALES_ROWS_SQL = (
    """
SELECT c.customer_id, o.order_id, l.item_id, c.name, c.email, c.city,
       timezone('UTC', CAST(o.order_date AS TIMESTAMP)) AS order_date,
       o.amount, l.product_name, l.quantity
"""
    + _SALES_FROM
)


# ---------------------------------------------------------- product totals


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity and revenue per product over the sales rows.

    Revenue counts an order's amount once per matching line.
    """
    t = Tables(spark, tables_dir)
    return ops.product_totals(_valid_lines(t))


PRODUCT_TOTALS_SQL = (
    f"""
SELECT l.product_name,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(o.amount AS {MONEY_DECIMAL})) AS DOUBLE) AS total_revenue
"""
    + _SALES_FROM
    + "GROUP BY l.product_name"
)


def product_totals_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue per (customer city, product) over the sales rows."""
    sales = _sales(Tables(spark, tables_dir))
    return sales.groupBy("city", "product_name").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("amount").alias("total_revenue"),
    )


PRODUCT_TOTALS_BY_CITY_SQL = (
    f"""
SELECT c.city, l.product_name,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(o.amount AS {MONEY_DECIMAL})) AS DOUBLE) AS total_revenue
"""
    + _SALES_FROM
    + "GROUP BY c.city, l.product_name"
)


def monthly_product_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold per product and calendar month of the order date."""
    rows = _valid_lines(Tables(spark, tables_dir))
    return rows.groupBy(
        F.trunc("order_date", "month").alias("month"), "product_name"
    ).agg(F.sum("quantity").alias("total_quantity"))


MONTHLY_PRODUCT_QUANTITY_SQL = (
    """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, l.product_name,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
"""
    + _SALES_FROM
    + "GROUP BY 1, 2"
)


def top_products_by_quantity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest total quantity, ranked 1 to ``k``.

    Ties are broken by product name in code-point order.  ``orderBy`` plus
    ``limit`` plans a distributed top-k: each partition keeps its best
    ``k`` rows and only those meet in one task.
    """
    rows = _valid_lines(Tables(spark, tables_dir))
    totals = (
        rows.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("total_quantity"))
        .where(F.col("total_quantity").isNotNull())
    )
    top = totals.orderBy(F.desc("total_quantity"), F.asc("product_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("product_name")))
    return top.select(rank.cast("int").alias("rank"), "product_name", "total_quantity")


TOP_PRODUCTS_BY_QUANTITY_SQL = (
    """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_name ASC) AS INTEGER) AS rank,
       product_name, total_quantity
FROM (
  SELECT l.product_name, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
"""
    + _SALES_FROM
    + """
  WHERE l.product_name IS NOT NULL
  GROUP BY l.product_name
) t
WHERE total_quantity IS NOT NULL
ORDER BY total_quantity DESC, product_name ASC
LIMIT 10
"""
)


def product_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: orders containing it, and their amounts counted once per order.

    Distinct (product, order) pairs are formed first, where the lines lie
    after their join by order, which spreads even the busiest product.  They
    are then summed per product with a partial aggregate.
    """
    t = Tables(spark, tables_dir)
    rows = _valid_lines(t, _spread_by_order(t.order_lines))
    pairs = rows.select("product_name", "order_id", "amount").dropDuplicates(
        ["product_name", "order_id"]
    )
    return pairs.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("order_revenue")
    )


PRODUCT_ORDER_REVENUE_SQL = (
    f"""
SELECT product_name, COUNT(*) AS orders,
       CAST(SUM(CAST(amount AS {MONEY_DECIMAL})) AS DOUBLE) AS order_revenue
FROM (
  SELECT DISTINCT l.product_name, o.order_id, o.amount
"""
    + _SALES_FROM
    + """
) t
GROUP BY product_name
"""
)


def approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog sketch, about 1% error).

    The sketch is built per partition and merged, so the busiest product
    costs one fixed-size sketch per map task.  Small groups are exact.
    """
    rows = _valid_lines(Tables(spark, tables_dir))
    return rows.groupBy("product_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(14))).alias("customers")
    )


# ------------------------------------------------------- orders and customers


def _orders_per_customer(t: Tables) -> DataFrame:
    """One row per customer id of the orders: count, amount as sums of whole cents and of others, dates."""
    cents, others = money_parts("amount")
    return (
        t.purchase_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(cents).alias("cents"),
            F.sum(others).alias("others"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer with orders: order count, total amount, first and last order date."""
    t = Tables(spark, tables_dir)
    per_customer = _orders_per_customer(t).join(
        t.shoppers.select("customer_id"), "customer_id", "left_semi"
    )
    return per_customer.select(
        "customer_id",
        "orders",
        joined_money(F.col("cents"), F.col("others")).alias("amount_total"),
        "first_order",
        "last_order",
    )


CUSTOMER_REVENUE_SQL = f"""
SELECT o.customer_id, COUNT(*) AS orders,
       CAST(SUM(CAST(o.amount AS {MONEY_DECIMAL})) AS DOUBLE) AS amount_total,
       MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM purchase_orders o
WHERE o.customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY o.customer_id
"""


def city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city as stored: customers with orders, orders, and total order amount."""
    t = Tables(spark, tables_dir)
    per_customer = _orders_per_customer(t).join(
        t.shoppers.select("customer_id", "city"), "customer_id", "inner"
    )
    return per_customer.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        joined_money(F.sum("cents"), F.sum("others")).alias("amount_total"),
    )


CITY_REVENUE_SQL = f"""
SELECT c.city, COUNT(DISTINCT c.customer_id) AS customers, COUNT(*) AS orders,
       CAST(SUM(CAST(o.amount AS {MONEY_DECIMAL})) AS DOUBLE) AS amount_total
FROM purchase_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.city
"""


def daily_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and total amount per order date; null dates form one group."""
    orders = Tables(spark, tables_dir).purchase_orders
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("amount_total")
    )


DAILY_ORDER_TOTALS_SQL = f"""
SELECT order_date, COUNT(*) AS orders,
       CAST(SUM(CAST(amount AS {MONEY_DECIMAL})) AS DOUBLE) AS amount_total
FROM purchase_orders GROUP BY order_date
"""


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts.

    ``percentile_approx`` with accuracy 10000 keeps the rank error under
    n/10000; its sketches merge like partial aggregates.
    """
    orders = Tables(spark, tables_dir).purchase_orders
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return orders.where(F.col("amount").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def order_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders by their count of distinct line item ids (0 for none)."""
    t = Tables(spark, tables_dir)
    per_order = (
        t.order_lines.where(F.col("order_id").isNotNull())
        .select("order_id", "item_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    sizes = t.purchase_orders.select("order_id").join(per_order, "order_id", "left_outer")
    return (
        sizes.select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


ORDER_SIZE_HISTOGRAM_SQL = """
SELECT lines, COUNT(*) AS orders FROM (
  SELECT o.order_id, CAST(COALESCE(n.lines, 0) AS BIGINT) AS lines
  FROM purchase_orders o
  LEFT JOIN (SELECT order_id, COUNT(DISTINCT item_id) AS lines FROM order_lines
             WHERE order_id IS NOT NULL GROUP BY order_id) n
  ON o.order_id = n.order_id
) t GROUP BY lines
"""


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that no order line refers to."""
    t = Tables(spark, tables_dir)
    referenced = t.order_lines.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return t.purchase_orders.join(referenced, "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o.* FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no order.

    The orders' customer ids are made distinct first, so the busy accounts
    reach the anti join as one row each.
    """
    t = Tables(spark, tables_dir)
    ordering = (
        t.purchase_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("customer_id")
    )
    return t.shoppers.join(ordering, "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.* FROM shoppers c
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_id = c.customer_id)
"""


# ------------------------------------------------------------ sales table


def sales_rows_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct orders per customer of the stored sales table."""
    snap = Tables(spark, tables_dir).sales_snapshot
    per_order = snap.groupBy("customer_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("customer_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("orders")
    )


SALES_ROWS_PER_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders
FROM sales_snapshot GROUP BY customer_id
"""


def sales_order_day(spark: SparkSession, tables_dir: str, offset: str = "+05:30") -> DataFrame:
    """Calendar order date of each stored row, read at the loader's offset."""
    snap = Tables(spark, tables_dir).sales_snapshot
    return snap.select(
        "customer_id", "order_id", "item_id", local_date("order_date", offset).alias("order_day")
    )


SALES_ORDER_DAY_SQL = """
SELECT customer_id, order_id, item_id,
       CAST(timezone('UTC', order_date) + INTERVAL 330 MINUTE AS DATE) AS order_day
FROM sales_snapshot
"""


def sales_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys occurring in more than one incoming sales row, with their row count."""
    return ops.key_violations(_sales(Tables(spark, tables_dir)).select(*ops.SALES_KEY))


SALES_KEY_VIOLATIONS_SQL = (
    """
SELECT c.customer_id, o.order_id, l.item_id, COUNT(*) AS copies
"""
    + _SALES_FROM
    + "GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"
)


def sales_join_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines the sales joins drop, with the first reason that applies."""
    t = Tables(spark, tables_dir)
    return ops.join_rejects(t.shoppers, t.purchase_orders, t.order_lines)


SALES_JOIN_REJECTS_SQL = """
SELECT item_id, order_id, customer_id, reason FROM (
  SELECT l.item_id, l.order_id, o.customer_id,
         CASE WHEN l.order_id IS NULL THEN 'null order_id'
              WHEN o.order_id IS NULL THEN 'unknown order'
              WHEN o.customer_id IS NULL THEN 'null customer_id'
              WHEN c.customer_id IS NULL THEN 'unknown customer' END AS reason
  FROM (SELECT DISTINCT item_id, order_id FROM order_lines) l
  LEFT JOIN purchase_orders o ON l.order_id = o.order_id
  LEFT JOIN shoppers c ON o.customer_id = c.customer_id
) t WHERE reason IS NOT NULL
"""


def sales_stale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales rows whose key the source tables no longer produce."""
    t = Tables(spark, tables_dir)
    current = ops.sales_keys(t.shoppers, t.purchase_orders, t.order_lines)
    stale = ops.stale_rows(t.sales_snapshot, current)
    return stale.select("customer_id", "order_id", "item_id", "product_name", "quantity")


SALES_STALE_ROWS_SQL = (
    """
SELECT s.customer_id, s.order_id, s.item_id, s.product_name, s.quantity
FROM sales_snapshot s
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT c.customer_id, o.order_id, l.item_id """
    + _SALES_FROM
    + """) k
  WHERE k.customer_id = s.customer_id AND k.order_id = s.order_id AND k.item_id = s.item_id)
"""
)


def sales_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each merged key as inserted, updated, unchanged or kept."""
    t = Tables(spark, tables_dir)
    incoming = ops.incoming_sales(t.shoppers, t.purchase_orders, t.order_lines)
    return ops.upsert_changes(t.sales_snapshot, incoming)


SALES_UPSERT_CHANGES_SQL = (
    """
WITH inc AS (
  SELECT DISTINCT c.customer_id, o.order_id, l.item_id, c.name, c.email, c.city,
         timezone('UTC', CAST(o.order_date AS TIMESTAMP)) AS order_date,
         o.amount, l.product_name, l.quantity
"""
    + _SALES_FROM
    + """
)
SELECT COALESCE(i.customer_id, s.customer_id) AS customer_id,
       COALESCE(i.order_id, s.order_id) AS order_id,
       COALESCE(i.item_id, s.item_id) AS item_id,
       CASE WHEN s.customer_id IS NULL THEN 'inserted'
            WHEN i.customer_id IS NULL THEN 'kept'
            WHEN i.name IS NOT DISTINCT FROM s.name AND i.email IS NOT DISTINCT FROM s.email
             AND i.city IS NOT DISTINCT FROM s.city AND i.order_date IS NOT DISTINCT FROM s.order_date
             AND i.amount IS NOT DISTINCT FROM s.amount
             AND i.product_name IS NOT DISTINCT FROM s.product_name
             AND i.quantity IS NOT DISTINCT FROM s.quantity THEN 'unchanged'
            ELSE 'updated' END AS change
FROM inc i FULL OUTER JOIN sales_snapshot s
  ON i.customer_id = s.customer_id AND i.order_id = s.order_id AND i.item_id = s.item_id
"""
)


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized product names reached by more than one raw spelling.

    Rows are counted per raw name first (a partial aggregate, so the most
    common product costs one row per map task); only the distinct names
    go through normalization and the second grouping.
    """
    lines = Tables(spark, tables_dir).order_lines
    per_name = (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_name.select(normalized_name(F.col("product_name")).alias("normalized"), "rows")
        .groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.col("spellings") > 1)
    )


def totals_by_normalized_name(sales: DataFrame) -> DataFrame:
    """Exact-name product totals beside those of all spellings of the name.

    Only one row per exact name is normalized and grouped again.
    """
    exact = ops.product_totals(sales).withColumn("normalized_name", normalized_name(F.col("product_name")))
    together = exact.groupBy(F.col("normalized_name").alias("n")).agg(
        F.sum("total_quantity").alias("normalized_quantity"),
        money_sum("total_revenue").alias("normalized_revenue"),
        F.count(F.lit(1)).alias("spellings"),
    )
    return exact.join(together, F.col("normalized_name").eqNullSafe(F.col("n"))).drop("n")


def product_report_by_normalized_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What spelling variants split: product totals by exact and by normalized name."""
    return totals_by_normalized_name(Tables(spark, tables_dir).sales_snapshot)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five products most closely tied to each product by being bought in the same orders."""
    return recommend_products(Tables(spark, tables_dir).order_lines)


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity of each product to expect in the coming month."""
    t = Tables(spark, tables_dir)
    return forecast_demand(monthly_quantities(t.purchase_orders, t.order_lines))
