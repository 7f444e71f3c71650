"""The sales domain: denormalize, project, aggregate and upsert.

The flat sales table has one row per order line, carrying its order's and
customer's columns, keyed by ``(customer_id, order_id, item_id)``.  All
transforms are DataFrame to DataFrame and compose with ``DataFrame.transform``.

Join plan.  Customers are joined to orders first, then order lines to the
result.  The busy accounts hold a large share of all orders, so the shuffle
on ``customer_id`` is the skewed one; doing it on the orders table (smaller
than the lines) keeps the skewed exchange small, and adaptive execution
splits oversized partitions (``spark.sql.adaptive.skewJoin.enabled``).
Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.money import joined_money, money_parts, money_sum
from salesflow.functions.timefmt import midnight_timestamp
from salesflow.schemas import SALES_KEY, SALES_VALUES

SALES_COLUMNS = SALES_KEY + SALES_VALUES


def customer_orders(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of customers and orders on ``customer_id``.

    Orders with a null or unknown customer and customers without orders
    drop out.  Columns: customer_id, name, email, city, order_id,
    order_date, amount.
    """
    customers = shoppers.select("customer_id", "name", "email", "city")
    o = orders.select("order_id", "customer_id", "order_date", "amount")
    return customers.join(o, "customer_id", "inner").select(
        "customer_id", "name", "email", "city", "order_id", "order_date", "amount"
    )


def sales_rows(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Flat sales rows: every order line with its order and customer.

    Inner joins on ``order_id`` and the order's ``customer_id``; lines of
    unknown orders, orders of unknown customers and null keys drop out.
    Repeated line rows each give a row (a multiset).  ``order_date``
    becomes the instant of midnight of the order's date in ``zone``, as a
    database loader in that zone stores it.
    """
    co = customer_orders(shoppers, orders)
    joined = lines.select("item_id", "order_id", "product_name", "quantity").join(
        co, "order_id", "inner"
    )
    return joined.select(
        "customer_id",
        "order_id",
        "item_id",
        "name",
        "email",
        "city",
        midnight_timestamp("order_date", zone).alias("order_date"),
        "amount",
        "product_name",
        "quantity",
    )


def sales_keys(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The sales keys the current source tables produce, one row per key."""
    valid_orders = orders.select("order_id", "customer_id").join(
        shoppers.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        lines.select("item_id", "order_id")
        .join(valid_orders, "order_id", "inner")
        .select(*SALES_KEY)
        .distinct()
    )


def incoming_sales(
    shoppers: DataFrame, orders: DataFrame, lines: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Sales rows with one row per key: copies of a line row are identical.

    ``dropDuplicates`` on the key plans a partial aggregate before the
    shuffle, so the map side already collapses copies.
    """
    return sales_rows(shoppers, orders, lines, zone).dropDuplicates(SALES_KEY)


def sales_extract(sales: DataFrame) -> DataFrame:
    """The five-column extract: item_id dropped, rows that become equal all kept."""
    return sales.select("customer_id", "order_id", "amount", "product_name", "quantity")


def product_totals(sales: DataFrame) -> DataFrame:
    """Total quantity and revenue per exact product name; null names form a group.

    Revenue sums the order's amount over the product's rows, so an order
    counts once for every matching line: the established definition of
    per-product revenue, kept on purpose (``product_order_revenue`` counts
    each order once).  Nulls are skipped and an all-null
    group sums to null.  Aggregation is partial before the shuffle, so a
    product holding a large share of the rows costs one row per map task.
    """
    return sales.groupBy("product_name").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum("amount").alias("total_revenue"),
    )


def upsert(current: DataFrame, incoming: DataFrame, keys: list[str] = SALES_KEY) -> DataFrame:
    """Keyed upsert: incoming rows replace stored rows with the same key.

    Stored rows whose key is not incoming stay (deletes never propagate).
    ``incoming`` must hold each key at most once and no null key part;
    check with :func:`key_violations` first.  The anti join and union are
    one shuffle on the key per side; running the upsert again with the same
    incoming rows returns the same table.
    """
    columns = current.columns
    kept = current.join(incoming.select(*keys), keys, "left_anti")
    return kept.select(*columns).unionByName(incoming.select(*columns))


def key_violations(rows: DataFrame, keys: list[str] = SALES_KEY) -> DataFrame:
    """Keys that occur more than once, with their number of rows as ``copies``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _any_null(keys: list[str]) -> Column:
    cond: Column | None = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def check_unique_keys(rows: DataFrame, keys: list[str] = SALES_KEY) -> None:
    """Refuse rows whose keys repeat or have null parts, before a keyed write.

    One aggregate job: the key groups are counted with a partial aggregate,
    only the violation counts reach the driver.
    """
    null_cond = _any_null(keys)
    stats = (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.sum(F.when(null_cond, F.col("n")).otherwise(0)).alias("null_keys"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        )
        .first()
    )
    null_keys = (stats["null_keys"] or 0) if stats else 0
    repeated = (stats["repeated_keys"] or 0) if stats else 0
    if null_keys or repeated:
        raise ValueError(
            f"incoming rows violate key {keys}: {null_keys} rows with a null key part, "
            f"{repeated} keys occurring more than once"
        )


def upsert_changes(
    current: DataFrame, incoming: DataFrame, keys: list[str] = SALES_KEY
) -> DataFrame:
    """Classify every key of the merged table.

    ``inserted``: only incoming; ``kept``: only stored; ``unchanged``: in
    both with all other columns equal (null equals null); ``updated``:
    otherwise.  One full outer join on the key.
    """
    values = [c for c in current.columns if c not in keys]
    cur = current.select(*keys, F.struct(*values).alias("_cur"))
    inc = incoming.select(*keys, F.struct(*values).alias("_inc"))
    joined = cur.join(inc, keys, "full_outer")
    change = (
        F.when(F.col("_cur").isNull(), F.lit("inserted"))
        .when(F.col("_inc").isNull(), F.lit("kept"))
        .when(F.col("_cur").eqNullSafe(F.col("_inc")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(*keys, change.alias("change"))


def stale_rows(stored: DataFrame, current_keys: DataFrame, keys: list[str] = SALES_KEY) -> DataFrame:
    """Stored rows whose key the source tables no longer produce."""
    return stored.join(current_keys.select(*keys), keys, "left_anti")


def join_rejects(shoppers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines the sales joins drop, one row per item_id, with the reason.

    Reasons, first that applies: ``null order_id``, ``unknown order``,
    ``null customer_id``, ``unknown customer``.  Left outer joins keep the
    lines so that each can be classified; copies of a line collapse.
    """
    l = lines.select("item_id", "order_id").dropDuplicates(["item_id"])
    o = orders.select("order_id", F.col("customer_id"), F.lit(True).alias("_order"))
    c = shoppers.select("customer_id", F.lit(True).alias("_customer"))
    # Busy customers have few orders next to their lines, so lines never move by customer.
    joined = l.join(o.join(c, "customer_id", "left_outer"), "order_id", "left_outer")
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null order_id"))
        .when(F.col("_order").isNull(), F.lit("unknown order"))
        .when(F.col("customer_id").isNull(), F.lit("null customer_id"))
        .when(F.col("_customer").isNull(), F.lit("unknown customer"))
    )
    return (
        joined.select("item_id", "order_id", "customer_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Sums of product totals that can be taken back again, with their numbers of non-null values.
_SUMS = ["rows", "quantities", "quantity", "whole_amounts", "cents", "other_amounts", "others"]


def product_sums(sales: DataFrame, sign: Column | None = None) -> DataFrame:
    """Per exact product name the sums behind ``product_totals``, kept so that rows can be taken off.

    ``sign`` is 1 for rows to add and -1 for rows to take off.
    """
    sign = F.lit(1) if sign is None else sign
    cents, others = money_parts("amount")
    count = lambda c: F.sum(F.when(c.isNotNull(), sign).otherwise(0))
    return sales.groupBy("product_name").agg(
        F.sum(sign).alias("rows"),
        count(F.col("quantity")).alias("quantities"),
        F.sum(F.coalesce(F.col("quantity") * sign, F.lit(0))).alias("quantity"),
        count(cents).alias("whole_amounts"),
        F.sum(F.coalesce(cents * sign, F.lit(0))).cast("decimal(38,2)").alias("cents"),
        count(others).alias("other_amounts"),
        F.sum(F.coalesce(others * sign, F.lit(0.0))).alias("others"),
    )


def apply_changes(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """``product_sums`` brought up to date by the changes of a load, without its unchanged rows.

    ``changes`` has the reported columns of each changed row as ``old`` and
    ``new``, null where there was or is none.  A product whose last row
    went has no sums any more.
    """
    rows = changes.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")),
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
    )).alias("c")).filter("c.row is not null").select("c.sign", "c.row.*")
    both = sums.unionByName(product_sums(rows, F.col("sign")))
    added = both.groupBy("product_name").agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in _SUMS])
    return added.filter("rows > 0")


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """The totals of ``product_totals``: sums of no values are null."""
    cents = F.when(F.col("whole_amounts") > 0, F.col("cents"))
    others = F.when(F.col("other_amounts") > 0, F.col("others"))
    return sums.select(
        "product_name",
        F.when(F.col("quantities") > 0, F.col("quantity")).alias("total_quantity"),
        joined_money(cents, others).alias("total_revenue"),
    )
