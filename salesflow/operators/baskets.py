"""Products bought together: which ones share orders, and how closely they are tied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.names import normalized_name
from salesflow.sources.files import saved

# Products of one order that one task pairs with all others of it.
PRODUCTS_PER_TASK = 500


def order_products(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which products each order holds, and the products' names.

    Returns ``order_id, number`` without repeats, and ``number, product``.
    A product is a normalized name; lines without a name or order are left
    out.  Each spelling is normalized once.
    """
    items = lines.filter("order_id is not null and product_name is not null").select("order_id", "product_name").distinct()
    items = saved(items, "basket-items")
    spellings = items.select("product_name").distinct().withColumn("product", normalized_name(F.col("product_name")))
    spellings = saved(spellings.filter("product != ''"), "basket-spellings")
    products = saved(spellings.select("product").distinct().withColumn("number", F.monotonically_increasing_id()), "basket-products")
    numbers = spellings.join(products, "product").select("product_name", "number")
    return items.join(numbers, "product_name").select("order_id", "number").distinct(), products


def shared_orders(items: DataFrame, products_per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """``a, b, together``: in how many orders two products occur, for ``a`` below ``b``.

    ``items`` has ``order_id, number`` without repeats.  An order with many
    products is dealt out to several tasks: each gets a share of them and
    pairs it with all.
    """
    size = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / products_per_task).cast("int").alias("shares"))
    sized = items.join(size, "order_id")
    one = sized.select("order_id", F.col("number").alias("a"), F.pmod(F.xxhash64("number"), F.col("shares")).cast("int").alias("share"))
    other = sized.select("order_id", F.col("number").alias("b"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    pairs = one.join(other, ["order_id", "share"]).filter("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def exact_fraction(part: Column, whole: Column) -> Column:
    """A struct that sorts like ``part / whole`` without rounding, for ``part`` up to ``whole`` below 2^33.

    It holds the fraction's first three digits to the base 2^30, enough to
    tell any two such fractions apart whose wholes are below 2^45.
    """
    digits, rest = [], part
    for i in range(3):
        shifted = rest * F.lit(1 << 30)
        rest = shifted % whole
        digits.append(F.call_function("div", shifted, whole).alias(f"digit{i}"))
    return F.struct(*digits)


def recommend_products(lines: DataFrame, most: int = 5) -> DataFrame:
    """For each product the ``most`` others most closely tied to it by shared orders.

    ``similarity`` is the number of orders that hold both products, over
    those that hold at least one.  Ties go by name.  Products that were
    never bought with another have no row.

    Columns: ``product, rank, recommended, together, similarity``.
    """
    items, products = order_products(lines)
    items = saved(items, "basket-orders")
    orders = saved(items.groupBy("number").agg(F.count(F.lit(1)).alias("orders")).join(products, "number"), "basket-counts")
    pairs = shared_orders(items)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("number"), F.col("b").alias("other"), "together"),
        F.struct(F.col("b").alias("number"), F.col("a").alias("other"), "together"),
    )).alias("p")).select("p.*")
    own = orders.select("number", "product", F.col("orders").alias("own"))
    others = orders.select(F.col("number").alias("other"), F.col("product").alias("recommended"), F.col("orders").alias("others"))
    rated = both.join(own, "number").join(others, "other").withColumn("either", F.col("own") + F.col("others") - F.col("together"))
    closest = Window.partitionBy("product").orderBy(exact_fraction(F.col("together"), F.col("either")).desc(), "recommended")
    return rated.withColumn("rank", F.row_number().over(closest)).filter(F.col("rank") <= most).select(
        "product", "rank", "recommended", "together", (F.col("together") / F.col("either")).alias("similarity")
    )
