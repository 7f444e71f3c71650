"""Forecast next month's demand per product by exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.names import normalized_name

# How much a new month counts against all earlier ones; each product gets what would have served it best.
WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.6)


def monthly_quantities(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``product, month, quantity`` of all dated orders; copies of a line count once.

    A product is a normalized name, so that its spellings are forecast together.
    """
    dated = orders.filter("order_date is not null").select("order_id", F.trunc("order_date", "month").alias("month"))
    sold = lines.dropDuplicates(["item_id"]).filter("product_name is not null").select("order_id", "product_name", "quantity")
    spellings = sold.join(dated, "order_id").groupBy("product_name", "month").agg(F.sum("quantity").alias("quantity"))
    return spellings.groupBy(normalized_name(F.col("product_name")).alias("product"), "month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")
    )


def _smoothed(series: Column, weight: float) -> Column:
    """The level after the last month, and how far it was off each month as a forecast made the month before."""
    start = F.struct(F.element_at(series, 1).alias("level"), F.lit(0.0).alias("error"))
    step = lambda s, q: F.struct(
        (s["level"] + weight * (q - s["level"])).alias("level"), (s["error"] + F.pow(q - s["level"], F.lit(2.0))).alias("error")
    )
    later = F.slice(series, F.lit(2), F.greatest(F.size(series) - 1, F.lit(0)))
    return F.aggregate(later, start, step, lambda s: F.struct(
        F.sqrt(s["error"] / F.greatest(F.size(series) - 1, F.lit(1))).alias("error"), F.lit(weight).alias("weight"), s["level"].alias("level")
    ))


def forecast_demand(monthly: DataFrame) -> DataFrame:
    """The quantity of each product in the month after the last one of ``monthly``.

    Months without sales count as zero from a product's first sale on.
    ``typical_error`` is the root of the mean square by which such forecasts
    were off in the product's past; it is 0 with only one month to go by.

    Columns: ``product, month, quantity, typical_error, months``.
    """
    last = monthly.agg(F.max("month")).first()[0]
    to = F.lit(last).cast("date")
    by_month = monthly.groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"))
    months = F.sequence(F.array_min(F.map_keys("sold")), to, F.expr("interval 1 month"))
    series = F.transform(months, lambda m: F.coalesce(F.element_at("sold", m), F.lit(0)).cast("double"))
    rows = by_month.select("product", series.alias("series"))
    best = F.array_min(F.array(*[_smoothed(F.col("series"), w) for w in WEIGHTS]))
    return rows.withColumn("best", best).select(
        "product",
        F.add_months(to, 1).alias("month"),
        F.greatest("best.level", F.lit(0.0)).alias("quantity"),
        F.col("best.error").alias("typical_error"),
        F.size("series").alias("months"),
    )
