"""Customers over time: versions of their data, and whether they come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ["name", "email", "city"]


def apply_extract(history: DataFrame | None, extract: DataFrame, day: dt.date) -> DataFrame:
    """``history`` with the customers as they are in the extract of ``day``.

    A version whose details still hold stays open.  One that changed, or
    whose customer is gone, ends on ``day``; changed and new customers get
    a version from ``day`` on.  Nulls equal nulls.  Applying an extract
    again changes nothing.  Exact copies of a row count once and rows
    without ``customer_id`` are left out.

    Columns: ``customer_id, valid_from, name, email, city, valid_to``.
    """
    current = extract.select("customer_id", *DETAILS).filter("customer_id is not null").distinct()
    starting = current.select(
        "customer_id", F.lit(day).alias("valid_from"), *DETAILS, F.lit(None).cast("date").alias("valid_to")
    )
    if history is None:
        return starting
    now, past = current.alias("now"), history.alias("past")
    same = F.col("now.customer_id") == F.col("past.customer_id")
    for c in DETAILS:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"past.{c}"))
    ended = F.col("past.valid_to").isNull() & F.col("now.customer_id").isNull()
    kept = past.join(now, same, "left").select(
        *[f"past.{c}" for c in ("customer_id", "valid_from", *DETAILS)],
        F.when(ended, F.lit(day)).otherwise(F.col("past.valid_to")).alias("valid_to"),
    )
    opened = history.filter("valid_to is null").alias("past")
    return kept.unionByName(starting.alias("now").join(opened, same, "left_anti"))


def cohort_retention(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first order, how many customers ordered in each later month.

    Orders without a date or a known customer are ignored.

    Columns: ``cohort, months_since, customers, cohort_size, retention``.
    """
    dated = orders.filter("order_date is not null").select("customer_id", F.trunc("order_date", "month").alias("month"))
    months = dated.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = months.join(shoppers.select("customer_id"), "customer_id", "left_semi").select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    )
    counts = active.groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone ordered in the first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))
