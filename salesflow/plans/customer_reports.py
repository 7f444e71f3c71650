"""Reports on customers over time, from the shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators.customers import apply_extract, cohort_retention
from salesflow.operators.identities import persons
from salesflow.sources.tables import Tables


def customer_history(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = dt.date(2026, 1, 1),
    second_day: dt.date = dt.date(2026, 2, 1),
) -> DataFrame:
    """Versions of every customer across two extracts, to read past sales by the city of their time."""
    t = Tables(spark, tables_dir)
    return apply_extract(apply_extract(None, t.shoppers, first_day), t.shoppers_later, second_day)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers keep ordering in the months after their first order."""
    t = Tables(spark, tables_dir)
    return cohort_retention(t.shoppers, t.purchase_orders)


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every account, by the addresses that accounts of either extract share."""
    t = Tables(spark, tables_dir)
    columns = ["customer_id", "email"]
    return persons(t.shoppers.select(*columns).unionByName(t.shoppers_later.select(*columns)))
