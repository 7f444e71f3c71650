"""Find the accounts that belong to one person by the addresses they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.sources.files import saved


def usable_address(email: str = "email"):
    """The address trimmed of Unicode white space and lower-cased; null unless it is one ``@`` between other characters."""
    address = F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))
    return F.when(address.rlike(r"^[^@]+@[^@]+$"), address)


def _towards_least(links: DataFrame) -> DataFrame:
    """Per node the least of itself and its neighbours: ``a, least``."""
    return links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, least`` for all nodes of ``links`` (``a, b``): the smallest node reachable from each.

    Nodes hand their neighbours on to the least one they know, first all
    greater neighbours, then all smaller ones, until every group is a star
    around its smallest node.  That takes a number of rounds that grows with
    the logarithm of the longest chain.  Each round is written to the shared
    work folder.
    """
    links = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upper = both.join(_towards_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        upper = saved(upper.distinct(), "links")
        least = _towards_least(upper)
        lower = upper.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = saved(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("least")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct()
            )
        links = after


def persons(accounts: DataFrame) -> DataFrame:
    """One row per account with its person: ``customer_id, person_id, accounts``.

    ``accounts`` has ``customer_id`` and ``email`` and may name an account
    several times, with other addresses.  Accounts are one person's if they
    share an address, directly or through others.  ``person_id`` is the
    smallest id among them and ``accounts`` their number.  Rows without an
    id are left out; unusable addresses link nothing.
    """
    rows = saved(accounts.filter("customer_id is not null").select("customer_id", usable_address().alias("address")).distinct(), "addresses")
    known = rows.filter("address is not null")
    # An address ties each of its accounts to the first one only, however many there are.
    first = known.groupBy("address").agg(F.min("customer_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = linked_groups(known.join(first, "address").select(F.col("customer_id").alias("a"), "b"))
    person = F.coalesce("least", "customer_id")
    found = rows.select("customer_id").distinct().join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", person.alias("person_id")
    )
    return found.join(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id").select(
        "customer_id", "person_id", "accounts"
    )
