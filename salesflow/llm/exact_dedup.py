"""Exact deduplication that stays even when one text fills a third of the table.

Texts are equal when they are identical after deleting white space.  The
full text takes part in every grouping key, so a digest collision never
merges two texts.  Copies are combined in three steps: within each input
task (Spark's map-side aggregation), within salted groups, so that no
task receives a whole group, and across the salts of a group, of which
there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import WHITESPACE, remove_characters, rows_with, rows_without, stored, text_key

# One decimal orders rows by length, then by smallest id: length * 10^20 - id.
# Ids are below 10^19 in magnitude, so both parts can be read back.
_ID_SPAN = "100000000000000000000"


def find_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per document: its group, the group's size and whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Of
    equal texts the row with the most code points in the original text
    stays, then the one with the smallest ``doc_id``.  A null text counts
    as empty; empty texts are equal to one another.  Rows that share a
    ``doc_id`` and a text are one document delivered twice: each counts in
    ``group_size``, and they stay or go together.  A row without ``doc_id``
    stays only if its whole group has none.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    return _with_groups(docs, salts).drop("text_key")


def _with_groups(docs: DataFrame, salts: int) -> DataFrame:
    """The columns of ``find_copies``, and the ``text_key`` of each row."""
    text = F.coalesce("text", F.lit(""))
    content = remove_characters(text, WHITESPACE)
    digest = F.sha2(content, 256)
    rank = F.char_length(text).cast("decimal(10,0)") * F.lit(_ID_SPAN).cast("decimal(21,0)")
    rows = docs.select(
        digest.alias("text_sha256"),
        content.alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
        (rank - F.col("doc_id").cast("decimal(20,0)")).cast("decimal(38,0)").alias("rank"),
    )
    salted = rows.groupBy("text_sha256", "content", "salt").agg(
        F.max("rank").alias("rank"), F.count(F.lit(1)).alias("n")
    )
    # Dealing by digest alone lets the next two groupings share one shuffle.
    groups = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "content")
        .agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
        .groupBy("text_sha256")
        .agg(
            F.count(F.lit(1)).alias("contents"),
            F.max("rank").alias("rank"),
            F.max("group_size").alias("group_size"),
        )
    )
    # Members find their group by digest, which is exact as long as every
    # digest has one content; two contents would stop the job.
    span = F.lit(_ID_SPAN).cast("decimal(21,0)")
    length = F.round(F.col("rank") / span.cast("double")).cast("decimal(10,0)")
    groups = groups.select(
        F.col("text_sha256").alias("group_sha256"),
        F.when(
            F.col("contents") == 1,
            (length * span - F.col("rank")).cast("long"),
        )
        .otherwise(F.raise_error(F.lit("two texts share one SHA-256 digest")).cast("long"))
        .alias("keep_id"),
        "group_size",
    )
    # Written, the groups are a plain join side, and Spark can split hot ones.
    groups = stored(groups, "copy-groups")
    members = docs.select("doc_id", digest.alias("text_sha256"), text_key().alias("text_key"))
    return members.join(groups, F.col("text_sha256") == F.col("group_sha256")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def keep_first_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns.

    A row goes only for its own text, whatever else has its id.  Where all
    rows of a group lack an id, or the one that stays was delivered several
    times, one of them is taken.
    """
    found = _with_groups(docs, salts)
    dropped = stored(found.filter(~F.col("kept")).select("doc_id", "text_key"), "copied-rows")
    # The few rows of which several would stay are taken out, and one of each put back.
    again = found.filter("kept").groupBy("doc_id", "text_sha256").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("text_key").alias("keys")).filter("n > 1")
    again = stored(again.select("doc_id", "text_sha256", F.explode("keys").alias("text_key")), "repeated-rows")
    kept = rows_without(docs, dropped.unionByName(again.drop("text_sha256")))
    if again.isEmpty():
        return kept
    one = rows_with(docs, again).withColumn("copied_content", F.sha2(remove_characters(F.coalesce("text", F.lit("")), WHITESPACE), 256))
    one = one.dropDuplicates(["copied_content"]).drop("copied_content")
    return kept.unionByName(one)
