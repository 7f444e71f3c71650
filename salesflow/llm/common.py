"""Helpers the corpus operators share: white space, let-bindings, tables on disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import work_dir
from salesflow.sources.tables import table_path

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def remove_characters(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``, in generated code."""
    for ch in characters:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than white space, in order."""
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_RUN)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    An expression used inside a lambda over an array would otherwise be
    evaluated again for every element of that array.
    """
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps read the files, so losing an
    executor costs no recomputation.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def in_file_order(rows: DataFrame) -> DataFrame:
    """``rows``, just read from files that Spark wrote, in the order in which they were written.

    A plain scan takes large files first, whatever their place.
    """
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    placed = rows.select("*", F.struct(number, name, F.col("_metadata.row_index")).alias("written_place"))
    return placed.sort("written_place").drop("written_place")


# A bitmap aggregate holds this many bits in 4 KB.
_BITMAP_BITS = 32768


def _with_possible(rows: DataFrame, key: str, ids: DataFrame, bits: int, how: str) -> DataFrame:
    """``rows`` with ``possible``: false only where ``key`` is surely not in ``ids``.

    ``ids`` has one column.  Its hashes are noted in a table of ``bits``
    bits, which is at most ``bits / 8`` bytes however many ids there are,
    so it can be sent to every executor.
    """
    place = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("long")), F.lit(bits))
    table = ids.select(place.alias("place")).groupBy(F.expr(f"place div {_BITMAP_BITS}").alias("id_page")).agg(
        F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS).alias("id_bits")
    )
    own = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bits))
    byte = F.floor(own % _BITMAP_BITS / 8).cast("int")
    value = F.conv(F.hex(F.substr("id_bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(value / F.pow(F.lit(2), own % 8)) % 2 == 1
    joined = rows.join(F.broadcast(table), F.floor(own / _BITMAP_BITS) == F.col("id_page"), how)
    return joined.withColumn("possible", F.coalesce(is_set, F.lit(False))).drop("id_page", "id_bits")


def rows_with_ids(rows: DataFrame, key: str, ids: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The rows whose ``key`` may be in ``ids``: all that are, and few others.

    A filter to put before a join, so that the join need not shuffle long
    texts it has no use for.  With more than about ``bits`` ids it lets
    everything through.
    """
    return _with_possible(rows, key, ids, bits, "inner").filter("possible").drop("possible")


def text_key(text: str = "text") -> Column:
    """A number that tells rows with one id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def rows_without(docs: DataFrame, dropped: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by ``doc_id`` and ``text_key``.

    Null ids are equal to each other, and so are null and empty texts.  A
    row with the id of a dropped one but another text stays.  Only the few
    rows whose id may be among the dropped ones are shuffled to find out.
    ``docs`` is read twice, so it should come from files.
    """
    marked = _with_possible(docs, "doc_id", dropped.select("doc_id"), bits, "left")
    gone = dropped.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_text"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (text_key() == F.col("gone_text"))
    unsure = marked.filter("possible").join(gone, same, "left_anti")
    return marked.filter("not possible").unionByName(unsure).drop("possible")


def rows_with(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``wanted`` names by ``doc_id`` and ``text_key``."""
    own = wanted.select(F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_text"))
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (text_key() == F.col("wanted_text"))
    return docs.join(own, same, "left_semi")
