"""Read the shop tables from a folder of Parquet files, with declared schemas.

A folder holds one ``<name>.parquet`` file or directory per table.  Reads
are lazy: Catalyst prunes unused columns and pushes filters into the
Parquet scan, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every file of it arrives as input.

    A glob over the table path lets the file stream source watch a single
    file as well as a directory of part files.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_table_stream(self.spark, self.dir, name, max_files_per_trigger)
