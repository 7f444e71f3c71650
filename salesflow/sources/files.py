"""File sinks and sources of the batch chain: Parquet extract, JSON report,
Avro archive and text lines, all on any Hadoop file system URI.

Reads always take a declared schema, so a round trip keeps its types.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from salesflow import schemas
from salesflow.session import work_dir

# Spark's Avro file format, addressed by class name so that it resolves
# whether or not the short name "avro" is registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as an object of it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder, for jobs that use it several times."""
    path = work_dir(df.sparkSession, purpose)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


# Output directories one write task creates, for writes partitioned by a
# high-cardinality column: file creation, not bytes, bounds such tasks.
DIRS_PER_TASK = 256
# Arrow creates a directory so fast that starting a Python task counts for more.
DIRS_PER_ARROW_TASK = 2048


def write_parallelism(df: DataFrame, partition_cols: list[str] | None = None, dirs_per_task: int = DIRS_PER_TASK) -> int:
    """Tasks for a write that creates many files.

    At least every core of the cluster: adaptive execution merges small
    shuffle partitions by bytes, which would leave one task creating every
    file.  With partition columns, also one task per ``dirs_per_task``
    output directories, from a HyperLogLog estimate of their number.  The
    estimate is one extra job over the input narrowed to the partition
    columns; pass ``num_partitions`` to ``write_extract`` to skip it.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = max(spark.sparkContext.defaultParallelism, shuffle)
    if partition_cols:
        dirs = df.agg(F.approx_count_distinct(F.struct(*partition_cols)).alias("d")).first()["d"]
        n = max(n, -(-int(dirs or 0) // dirs_per_task))
    return n


def write_extract(
    extract: DataFrame,
    path: str,
    partition_cols: list[str] | None = None,
    replace: str = "all",
    num_partitions: int | None = None,
) -> None:
    """Write the sales extract as Parquet, one directory per partition value.

    ``replace="all"`` replaces the whole dataset (static overwrite), so a
    customer absent from this run loses its directory; ``replace="present"``
    replaces only the directories of values present in ``extract``
    (dynamic overwrite) and leaves the others untouched.

    Rows are range-partitioned on the partition columns plus ``order_id``
    before the write: a customer holding a large share of the rows is split
    over several tasks (several files in its directory) instead of landing
    in one task, and small customers share a task.

    Hadoop's local file system starts several processes for every file it
    creates, which takes far longer than writing a customer's rows.  Full
    exports to it are written by Arrow; refreshes go without its checksum
    files, which halves the processes.
    """
    cols = partition_cols or schemas.EXTRACT_PARTITION
    mode = {"all": "static", "present": "dynamic"}[replace]
    order = cols + [c for c in ("order_id",) if c in extract.columns and c not in cols]
    fs, target = file_system(extract.sparkSession, path)
    local = fs.getUri().getScheme() == "file"
    by_arrow = local and replace == "all" and len(cols) == 1 and isinstance(extract.schema[cols[0]].dataType, T.IntegralType)
    n = num_partitions or write_parallelism(extract, cols, DIRS_PER_ARROW_TASK if by_arrow else DIRS_PER_TASK)
    rows = extract.repartitionByRange(n, *order)
    if by_arrow:
        _write_local_directories(rows, cols[0], path, fs.makeQualified(target).toUri().getPath())
        return
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*cols)
    if local:
        writer = writer.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option(
            "fs.file.impl.disable.cache", "true"
        )
    writer.parquet(path)


def _write_local_directories(rows: DataFrame, column: str, path: str, folder: str) -> None:
    """Replace the dataset at ``path`` by ``rows``, one directory per value of ``column``.

    ``folder`` is ``path`` on the local file system.  A task writes to a
    folder of its own and then moves its directories into place, under file
    names that a repeated task uses again.  If the job fails, the dataset is
    left empty, as after a failed overwrite by Spark.
    """
    empty = rows.limit(0).write.partitionBy(column).option("partitionOverwriteMode", "static")

    def clear():
        empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(path)

    def write(batches):
        own = tempfile.mkdtemp(prefix="_task-", dir=folder)
        file = f"part-{TaskContext.get().partitionId():05d}.parquet"
        current, writer, stream = None, None, None
        for batch in batches:
            runs = pc.run_end_encode(batch.column("_directory"))
            table = pa.Table.from_batches([batch]).drop_columns(["_directory"])
            start = 0
            for end, directory in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if directory != current:
                    if writer:
                        writer.close()
                        stream.close()
                    os.mkdir(f"{own}/{directory}")
                    # A small file is written at once, not piece by piece.
                    stream = pa.output_stream(f"{own}/{directory}/{file}", compression=None, buffer_size=1 << 20)
                    current, writer = directory, pq.ParquetWriter(stream, table.schema)
                writer.write_table(table.slice(start, end - start))
                start = end
        if writer:
            writer.close()
            stream.close()
        written = os.listdir(own)
        for directory in written:
            try:
                os.rename(f"{own}/{directory}", f"{folder}/{directory}")
            except OSError:  # it holds files of other tasks, or of an earlier attempt
                os.replace(f"{own}/{directory}/{file}", f"{folder}/{directory}/{file}")
        shutil.rmtree(own)
        yield pa.record_batch({"directories": pa.array([len(written)], pa.int64())})

    value = F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    named = rows.withColumn("_directory", F.concat(F.lit(f"{column}="), value)).drop(column)
    clear()
    try:
        named.sortWithinPartitions("_directory").mapInArrow(write, "directories long").agg(F.sum("directories")).collect()
    except Exception:
        clear()
        raise
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").mode("append").parquet(path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract with its declared schema; customer_id stays BIGINT.

    A filter on ``customer_id`` prunes directories, so a one-customer read
    lists and opens only that customer's files.
    """
    df = spark.read.schema(schemas.SALES_EXTRACT).parquet(path)
    return df.select(*schemas.SALES_EXTRACT.fieldNames())


def read_whole_extract(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the extract, for jobs that select no customers.

    With a directory per customer, Spark's partition discovery takes time
    with the square of their number, and opening a Parquet file takes Spark
    far longer than a customer's few rows.  This read only lists the files
    and decodes each by Arrow; ``customer_id`` comes from the path.  A filter
    on it prunes nothing.

    Hadoop's local file system also takes longer to list and open a file than
    Arrow to decode it, so tasks list and open local files themselves.
    """
    stored = T.StructType([f for f in schemas.SALES_EXTRACT if f.name not in schemas.EXTRACT_PARTITION])
    arrow_schema = to_arrow_schema(stored)
    # Spark plans a task for every few files; a few tasks per core are enough.
    tasks = 8 * spark.sparkContext.defaultParallelism
    fs, folder = file_system(spark, path)
    local = fs.getUri().getScheme() == "file"
    if local:
        found = _local_files(spark, fs.makeQualified(folder).toUri().getPath(), tasks)
    else:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).coalesce(tasks)
    customer = F.regexp_extract("path", "/customer_id=([^/]*)/[^/]*$", 1).try_cast("bigint")

    def joined(customers, tables):
        rows = pa.concat_tables(tables)
        ids = pa.array(customers, pa.int64()).take(pa.array(np.repeat(np.arange(len(tables)), [t.num_rows for t in tables])))
        return rows.add_column(0, "customer_id", ids).combine_chunks().to_batches()

    def decode(batches):
        customers, tables, n = [], [], 0
        for batch in batches:
            for customer_id, file in zip(batch.column(0).to_pylist(), batch.column(1)):
                source = file.as_py() if local else pa.BufferReader(file.as_buffer())
                with pq.ParquetFile(source) as parquet:
                    rows = parquet.read(arrow_schema.names, use_threads=False)
                customers.append(customer_id)
                tables.append(rows if rows.schema.equals(arrow_schema) else rows.cast(arrow_schema))
                n += rows.num_rows
                if n >= 50_000:
                    yield from joined(customers, tables)
                    customers, tables, n = [], [], 0
        if tables:
            yield from joined(customers, tables)

    return found.select(customer.alias("customer_id"), "path" if local else "content").mapInArrow(decode, schemas.SALES_EXTRACT)


def _local_files(spark: SparkSession, folder: str, tasks: int) -> DataFrame:
    """The ``path`` of every data file one directory below ``folder``, dealt evenly to ``tasks`` tasks.

    Each task looks into its share of the directories.
    """

    def look(batches):
        for batch in batches:
            for share in batch.column("id").to_pylist():
                own = [d for d in os.listdir(folder) if "=" in d and zlib.crc32(d.encode()) % tasks == share]
                names = [f"{folder}/{d}/{f}" for d in own for f in os.listdir(f"{folder}/{d}") if f[0] not in "._"]
                yield pa.record_batch({"path": pa.array(names, pa.string())})

    # A busy customer has several files, which go to several tasks.
    return spark.range(0, tasks, 1, tasks).mapInArrow(look, "path string").repartition(tasks)


def read_extract_customer(spark: SparkSession, path: str, customer_id: int) -> DataFrame:
    """One customer's rows of the extract, listing and reading only its directory.

    ``basePath`` keeps ``customer_id`` as the partition column while the
    reader lists a single directory instead of every customer's.
    """
    directory = f"{path.rstrip('/')}/customer_id={int(customer_id)}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(directory)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schemas.SALES_EXTRACT)
    df = spark.read.schema(schemas.SALES_EXTRACT).option("basePath", path).parquet(directory)
    return df.select(*schemas.SALES_EXTRACT.fieldNames())


def write_sales_table(sales: DataFrame, path: str) -> None:
    """Write the keyed sales table as Parquet clustered by its key.

    Range partitioning on the key spreads a hot customer over several
    tasks; within each file rows are sorted by the key.
    """
    key = schemas.SALES_KEY
    n = write_parallelism(sales)
    sales.repartitionByRange(n, *key).sortWithinPartitions(*key).write.mode("overwrite").parquet(path)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SALES_TABLE).parquet(path)


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a report as JSON Lines, replacing the target; null fields are omitted."""
    report.write.mode("overwrite").json(path)


def read_json_report(spark: SparkSession, path: str, schema=schemas.PRODUCT_REPORT) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write one text line per row of the single string column; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TEXT_LINES).text(path)


def write_avro_files(df: DataFrame, path: str, avsc: str) -> None:
    """Write Avro container files whose records follow the schema ``avsc``."""
    df.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", avsc).save(path)


def read_avro_files(spark: SparkSession, path: str, avsc: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avsc).load(path)


def non_null(df: DataFrame, columns: list[str]):
    """Condition that every listed column is non-null."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond
