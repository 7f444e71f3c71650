"""The keyed sales table on disk, in parts that a load rewrites only when they change.

Rows lie in one folder per range of order ids.  Orders of the same time lie
together and old ones seldom change, so most of a large table stays as it
is.  Each load leaves a log of what it did to every incoming key; reports
are brought up to date from these logs instead of counting all sales again.

Rows, logs and incoming rows are bucketed by order id, all into the same
number of buckets, so that Spark joins them without shuffling any of them.

Layout below ``path``: ``rows/part=<n>/`` (Parquet), ``changes/load=<n>/``
(the logs, which hold no customer data), ``applied/<n>`` (an empty file
once the rows of load ``n`` are written) and ``buckets/<n>`` (an empty file
that keeps their number; a table without it has no buckets).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.operators import sales as ops
from salesflow.session import work_dir
from salesflow.sources import files

CHANGES_SCHEMA = (
    "customer_id long, order_id long, item_id long, part long, change string, "
    "old struct<product_name:string, quantity:int, amount:double>, "
    "new struct<product_name:string, quantity:int, amount:double>"
)
# Each part has a file for every bucket, so more of them would leave small files.
MOST_BUCKETS = 128
_ROWS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SALES_TABLE) + ", part long"
_TRACK_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"
_REPORTED = ["product_name", "quantity", "amount"]


def same_key(left: str, right: str) -> Column:
    """Whether the rows of two aliases have the same key, for joins within buckets.

    Spark shuffles bucketed tables again if it finds more equated columns than
    the bucketed one.  The others are therefore compared as ranges, which
    matches the lines of an order with each other.
    """
    same = F.col(f"{left}.order_id") == F.col(f"{right}.order_id")
    for c in ("customer_id", "item_id"):
        same &= F.col(f"{left}.{c}").between(F.col(f"{right}.{c}"), F.col(f"{right}.{c}"))
    return same


@dataclass
class SalesTable:
    """One table.  ``orders_per_part`` holds for its life; aim at parts of some hundred megabytes."""

    spark: SparkSession
    path: str
    orders_per_part: int = 1_000_000

    def _part(self):
        return F.floor(F.col("order_id") / self.orders_per_part)

    def _buckets(self) -> int:
        fs, folder = files.file_system(self.spark, f"{self.path}/buckets")
        return int(fs.listStatus(folder)[0].getPath().getName()) if fs.exists(folder) else 0

    @contextmanager
    def _catalogued(self, folder: str, schema: str, parted: str = "", replace: str = "static") -> Iterator[str]:
        """A passing catalog entry for the files in ``folder``: only through one does Spark know of buckets."""
        name, buckets = f"sales_{uuid.uuid4().hex}", self._buckets()
        clustered = f"CLUSTERED BY (order_id) SORTED BY ({', '.join(schemas.SALES_KEY)}) INTO {buckets} BUCKETS" if buckets else ""
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        # A load writes most values three times (incoming rows, log, table): worth a denser codec than Spark's default.
        options = f"OPTIONS (compression 'zstd', partitionOverwriteMode '{replace}')"
        before = self.spark.conf.get(_TRACK_PARTITIONS)
        self.spark.conf.set(_TRACK_PARTITIONS, "false")  # the folders tell which parts there are
        try:
            self.spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {options} {parted} {clustered} LOCATION '{location}'")
        finally:
            self.spark.conf.set(_TRACK_PARTITIONS, before)
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # the files stay

    def _save(self, rows: DataFrame, folder: str, schema: str) -> None:
        with self._catalogued(folder, schema) as name:
            rows.write.insertInto(name, overwrite=True)

    def _saved(self, folder: str, schema: str) -> DataFrame:
        with self._catalogued(folder, schema) as name:
            return self.spark.table(name)

    def _stored(self) -> DataFrame:
        with self._catalogued(f"{self.path}/rows", _ROWS_SCHEMA, "PARTITIONED BY (part)") as name:
            return self.spark.table(name)

    def _write(self, rows: DataFrame, replace: str) -> None:
        with self._catalogued(f"{self.path}/rows", _ROWS_SCHEMA, "PARTITIONED BY (part)", replace) as name:
            rows.select(*ops.SALES_COLUMNS, "part").write.insertInto(name, overwrite=True)

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table, replacing an earlier one."""
        buckets = self._buckets()
        if not buckets:
            tasks = files.write_parallelism(rows)
            # A number that divides the shuffle partitions sends each of these to one bucket, not to small files in many.
            even = (n for n in range(MOST_BUCKETS, MOST_BUCKETS // 2, -1) if tasks % n == 0)
            buckets = tasks if tasks <= MOST_BUCKETS else next(even, MOST_BUCKETS)
            fs, mark = files.file_system(self.spark, f"{self.path}/buckets/{buckets}")
            fs.create(mark).close()
        self._write(rows.withColumn("part", self._part()).repartition(buckets, "order_id"), "static")

    def read(self) -> DataFrame:
        return self._stored().select(*ops.SALES_COLUMNS)

    def changes(self, load: int) -> DataFrame:
        """What load ``load`` did to each of its keys: ``inserted``, ``updated`` or ``unchanged``."""
        return self._saved(f"{self.path}/changes/load={load}", CHANGES_SCHEMA)

    def loads(self) -> int:
        """The number of loads whose rows are all written."""
        fs, folder = files.file_system(self.spark, f"{self.path}/applied")
        return len(fs.listStatus(folder)) if fs.exists(folder) else 0

    def upsert(self, incoming: DataFrame) -> int:
        """Replace or add the rows of ``incoming`` by key; returns the number of the load.

        Exact copies of a row count once.  Keys that repeat with other
        values or have a null part stop the load before it writes anything.
        Parts without a new or changed row keep their files.  Repeat an
        interrupted load with the same rows; its log is then used as it is.
        """
        load = self.loads() + 1
        folder = work_dir(self.spark, "sales-incoming")
        self._save(incoming.select(*ops.SALES_COLUMNS).distinct().withColumn("part", self._part()), folder, _ROWS_SCHEMA)
        incoming = self._saved(folder, _ROWS_SCHEMA)
        ops.check_unique_keys(incoming)
        fs, done = files.file_system(self.spark, f"{self.path}/changes/load={load}/_SUCCESS")
        if not fs.exists(done):
            self._log_changes(incoming, load)
        changed = self.changes(load).filter("change != 'unchanged'").select("part", *schemas.SALES_KEY)
        # One number per part reaches the driver, so that other parts are not even listed for reading.
        parts = [r["part"] for r in changed.select("part").distinct().collect()]
        if parts:
            changed, same = changed.alias("changed"), same_key("row", "changed")
            kept = self._stored().filter(F.col("part").isin(parts)).alias("row").join(changed, same, "left_anti")
            self._write(kept.unionByName(incoming.alias("row").join(changed, same, "left_semi")), "dynamic")
        fs.create(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/applied/{load}")).close()
        return load

    def _log_changes(self, incoming: DataFrame, load: int) -> None:
        values = schemas.SALES_VALUES
        parts = [r["part"] for r in incoming.select("part").distinct().collect()]
        old = self._stored().filter(F.col("part").isin(parts)).select(*schemas.SALES_KEY, F.struct(*values).alias("was"))
        change = (
            F.when(F.col("was").isNull(), "inserted")
            .when(F.col("was").eqNullSafe(F.struct(*values)), "unchanged")
            .otherwise("updated")
        )
        reported = F.struct(*[F.col(f"was.{c}").alias(c) for c in _REPORTED])
        log = incoming.alias("row").join(old.alias("old"), same_key("row", "old"), "left").select("row.*", "was").withColumn("change", change).select(
            *schemas.SALES_KEY,
            "part",
            "change",
            F.when(F.col("change") == "updated", reported).alias("old"),
            F.when(F.col("change") != "unchanged", F.struct(*_REPORTED)).alias("new"),
        )
        self._save(log, f"{self.path}/changes/load={load}", CHANGES_SCHEMA)
