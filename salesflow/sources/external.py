"""Database connectors: JDBC tables in, Cassandra tables in and out.

These only build reader and writer options for Spark's JDBC source and
the Spark Cassandra connector; the connector package and network access
come from the deployment.  A keyed Cassandra append is an upsert, whose
effect on a table is ``salesflow.operators.sales.upsert``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> dict[str, str]:
    """Options of a JDBC table read; a partition column splits the scan over tasks."""
    opts = {"url": url, "dbtable": table}
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            opts[key] = value
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    if fetch_size:
        opts["fetchsize"] = str(fetch_size)
    return opts


def read_jdbc(spark: SparkSession, schema=None, predicates: list[str] | None = None, **kw) -> DataFrame:
    """Read one JDBC table; filters on it are pushed into the database query.

    ``predicates`` are conditions that split the rows, such as those of
    ``operators.scans.range_predicates``; each is read by a task of its own.
    """
    if predicates:
        options = jdbc_options(**kw)
        url, table = options.pop("url"), options.pop("dbtable")
        return spark.read.jdbc(url, table, predicates=predicates, properties=options)
    reader = spark.read.format("jdbc").options(**jdbc_options(**kw))
    if schema is not None:
        reader = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    return reader.load()


def read_cassandra(spark: SparkSession, keyspace: str, table: str, **options: str) -> DataFrame:
    return spark.read.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table, **options).load()


def write_cassandra(df: DataFrame, keyspace: str, table: str, **options: str) -> None:
    """Append rows to a keyed Cassandra table: rows with an existing key replace it."""
    df.write.format(CASSANDRA_FORMAT).mode("append").options(keyspace=keyspace, table=table, **options).save()
