"""salesflow: batch and streaming sales data jobs on Apache Spark.

The library joins customers, orders and order lines into a keyed sales
table, exports that table as partitioned Parquet, reports quantity and
revenue per product, publishes new orders incrementally as Avro messages,
lands those messages as checkpointed, date-partitioned JSON, and counts
words in text.  Every job is a composition of DataFrame and Structured
Streaming operations, so Catalyst plans it and the work scales with the
cluster.

Layout:

* ``sources``   readers and writers: tables, JDBC, Cassandra, Kafka, files.
* ``functions`` column expressions: Avro binary codec, text tokenizing,
  time rendering, money sums, name normalization.
* ``operators`` DataFrame to DataFrame transforms of the sales, feed,
  message and text domains.
* ``plans``     end-to-end batch jobs and the reports built from the tables.
* ``streaming`` Structured Streaming jobs over the order topic and text.
"""

__version__ = "0.1.0"
