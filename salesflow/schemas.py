"""Declared schemas of the tables, records and outputs the jobs exchange.

Reading with a declared schema (rather than inferring one) keeps types
stable across file round trips: a partition column stays BIGINT, a date
string is not re-inferred as a date, and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampType()
BIN = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Customer accounts of the shop database.
SHOPPERS = _struct(("customer_id", LONG), ("name", STR), ("email", STR), ("city", STR))

# Orders; amount is the order total, shared by all lines of the order.
PURCHASE_ORDERS = _struct(
    ("order_id", LONG), ("customer_id", LONG), ("order_date", DATE), ("amount", DBL)
)

# Order lines; item_id identifies a line, copies of a row are identical.
ORDER_LINES = _struct(
    ("item_id", LONG), ("order_id", LONG), ("product_name", STR), ("quantity", INT)
)

# The keyed sales table: one row per order line, key SALES_KEY.
SALES_TABLE = _struct(
    ("customer_id", LONG),
    ("order_id", LONG),
    ("item_id", LONG),
    ("name", STR),
    ("email", STR),
    ("city", STR),
    ("order_date", TS),
    ("amount", DBL),
    ("product_name", STR),
    ("quantity", INT),
)
SALES_KEY = ["customer_id", "order_id", "item_id"]
SALES_VALUES = ["name", "email", "city", "order_date", "amount", "product_name", "quantity"]

# The five-column sales extract, partitioned by customer_id on disk.
SALES_EXTRACT = _struct(
    ("customer_id", LONG),
    ("order_id", LONG),
    ("amount", DBL),
    ("product_name", STR),
    ("quantity", INT),
)
EXTRACT_PARTITION = ["customer_id"]

# Product report written as JSON Lines.
PRODUCT_REPORT = _struct(
    ("product_name", STR), ("total_quantity", LONG), ("total_revenue", DBL)
)

# New orders, polled by rising order_id.
ORDER_FEED = _struct(
    ("order_id", LONG), ("customer_id", LONG), ("amount", DBL), ("created_at", TS)
)

# A message topic as a stream source delivers it (Kafka source columns).
MESSAGES = _struct(
    ("key", BIN),
    ("value", BIN),
    ("topic", STR),
    ("partition", INT),
    ("offset", LONG),
    ("timestamp", TS),
    ("timestampType", INT),
)

# One line of text per row.
TEXT_LINES = _struct(("value", STR))
STOP_WORDS = _struct(("word", STR))

TABLES: dict[str, T.StructType] = {
    "shoppers": SHOPPERS,
    "shoppers_later": SHOPPERS,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_orders_later": PURCHASE_ORDERS,
    "order_lines": ORDER_LINES,
    "order_lines_later": ORDER_LINES,
    "sales_snapshot": SALES_TABLE,
    "order_feed": ORDER_FEED,
    "order_messages": MESSAGES,
    "note_lines": TEXT_LINES,
    "stop_words": STOP_WORDS,
}

# Avro record of one new order on the order topic.  Publisher and consumer
# must agree on it exactly: names, types and field order.
ORDER_RECORD_AVSC = """
{
  "type": "record",
  "name": "OrderRecord",
  "namespace": "com.retail",
  "fields": [
    { "name": "order_id", "type": "int" },
    { "name": "customer_id", "type": "int" },
    { "name": "amount", "type": "double" },
    { "name": "created_at", "type": "string" }
  ]
}
"""

# Avro record of one sales-table row, for archives; order_date is
# milliseconds since the epoch.
SALES_DATA_AVSC = """
{
  "type": "record",
  "name": "SalesData",
  "namespace": "com.retail.sales",
  "fields": [
    {"name": "customer_id", "type": "int"},
    {"name": "order_id", "type": "int"},
    {"name": "item_id", "type": "int"},
    {"name": "name", "type": "string"},
    {"name": "email", "type": "string"},
    {"name": "city", "type": "string"},
    {"name": "order_date", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "amount", "type": "double"},
    {"name": "product_name", "type": "string"},
    {"name": "quantity", "type": "int"}
  ]
}
"""

# Decoded order record with its message envelope.
DECODED_ORDER = _struct(
    ("kafka_key", STR),
    ("kafka_timestamp", TS),
    ("order_id", INT),
    ("customer_id", INT),
    ("amount", DBL),
    ("created_at", STR),
)
