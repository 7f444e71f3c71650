"""The Spark-expression Avro codec against fixed byte vectors and a plain reader."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesflow.functions import avro
from salesflow.schemas import ORDER_RECORD_AVSC, SALES_DATA_AVSC

import avro_plain as ref

# Datums written by the Apache Avro Java library for OrderRecord.
VECTORS = [
    ((101, 1, 1500.5, "2025-12-04 01:57:26.0"),
     "ca010200000000007297402a323032352d31322d30342030313a35373a32362e30"),
    ((1, 0, 0.0, ""), "0200000000000000000000"),
    ((2147483647, -1, -0.5, "é"), "feffffff0f01000000000000e0bf04c3a9"),
]

SCHEMA = "order_id int, customer_id int, amount double, created_at string"


def _encode(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    values = {c: F.col(c) for c in df.columns}
    return [r.v for r in df.select(avro.encode_record(ORDER_RECORD_AVSC, values).alias("v")).collect()]


def _decode(spark, blobs, mode="PERMISSIVE"):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, value binary")
    out = avro.decode_record(df, "value", ORDER_RECORD_AVSC, "data", mode)
    return [tuple(r.data) if r.data is not None else None for r in out.orderBy("i").collect()]


def test_encode_matches_java_bytes(spark):
    got = _encode(spark, [v for v, _ in VECTORS])
    assert [bytes(b).hex() for b in got] == [h for _, h in VECTORS]


def test_decode_matches_java_bytes(spark):
    got = _decode(spark, [bytes.fromhex(h) for _, h in VECTORS])
    assert got == [v for v, _ in VECTORS]


def test_corrupt_values_decode_to_null(spark):
    first = bytes.fromhex(VECTORS[0][1])
    # Made-up corrupt payloads: empty, one byte, truncated, trailing byte,
    # over-long varint, invalid UTF-8 inside the string.
    bad = [b"", bytes.fromhex("ca"), first[:-1], first + b"\x00",
           b"\xff\xff\xff\xff\xff\x01" + first[2:],
           bytes.fromhex("0202000000000000000002ff"), None]
    assert _decode(spark, bad) == [None] * len(bad)


def test_failfast_raises_on_corrupt(spark):
    import pytest

    with pytest.raises(Exception, match="Malformed Avro"):
        _decode(spark, [bytes.fromhex(VECTORS[0][1]), b"\x01"], mode="FAILFAST")


def test_failfast_passes_nulls(spark):
    assert _decode(spark, [None, bytes.fromhex(VECTORS[1][1])], mode="FAILFAST") == [
        None, VECTORS[1][0]]


def test_round_trip_random_records(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        rows.append((
            rng.choice([0, 1, -1, 63, 64, -65, 2**31 - 1, -(2**31), rng.randint(-(2**31), 2**31 - 1)]),
            rng.randint(-(2**31), 2**31 - 1),
            rng.choice([0.0, -0.0, 1e300, -2.5e-308, 5e-324, rng.uniform(-1e6, 1e6)]),
            "".join(rng.choice("aé€\U0001f600 \t") for _ in range(rng.randint(0, 70))),
        ))
    blobs = _encode(spark, rows)
    for row, blob in zip(rows, blobs):
        assert bytes(blob) == ref.encode(row, ref.ORDER_KINDS)
    decoded = _decode(spark, blobs)
    for row, dec in zip(rows, decoded):
        assert dec[0] == row[0] and dec[1] == row[1] and dec[3] == row[3]
        assert dec[2] == row[2] or (dec[2] != dec[2] and row[2] != row[2])


def test_random_bytes_agree_with_plain_reader(spark):
    rng = random.Random(11)
    blobs = [bytes(rng.randrange(256) for _ in range(rng.randint(0, 24))) for _ in range(400)]
    good = bytes.fromhex(VECTORS[0][1])
    blobs += [good[:k] for k in range(len(good))]
    got = _decode(spark, blobs)
    for blob, g in zip(blobs, got):
        exp = ref.try_decode(blob, ref.ORDER_KINDS)
        if exp is None:
            assert g is None, blob.hex()
        else:
            assert g is not None and g[0] == exp[0] and g[1] == exp[1] and g[3] == exp[3]


def test_sales_data_timestamp_millis_round_trip(spark):
    rows = [(1, 2, 3, "n", "e", "c", "2024-03-06 18:30:00", 1.25, "p", 4)]
    df = spark.createDataFrame(
        rows,
        "customer_id int, order_id int, item_id int, name string, email string, city string, "
        "order_date string, amount double, product_name string, quantity int",
    ).withColumn("order_date", F.to_timestamp("order_date"))
    enc = df.select(
        avro.encode_record(SALES_DATA_AVSC, {c: F.col(c) for c in df.columns}).alias("value")
    )
    blob = bytes(enc.first().value)
    kinds = ["int", "int", "int", "string", "string", "string", "long", "double", "string", "int"]
    assert ref.decode(blob, kinds)[6] == 1709749800000
    back = avro.decode_record(enc, "value", SALES_DATA_AVSC).select("data.*").first()
    assert back.order_date.isoformat().startswith("2024-03-06T18:30")
    assert back.quantity == 4 and back.city == "c"
