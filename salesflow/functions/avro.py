"""Bare Avro binary datums of flat records, as Spark expressions.

A message on the order topic carries one Avro datum with no container
header and no registry prefix.  Spark's ``to_avro`` / ``from_avro`` need
the external spark-avro package; when it is on the classpath, pass
``engine="native"``.  The default engine builds the same encoding from
built-in expressions, so it runs inside whole-stage code generation on
every executor and needs no Python worker.

Supported field types are the ones the shop records use: ``int``,
``long`` (including ``timestamp-millis``), ``double`` and ``string``.
The wire format, per the Avro specification:

* int and long: zig-zag then base-128 varint, low group first, at most
  5 bytes for an int and 10 for a long;
* double: 8 bytes, IEEE 754 bit pattern, little-endian;
* string: length as a long, then that many UTF-8 bytes.

A value decodes only when every field is well formed, every string is
valid UTF-8 and the fields consume the value exactly; anything else
(empty, truncated, trailing or random bytes) is corrupt.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_VARINT_BYTES = {"int": 5, "long": 10}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int", "long", "double" or "string"
    logical: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.logical == "timestamp-millis":
            return T.TimestampType()
        return {
            "int": T.IntegerType(),
            "long": T.LongType(),
            "double": T.DoubleType(),
            "string": T.StringType(),
        }[self.kind]


def record_fields(avsc: str) -> list[Field]:
    """The fields of a flat Avro record schema, in order."""
    schema = json.loads(avsc)
    if schema.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = []
    for f in schema["fields"]:
        t = f["type"]
        logical = None
        if isinstance(t, dict):
            logical = t.get("logicalType")
            t = t["type"]
        if t not in ("int", "long", "double", "string"):
            raise ValueError(f"field {f['name']}: unsupported Avro type {t!r}")
        fields.append(Field(f["name"], t, logical))
    return fields


def record_struct_type(avsc: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type, False) for f in record_fields(avsc)])


def native_avro_available(spark: SparkSession) -> bool:
    """True when the spark-avro package is on the driver's classpath."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


# ------------------------------------------------------------------ encode


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def _varint(z: Column, max_bytes: int) -> Column:
    """Base-128 varint of the unsigned value held in bigint ``z``."""
    groups = [F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(127)) for k in range(max_bytes)]
    length = F.lit(1)
    for k in range(1, max_bytes):
        length = length + F.when(F.shiftrightunsigned(z, 7 * k) != 0, 1).otherwise(0)
    parts = [
        _hex_byte(F.when(F.lit(k) < length - 1, g.bitwiseOR(F.lit(128))).otherwise(g))
        for k, g in enumerate(groups)
    ]
    return F.unhex(F.concat(*parts).substr(F.lit(1), length * 2))


def _zigzag_int(n: Column) -> Column:
    n = n.cast("int")
    z32 = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 31))
    return z32.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))


def _zigzag_long(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def encode_int(n: Column) -> Column:
    return _varint(_zigzag_int(n), MAX_VARINT_BYTES["int"])


def encode_long(n: Column) -> Column:
    return _varint(_zigzag_long(n), MAX_VARINT_BYTES["long"])


def encode_double(d: Column) -> Column:
    bits = F.call_function(
        "java_method", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), d.cast("double")
    ).cast("bigint")
    be = F.lpad(F.hex(bits), 16, "0")
    le = F.concat(*[F.substring(be, 15 - 2 * k, 2) for k in range(8)])
    return F.unhex(le)


def encode_string(s: Column) -> Column:
    data = F.encode(s.cast("string"), "UTF-8")
    return F.concat(encode_long(F.octet_length(data).cast("bigint")), data)


def encode_record(avsc: str, values: dict[str, Column], engine: str = "expr") -> Column:
    """One bare Avro datum per row; null when any field value is null.

    ``values`` maps each record field to a column of a compatible type;
    a ``timestamp-millis`` field takes a timestamp column.  Callers reject
    rows with null fields beforehand, since the record has no null.
    """
    fields = record_fields(avsc)
    if engine == "native":
        from pyspark.sql.avro.functions import to_avro

        return to_avro(F.struct(*[values[f.name].alias(f.name) for f in fields]), avsc)
    parts = []
    for f in fields:
        v = values[f.name]
        if f.logical == "timestamp-millis":
            parts.append(encode_long(F.unix_millis(v)))
        elif f.kind == "int":
            parts.append(encode_int(v))
        elif f.kind == "long":
            parts.append(encode_long(v))
        elif f.kind == "double":
            parts.append(encode_double(v))
        else:
            parts.append(encode_string(v))
    return F.concat(*parts)


# ------------------------------------------------------------------ decode
#
# Decoding reads the value as ISO-8859-1 text, which maps each byte to one
# character of the same code (0 to 255).  One anchored regular expression
# per run of fields up to and including a string's length separates the
# varints (continuation bytes 0x80-0xff, a last byte 0x00-0x7f) and the
# fixed 8 bytes of a double, by putting a character that no byte maps to
# between them.  The value is then split there, so it is matched once for
# all fields.  A string's bytes follow its decoded length.

_GROUP = {
    "int": r"([\x80-\xff]{0,4}[\x00-\x7f])",
    "long": r"([\x80-\xff]{0,9}[\x00-\x7f])",
    "double": r"([\x00-\xff]{8})",
}
_BETWEEN = "\u0100"


def _varint_value(group: Column, width: str) -> Column:
    """Zig-zag varint held in ``group`` (one character per byte) to a number."""
    ctype = "int" if width == "int" else "bigint"
    z = None
    for k in range(MAX_VARINT_BYTES[width]):
        byte = F.ascii(F.substring(group, k + 1, 1)).bitwiseAND(F.lit(127)).cast(ctype)
        term = F.shiftleft(byte, 7 * k)
        z = term if z is None else z.bitwiseOR(term)
    return F.shiftrightunsigned(z, 1).bitwiseXOR(-(z.bitwiseAND(F.lit(1).cast(ctype))))


def _double_value(group: Column) -> Column:
    le = F.hex(F.encode(group, "ISO-8859-1"))
    be = F.concat(*[F.substring(le, 15 - 2 * k, 2) for k in range(8)])
    bits = F.conv(be, 16, -10).cast("bigint")
    return F.call_function(
        "java_method", F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits
    ).cast("double")


def _runs(fields: list[Field]) -> list[tuple[list[Field], Field | None]]:
    """Split fields into runs that each end with a string field (or the record)."""
    runs, cur = [], []
    for f in fields:
        if f.kind == "string":
            runs.append((cur, f))
            cur = []
        else:
            cur.append(f)
    if cur or not runs:
        runs.append((cur, None))
    return runs


def decode_record(
    df: DataFrame,
    value_col: str,
    avsc: str,
    out_col: str = "data",
    mode: str = "PERMISSIVE",
    engine: str = "expr",
) -> DataFrame:
    """Add ``out_col``, the decoded record of ``value_col`` as a struct.

    Null values decode to null.  A corrupt value decodes to null in
    ``PERMISSIVE`` mode and fails the job in ``FAILFAST`` mode.
    """
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError(f"unknown mode {mode}")
    if engine == "native":
        from pyspark.sql.avro.functions import from_avro

        return df.withColumn(out_col, from_avro(F.col(value_col), avsc, {"mode": mode}))

    fields = record_fields(avsc)
    value = F.col(value_col)
    tmp = f"__avro_{out_col}"
    rem = f"{tmp}_rem"
    # What is left to decode; null once the value has proved corrupt.
    df = df.withColumn(rem, F.decode(value, "ISO-8859-1"))
    values: dict[str, Column] = {}
    for r, (plain, text_field) in enumerate(_runs(fields)):
        groups = [_GROUP[f.kind] for f in plain] + ([_GROUP["long"]] if text_field else [])
        marks = "".join(f"${i + 1}{_BETWEEN}" for i in range(len(groups)))
        parts, rest = f"{tmp}_parts{r}", f"{tmp}_rest{r}"
        df = df.withColumn(parts, F.split(F.regexp_replace(F.col(rem), "(?s)^" + "".join(groups), marks), _BETWEEN))
        part = lambda i: F.get(F.col(parts), F.lit(i))
        matched = F.size(parts) == len(groups) + 1
        step = {}
        for i, f in enumerate(plain):
            v = _double_value(part(i)) if f.kind == "double" else _varint_value(part(i), f.kind)
            name = f"{tmp}_{f.name}"
            step[name] = F.when(matched, F.timestamp_millis(v) if f.logical == "timestamp-millis" else v)
            values[f.name] = F.col(name)
        last = part(len(groups))
        if text_field is None:
            df = df.withColumns(step | {rem: F.when(matched, last)})
            continue
        length = _varint_value(part(len(groups) - 1), "long")
        step[rest] = F.when(matched & (length >= 0) & (length <= F.length(last)), F.struct(length.cast("int").alias("size"), last.alias("bytes")))
        df = df.withColumns(step)
        size, left = F.col(f"{rest}.size"), F.col(f"{rest}.bytes")
        name = f"{tmp}_{text_field.name}"
        values[text_field.name] = F.col(name)
        df = df.withColumns({
            name: F.encode(F.substring(left, F.lit(1), size), "ISO-8859-1").cast("string"),
            rem: F.substring(left, size + 1, F.length(left)),
        })
        df = df.withColumn(rem, F.when(F.call_function("is_valid_utf8", F.col(name)), F.col(rem)))
    ok = F.length(rem) == 0
    record = F.struct(*[values[f.name].cast(f.spark_type).alias(f.name) for f in fields])
    result = F.when(ok, record)
    if mode == "FAILFAST":
        result = result.when(
            value.isNotNull(),
            F.raise_error(
                F.lit(f"Malformed Avro value: not a valid {json.loads(avsc)['name']} datum")
            ),
        )
    temp = [c for c in df.columns if c.startswith(tmp)]
    return df.withColumn(out_col, result).drop(*temp)
