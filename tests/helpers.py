"""Comparison helpers: a Spark result against DuckDB SQL or a list of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from salesflow.schemas import TABLES


def _time_text(text: str) -> str:
    # Data frames carry dates as midnight timestamps; compare both as text.
    return text[:-9] if text.endswith("T00:00:00") else text


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return _time_text(value.isoformat())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return _time_text(pd.Timestamp(value).isoformat())
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            try:
                if pd.isna(v):
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_canon(v))
        rows.append(tuple(vals))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None):
    columns = columns or list(got.columns)
    assert list(got.columns) == list(columns)
    exp = expected[list(columns)] if set(columns) <= set(expected.columns) else expected
    g, e = canonical_rows(got), canonical_rows(exp)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert a == b, f"row {i}: {a} != {b}"


def assert_matches_sql(df, sql: str, tables_dir: str):
    assert_same_rows(spark_rows(df), duckdb_result(sql, tables_dir))


def java_timestamp_text(ts: dt.datetime) -> str:
    """UTC ``yyyy-MM-dd HH:mm:ss.f`` with trailing zeros of the fraction removed."""
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    frac = f"{ts.microsecond:06d}".rstrip("0") or "0"
    return ts.strftime("%Y-%m-%d %H:%M:%S") + "." + frac
