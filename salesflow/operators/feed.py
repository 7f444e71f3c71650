"""The new-orders feed: cursor increments, poll replay and publish encoding.

New orders are published by polling the feed table for ids above a
cursor.  The unit of one poll is an *increment*: the rows with
``cursor < order_id <= hi`` where ``hi`` is fixed before the rows are read,
so a row inserted during the poll is left for the next one instead of
being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions import avro
from salesflow.functions.timefmt import publisher_time_text
from salesflow.schemas import ORDER_RECORD_AVSC

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Columns an OrderRecord needs, in the order rejects name them.
RECORD_SOURCE_COLUMNS = ["order_id", "customer_id", "amount", "created_at"]


def pending_above(feed: DataFrame, cursor: int) -> DataFrame:
    """One row: rows above the cursor, and the cursor after publishing them.

    A single aggregate over the pushed-down filter ``order_id > cursor``.
    """
    above = feed.where(F.col("order_id") > F.lit(cursor))
    return above.agg(
        F.count(F.lit(1)).alias("pending"),
        F.coalesce(F.max("order_id"), F.lit(cursor).cast("bigint")).alias("next_cursor"),
    )


def upper_bound(feed: DataFrame, cursor: int) -> int:
    """The greatest order id above the cursor, or the cursor when none is."""
    row = feed.where(F.col("order_id") > F.lit(cursor)).agg(F.max("order_id").alias("hi")).first()
    return cursor if row is None or row["hi"] is None else int(row["hi"])


def increment(feed: DataFrame, cursor: int, hi: int) -> DataFrame:
    """Feed rows with ``cursor < order_id <= hi``; both bounds reach the scan."""
    return feed.where((F.col("order_id") > F.lit(cursor)) & (F.col("order_id") <= F.lit(hi)))


def _int32(c: Column) -> Column:
    return c.between(INT_MIN, INT_MAX)


def encode_reject_reason(row_cols: dict[str, Column] | None = None) -> Column:
    """Name of the first column that keeps a feed row from being encoded, else null.

    A column offends when it is null or, for the two ids, outside the
    signed 32-bit range of the record's ``int`` fields.
    """
    c = row_cols or {name: F.col(name) for name in RECORD_SOURCE_COLUMNS}
    return (
        F.when(c["order_id"].isNull() | ~_int32(c["order_id"]), F.lit("order_id"))
        .when(c["customer_id"].isNull() | ~_int32(c["customer_id"]), F.lit("customer_id"))
        .when(c["amount"].isNull(), F.lit("amount"))
        .when(c["created_at"].isNull(), F.lit("created_at"))
    )


def encode_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be published, with the first offending column."""
    return feed.select("order_id", encode_reject_reason().alias("column")).where(
        F.col("column").isNotNull()
    )


def created_text(feed: DataFrame) -> DataFrame:
    """The publisher's rendering of ``created_at`` for each row that has one."""
    return feed.where(F.col("created_at").isNotNull()).select(
        "order_id", publisher_time_text("created_at").alias("created_text")
    )


def encode_orders(rows: DataFrame, engine: str = "expr") -> DataFrame:
    """Messages for the publishable rows: ``key`` (order id text), ``value`` (Avro)."""
    ok = rows.where(encode_reject_reason().isNull())
    value = avro.encode_record(
        ORDER_RECORD_AVSC,
        {
            "order_id": F.col("order_id").cast("int"),
            "customer_id": F.col("customer_id").cast("int"),
            "amount": F.col("amount"),
            "created_at": publisher_time_text("created_at"),
        },
        engine,
    )
    return ok.select(F.col("order_id").cast("string").alias("key"), value.alias("value"))


# ---------------------------------------------------------------- poll replay

POLL_MICROS = 5_000_000


def poll_time(ts: Column, every_micros: int = POLL_MICROS) -> Column:
    """First poll instant at or after ``ts``; polls are whole multiples of the period."""
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(every_micros))
    return F.timestamp_micros(us - rem + F.when(rem > 0, F.lit(every_micros)).otherwise(0))


def poll_schedule(feed: DataFrame, start_cursor: int = 0, every_micros: int = POLL_MICROS) -> DataFrame:
    """Replay id polling by commit time: at which poll each order is published.

    A row becomes visible at its ``created_at``; each poll emits every
    visible row above the cursor, then moves the cursor to the greatest id
    emitted.  A row at or below the cursor when its poll comes is never
    emitted.  The cursor before poll ``p`` equals the greatest id of *all*
    rows whose poll is earlier than ``p`` (a skipped row's id is already
    below an emitted one), so the replay is an exclusive running maximum
    over polls, with no iteration.

    The running maximum is computed in two levels so that no task holds
    more than one day of polls: a per-day maximum, prefixed over the days
    (one row per day), and within each day a window over its polls.
    Rows with a null ``created_at`` are never visible and never emitted.
    """
    rows = feed.select("order_id", poll_time(F.col("created_at"), every_micros).alias("poll"))
    visible = rows.where(F.col("poll").isNotNull())
    per_poll = visible.groupBy("poll").agg(F.max("order_id").alias("poll_max"))
    per_poll = per_poll.withColumn("day", F.to_date(F.col("poll")))
    per_day = per_poll.groupBy("day").agg(F.max("poll_max").alias("day_max"))
    before_day = per_day.select(
        "day",
        F.max("day_max")
        .over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("prior_days_max"),
    )
    in_day = Window.partitionBy("day").orderBy("poll").rowsBetween(Window.unboundedPreceding, -1)
    cursors = (
        per_poll.withColumn("prior_in_day", F.max("poll_max").over(in_day))
        .join(before_day, "day", "inner")
        .select(
            "poll",
            F.greatest(
                F.lit(start_cursor).cast("bigint"),
                F.coalesce("prior_days_max", F.lit(start_cursor).cast("bigint")),
                F.coalesce("prior_in_day", F.lit(start_cursor).cast("bigint")),
            ).alias("cursor_before"),
        )
    )
    scheduled = rows.join(cursors, "poll", "left_outer")
    emitted = F.coalesce(F.col("order_id") > F.col("cursor_before"), F.lit(False))
    return scheduled.select(
        "order_id",
        F.when(emitted, F.col("poll")).alias("poll_time"),
        emitted.alias("emitted"),
        "cursor_before",
    )


def poll_sizes(schedule: DataFrame) -> DataFrame:
    """Per poll that emits rows: how many it emits and the cursor afterwards."""
    return (
        schedule.where(F.col("emitted"))
        .groupBy("poll_time")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.greatest(F.max("order_id"), F.max("cursor_before")).alias("cursor"),
        )
    )


def late_commits(feed: DataFrame, every_micros: int = POLL_MICROS) -> DataFrame:
    """The first poll that can see each publishable order, and whether a greater id went out before.

    Polling by a cursor never sends the orders for which ``late`` is true.
    """
    rows = feed.where((F.col("order_id") > 0) & encode_reject_reason().isNull())
    overtaken = poll_schedule(rows, 0, every_micros).select(F.col("order_id").alias("id"), (~F.col("emitted")).alias("late"))
    polls = rows.select("order_id", poll_time(F.col("created_at"), every_micros).alias("poll_time"))
    return polls.join(overtaken, F.col("order_id") == F.col("id")).drop("id")


def id_bitmaps(ids: DataFrame) -> DataFrame:
    """A set of positive ``order_id`` as ``page, bits``: one bit per id, in pages of 32768."""
    return ids.groupBy(F.bitmap_bucket_number("order_id").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("bits")
    )


def not_in_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows whose ``order_id`` is not in the set ``bitmaps``."""
    at = F.bitmap_bit_position("order_id")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    joined = rows.withColumn("page", F.bitmap_bucket_number("order_id")).join(bitmaps, "page", "left")
    return joined.where(F.col("bits").isNull() | ~is_set).select(*rows.columns)
