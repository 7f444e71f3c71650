"""Time conversions and renderings shared by the jobs.

All of them are built-in expressions, so they run inside whole-stage
code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(ts: str | Column) -> Column:
    """The instant ``ts`` as a TIMESTAMP_NTZ holding its UTC wall-clock time.

    Plain arithmetic on microseconds since the epoch, so no session zone
    and no daylight-saving fold is involved.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def publisher_time_text(ts: str | Column) -> Column:
    """Render a timestamp as the order publisher sends it.

    UTC time as ``yyyy-MM-dd HH:mm:ss``, a dot, then the fraction of the
    second with trailing zeros removed but at least one digit, the way
    ``java.sql.Timestamp.toString`` prints it: ``01:57:20.0``,
    ``01:57:26.12``, ``01:57:26.000001``.
    """
    text = F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, "0{1,5}$", "")


def midnight_timestamp(d: str | Column, zone: str = "UTC") -> Column:
    """The instant of midnight at the start of date ``d`` in ``zone``.

    A database loader stores a DATE in a TIMESTAMP column this way; the
    zone is that of the loader, so a loader at UTC+05:30 stores 2024-03-07
    as 2024-03-06 18:30 UTC.
    """
    c = _col(d)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )


def local_date(ts: str | Column, zone: str) -> Column:
    """Calendar date of instant ``ts`` at ``zone`` (a region id or an offset such as ``+05:30``)."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts)))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.to_date(utc_wall_clock(ts))


def parse_utc_time_text(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional 1-9 digit fraction as a UTC instant.

    Text of any other form gives null.  Digits beyond microseconds are
    dropped, since a TIMESTAMP holds microseconds.
    """
    t = _col(text)
    pattern = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,9}))?$"
    base = F.regexp_extract(t, pattern, 1)
    frac = F.regexp_extract(t, pattern, 3)
    micros = F.rpad(F.substring(frac, 1, 6), 6, "0")
    normalized = F.concat(base, F.lit("."), micros)
    parsed = F.try_to_timestamp(
        F.concat(normalized, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")
    )
    return F.when(t.rlike(pattern), parsed)
