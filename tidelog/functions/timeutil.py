"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the Unix epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def floor_time(ts: Column | str, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(width_micros)))


def bucket_number(ts: Column | str, width_micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_micros`` holding ``ts``."""
    return F.floor(micros(ts) / F.lit(width_micros)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(bucket_number(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_time(ts, MICROS_PER_HOUR)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (negative if reversed)."""
    diff = micros(later) - micros(earlier)
    # floor division keeps sub-millisecond rests from rounding toward zero
    return F.floor(diff / F.lit(MICROS_PER_MS)).cast("long")


def ts_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal from an ISO-8601 string or datetime, read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = value - epoch
    us = (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
    return F.timestamp_micros(F.lit(us))
