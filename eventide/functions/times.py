"""Durations and event-time conversions.

Windows are computed on whole microseconds since the epoch, so every window
boundary is exact integer arithmetic and aligned to 1970-01-01T00:00Z.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_us(text: str | int) -> int:
    """Parse ``'1 hour'``, ``'200 milliseconds'`` or ``'5 minutes'``.

    An integer is taken as microseconds already.
    """
    if isinstance(text, int):
        return text
    total = 0
    parts = re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+)", text)
    if not parts:
        raise ValueError(f"not a duration: {text!r}")
    for amount, unit in parts:
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS_US:
            raise ValueError(f"unknown unit in duration {text!r}")
        total += int(float(amount) * _UNITS_US[unit])
    return total


def floor_div(col: Column, divisor: int) -> Column:
    """Floor division of a long column, correct for negative values."""
    exact_multiple = col - F.pmod(col, F.lit(divisor))
    return F.call_function("div", exact_multiple, F.lit(divisor))


def to_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def from_micros(us: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(us.cast("long"))


def epoch_seconds(col: str | Column) -> Column:
    """A UTC timestamp from whole seconds since the epoch."""
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def epoch_millis(col: str | Column) -> Column:
    """A UTC timestamp from milliseconds since the epoch."""
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def format_utc(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a timestamp as text (the session zone is UTC)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, pattern)


def parse_log_time(text: str | Column) -> Column:
    """Strict ``dd/MM/yyyy:HH:mm:ss`` with exactly two-digit fields.

    Unpadded fields, impossible dates (month 13, day 32) and anything else
    give null, so the caller can quarantine the line.
    """
    col = F.col(text) if isinstance(text, str) else text
    well_formed = col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(well_formed, F.try_to_timestamp(col, F.lit("dd/MM/yyyy:HH:mm:ss")))


def with_event_time(df, column: str, unit: str = "s", delay: str = "2 seconds",
                    name: str = "event_time"):
    """Stamp rows with an event-time column from epoch seconds or millis and
    declare a bounded-disorder watermark on it (a stream tolerates ``delay``)."""
    stamp = epoch_seconds(column) if unit == "s" else epoch_millis(column)
    return df.withColumn(name, stamp).withWatermark(name, delay)


def with_ascending_time(df, column: str, unit: str = "s", name: str = "event_time"):
    """Event time for input assumed to arrive in time order: the watermark
    trails the newest event by a millisecond, so equal timestamps are not late."""
    return with_event_time(df, column, unit, "1 millisecond", name)
