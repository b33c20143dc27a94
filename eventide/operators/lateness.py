"""Lateness against a watermark that advances with every arrival.

A row is judged against ``m``, the largest event time among all rows that
arrived before it (of every key). Compared with the end of the windows that
hold the row, this says whether the row is on time, late but within the
allowed lateness (it updates an already fired window), or too late (every
window holding it is closed for good).

``m`` is an exclusive running maximum over the arrival order, computed with
the bucketed scan so no single task sees the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import duration_us
from .running import Scan, ordered_scan


def with_max_seen(df: DataFrame, event_time: str | Column, arrival: str = "seq",
                  name: str = "max_seen") -> DataFrame:
    """Add ``name``: the largest ``event_time`` among earlier arrivals."""
    t = F.col(event_time) if isinstance(event_time, str) else event_time
    return ordered_scan(df, [], [arrival], [Scan(name, "max", t, inclusive=False)])


def lateness_class(max_seen: str | Column, window_end: str | Column,
                   delay: str | int, lateness: str | int) -> Column:
    """``on_time``, ``late`` or ``too_late`` for timestamp columns.

    Late when the watermark (max_seen - delay) has passed the window end;
    too late once it has passed the end plus the allowed lateness.
    """
    m = F.unix_micros(F.col(max_seen) if isinstance(max_seen, str) else max_seen)
    e = F.unix_micros(F.col(window_end) if isinstance(window_end, str) else window_end)
    d, a = duration_us(delay), duration_us(lateness)
    return (F.when(m.isNull(), F.lit("on_time"))
             .when(m >= e + F.lit(d + a), F.lit("too_late"))
             .when(m >= e + F.lit(d), F.lit("late"))
             .otherwise(F.lit("on_time")))
