"""Event-time windows: tumbling and sliding counts, per-window extremes.

Rows that lie in the same sliding windows are counted together first. Each of
those counts changes a key's total at two windows, and the totals between two
changes are equal, so only results are expanded into the ``size / slide``
windows that hold a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import duration_us, floor_div, from_micros, to_micros
from ..session import finely_dealt


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pane_index(ts: str | Column, slide_us: int) -> Column:
    """Index of the slide-long pane holding each timestamp."""
    return floor_div(to_micros(_col(ts)), slide_us)


def window_end_of(ts: str | Column, size: str | int) -> Column:
    """Exclusive end of the tumbling window holding each timestamp."""
    size_us = duration_us(size)
    return from_micros((pane_index(ts, size_us) + 1) * F.lit(size_us))


def window_bounds(ts: str | Column, size: str | int) -> tuple[Column, Column]:
    """(start, end) of the tumbling window holding each timestamp."""
    size_us = duration_us(size)
    start = pane_index(ts, size_us) * F.lit(size_us)
    return from_micros(start), from_micros(start + F.lit(size_us))


def sliding_count(df: DataFrame, keys: Sequence[str], ts: str | Column,
                  size: str | int, slide: str | int | None = None,
                  count_col: str = "cnt") -> DataFrame:
    """Rows per key and window, for every window holding at least one row.

    Windows are half-open, aligned to the epoch and labelled by
    ``window_start`` and the exclusive ``window_end``. A row at time t lies
    in every window with start <= t < end.
    """
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide is not None else size_us
    keys = list(keys)
    spans = counted_spans(df, keys, ts, size_us, slide_us)
    if size_us == slide_us:
        counted = spans.withColumnRenamed("_from", "_window")
    else:
        counted = window_runs(spans, keys).withColumn("_window", F.explode(F.sequence("_from", F.col("_to") - 1)))
    start_us = F.col("_window") * F.lit(slide_us)
    return counted.select(from_micros(start_us).alias("window_start"),
                          from_micros(start_us + F.lit(size_us)).alias("window_end"), *keys,
                          F.col("_n").cast("long").alias(count_col))


def counted_spans(df: DataFrame, keys: Sequence[str], ts: str | Column, size_us: int, slide_us: int) -> DataFrame:
    """Rows per key and span of windows, as ``_n``: those that hold a time start at
    ``_from * slide_us`` and so on, before ``_to * slide_us``.

    Sliding counts per key are nearly as many as the rows, so those are dealt out first
    instead of being counted within each task before."""
    us = to_micros(_col(ts))
    first, after = floor_div(us - F.lit(size_us), slide_us) + 1, floor_div(us, slide_us) + 1
    rows = df.select(first.alias("_from"), after.alias("_to"), *keys)
    if keys and size_us != slide_us:
        rows = finely_dealt(rows, "_from", "_to", *keys)
    return rows.groupBy("_from", "_to", *keys).agg(F.count(F.lit(1)).alias("_n"))


def window_runs(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, runs of windows ``_from`` to before ``_to`` that all hold ``_n`` rows.

    A span adds to the count at its first window and takes off after its last one, so a
    key's counts follow from those changes in order. However many windows hold a row, it
    is sorted twice, and no table of all windows and keys is kept in memory.
    """
    dealt = finely_dealt(spans, *keys) if keys else spans
    changes = dealt.select(*keys, F.inline(F.array(
        F.struct(F.col("_from").alias("_at"), F.col("_n").alias("_change")),
        F.struct(F.col("_to").alias("_at"), (-F.col("_n")).alias("_change")))))
    in_order = Window.partitionBy(*keys).orderBy("_at")
    return changes.select(*keys, F.col("_at").alias("_from"), F.lead("_at").over(in_order).alias("_to"),
                          F.sum("_change").over(in_order).alias("_n")).where("_to > _from and _n > 0")


def tumbling_count(df: DataFrame, keys: Sequence[str], ts: str | Column,
                   size: str | int, count_col: str = "cnt") -> DataFrame:
    """Rows per key and tumbling window (a sliding count with slide = size)."""
    return sliding_count(df, keys, ts, size, None, count_col)


def window_rows(df: DataFrame, ts: str | Column, size: str | int,
                slide: str | int | None = None) -> DataFrame:
    """Each row once per window holding it, with window_start / window_end.

    Used where a window needs the rows themselves (distinct counts, lists);
    counts should use :func:`sliding_count`.
    """
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide is not None else size_us
    if size_us % slide_us != 0:
        raise ValueError("size must be a multiple of slide")
    per_window = size_us // slide_us
    pane = pane_index(ts, slide_us)
    if per_window == 1:
        end_pane = pane + 1
    else:
        end_pane = F.explode(F.sequence(pane + 1, pane + per_window))
    out = df.withColumn("_end_pane", end_pane)
    end_us = F.col("_end_pane") * F.lit(slide_us)
    return (out.withColumn("window_start", from_micros(end_us - F.lit(size_us)))
               .withColumn("window_end", from_micros(end_us))
               .drop("_end_pane"))


def min_by_per_window(df: DataFrame, keys: Sequence[str], ts: str | Column,
                      size: str | int, value: str, tie_breakers: Sequence[str],
                      fields: Sequence[str], count_col: str | None = "cnt") -> DataFrame:
    """Per key and tumbling window, the row with the smallest ``value``.

    Ties go to the smallest ``tie_breakers``. ``min`` over a struct whose
    leading fields are the comparison keys is an ordinary partial aggregate,
    so hot keys are combined map-side.
    """
    keys = list(keys)
    packed = F.struct(F.col(value).alias("_v"), *[F.col(c).alias(f"_t{i}") for i, c in
                                                  enumerate(tie_breakers)],
                      *[F.col(c) for c in fields])
    aggs = [F.min(packed).alias("_best")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = (df.withColumn("window_end", window_end_of(ts, size))
             .groupBy(*keys, "window_end").agg(*aggs))
    cols = [*keys, "window_end", *[F.col(f"_best.{c}").alias(c) for c in fields]]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)
