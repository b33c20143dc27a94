"""Top-n per group.

``row_number() <= n`` over a window is planned as a WindowGroupLimit: each
map task keeps only its local top n per group before the shuffle, so a group
that holds millions of candidates sends at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import duration_us, from_micros
from .windows import counted_spans, window_runs

#: Counts that a task gathers before it drops all but the first of each window.
_GATHERED = 200_000


def top_n_per(df: DataFrame, group: Sequence[str], order: Sequence[Column],
              n: int, rank_col: str = "rnk") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked 1..n.

    ``order`` must end in a unique tie breaker for the ranking to be
    deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n)
              .withColumn(rank_col, F.col(rank_col).cast("int")))


def _first_of_windows(rows: pa.Table, n: int) -> tuple[pa.Table, np.ndarray]:
    """The ``n`` largest counts of each window, and their ranks from 0."""
    order = pc.sort_indices(rows, sort_keys=[("_window", "ascending"), ("_n", "descending"), ("_key", "ascending")],
                            null_placement="at_start")
    rows = rows.take(order)
    window = rows["_window"].to_numpy()
    rank = np.arange(len(window)) - np.searchsorted(window, window)
    return rows.filter(pa.array(rank < n)), rank[rank < n]


def top_of_runs(runs: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` most frequent values of ``key`` per window, ranked as ``rnk``, from
    :func:`~eventide.operators.windows.window_runs`; columns ``_window, <key>, _n, rnk``.

    Each task keeps its best counts of every window while it reads, and drops smaller ones
    at once, so the counts of all keys and windows are neither sorted nor shuffled.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = least = np.zeros(0, np.int64)  # windows with n counts, and the smallest of those
        waiting, size = [], 0
        for batch in batches:
            start, end, count = (batch.column(name).to_numpy() for name in ("_from", "_to", "_n"))
            step = max(1, _GATHERED // int((end - start).max(initial=1)))
            for begin in range(0, len(start), step):
                times = (end - start)[begin:begin + step]
                row = np.repeat(np.arange(begin, begin + len(times)), times)
                window = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                if len(full):
                    at = np.minimum(np.searchsorted(full, window), len(full) - 1)
                    kept = (full[at] != window) | (count[row] >= least[at])
                    row, window = row[kept], window[kept]
                waiting.append(pa.table({"_window": window, "_key": batch.column("_key").take(pa.array(row)), "_n": count[row]}))
                size += len(row)
                if size >= _GATHERED:
                    first, rank = _first_of_windows(pa.concat_tables(waiting), n)
                    full, least = (first[name].to_numpy()[rank == n - 1] for name in ("_window", "_n"))
                    waiting, size = [first], 0
        if waiting:
            yield from _first_of_windows(pa.concat_tables(waiting), n)[0].to_batches()

    kind = runs.schema[key].dataType.simpleString()
    counts = runs.select("_from", "_to", F.col(key).alias("_key"), "_n").mapInArrow(
        best, f"_window long, _key {kind}, _n long").withColumnRenamed("_key", key)
    return top_n_per(counts, ["_window"], [F.col("_n").desc(), F.col(key).asc()], n)


def sliding_top_n(df: DataFrame, key: str, ts: str | Column, size: str, slide: str,
                  n: int) -> DataFrame:
    """The ``n`` most frequent values of ``key`` in every sliding window.

    Ranked by count descending, then by the smaller key; output columns
    ``window_end, rnk, <key>, cnt``.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    top = top_of_runs(window_runs(counted_spans(df, [key], ts, size_us, slide_us), [key]), key, n)
    end = from_micros(F.col("_window") * F.lit(slide_us) + F.lit(size_us))
    return top.select(end.alias("window_end"), "rnk", key, F.col("_n").alias("cnt"))
