"""Windowed streams whose lateness is judged row by row.

Spark's watermark advances once per micro-batch. These jobs instead judge
every row against ``m``, the largest event time among rows that arrived
before it, so the result does not depend on how the feed is cut into
micro-batches. Each micro-batch (``foreachBatch``):

1. takes ``m0``, the largest event time of all earlier batches, from the
   progress table (one row per batch);
2. computes every row's ``m`` as the larger of ``m0`` and the exclusive
   running maximum inside the batch (a bucketed scan, see
   :mod:`eventide.operators.running`);
3. keeps each (row, window) pair unless ``m >= window_end + delay`` and
   writes the batch's partial aggregates ("contributions") per window;
4. finalizes the windows that no later row can enter any more --
   ``window_end + delay <= M``, the new largest event time -- from this
   batch's contributions and those earlier batches stored, writes them as
   this batch's output, and stores only the contributions of windows that
   are still open.

Everything a batch writes is keyed by its batch id and derived only from
earlier batches, so a batch replayed after a failure rewrites identical
output. ``finish`` emits the windows still open when the input ends.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import duration_us
from ..operators.running import Scan, ordered_scan
from .common import batch_path, read_batches, run_available, write_batch

PROGRESS = T.StructType([T.StructField("batch_id", T.LongType()),
                         T.StructField("m_before", T.LongType()),
                         T.StructField("m_after", T.LongType())])


@dataclass
class LateAwareWindows:
    """One late-aware windowed job.

    ``event_us``      -- event time of a row in microseconds;
    ``rows``          -- the rows of a batch that advance ``m`` (after parsing);
    ``contribute``    -- (rows with ``_m``, delay) -> partial aggregates with a
                         ``window_end_us`` column; with ``first_end_us`` too,
                         one counts in all windows that end from then on;
    ``contrib_schema``-- schema of those partial aggregates;
    ``finalize``      -- partial aggregates of some windows -> final rows;
    ``delay``         -- windows close for good at end + delay;
    ``side_outputs``  -- optional (rows with ``_m``) -> {name: DataFrame}.
    """

    spark: SparkSession
    work: str
    event_us: Callable[[DataFrame], Column]
    contribute: Callable[[DataFrame], DataFrame]
    contrib_schema: T.StructType
    finalize: Callable[[DataFrame], DataFrame]
    delay: str | int
    rows: Callable[[DataFrame], DataFrame] = lambda df: df
    side_outputs: Callable[[DataFrame], dict[str, DataFrame]] | None = None
    arrival: str = "seq"

    @property
    def progress_root(self) -> str:
        return f"{self.work}/progress"

    @property
    def contrib_root(self) -> str:
        return f"{self.work}/contributions"

    @property
    def out_root(self) -> str:
        return f"{self.work}/out"

    def _m_before(self, batch_id: int) -> int | None:
        prog = read_batches(self.spark, self.progress_root, PROGRESS)
        row = prog.where(F.col("batch_id") < batch_id).agg(F.max("m_after").alias("m")).first()
        return row["m"]

    def _stored(self, before_batch: int | None) -> DataFrame:
        """Contributions stored by batches before ``before_batch`` (all if None)."""
        schema = T.StructType(self.contrib_schema.fields
                              + [T.StructField("batch_id", T.LongType())])
        stored = read_batches(self.spark, self.contrib_root, schema)
        if before_batch is not None:
            stored = stored.where(F.col("batch_id") < before_batch)
        return stored.drop("batch_id")

    @staticmethod
    def _in_range(lo_excl: int | None, hi_incl: int | None):
        cond = F.lit(True)
        if lo_excl is not None:
            cond = cond & (F.col("window_end_us") > F.lit(lo_excl))
        if hi_incl is not None:
            cond = cond & (F.col("window_end_us") <= F.lit(hi_incl))
        return cond

    def _emit(self, contrib: DataFrame, lo_excl: int | None, hi_incl: int | None,
              target: str) -> None:
        if "first_end_us" in contrib.columns:
            first, last = F.col("first_end_us"), F.col("window_end_us")
            contrib = contrib.withColumns({
                "first_end_us": first if lo_excl is None else F.greatest(first, F.lit(lo_excl + 1)),
                "window_end_us": last if hi_incl is None else F.least(last, F.lit(hi_incl))}).where("first_end_us <= window_end_us")
        ready = contrib.where(self._in_range(lo_excl, hi_incl))
        self.finalize(ready).write.mode("overwrite").parquet(target)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.rows(batch).withColumn("_t", self.event_us(batch)).persist()
        try:
            # This also fills the cache, so the batch's plan runs once.
            count, newest = rows.agg(F.count(F.lit(1)), F.max("_t")).first()
            # A micro-batch without rows (Spark runs one to advance a watermark)
            # moves no largest event time and closes no window.
            if count or self.side_outputs:
                self._process(rows, newest, batch_id, self._m_before(batch_id), duration_us(self.delay))
        finally:
            rows.unpersist()

    def _process(self, rows: DataFrame, newest: int | None, batch_id: int, m0: int | None, delay_us: int) -> None:
        scanned = ordered_scan(rows, [], [self.arrival],
                               [Scan("_m_in", "max", F.col("_t"), inclusive=False)])
        m = F.col("_m_in") if m0 is None else F.greatest(F.col("_m_in"), F.lit(m0))
        seen = scanned.withColumn("_m", m).persist()
        contrib = None
        try:
            m_after = max((v for v in (m0, newest) if v is not None), default=None)
            contrib = self.contribute(seen).select(*self.contrib_schema.fieldNames()).persist()
            hi = None if m_after is None else m_after - delay_us
            if hi is not None:
                lo = None if m0 is None else m0 - delay_us
                ready = self._stored(batch_id).unionByName(contrib)
                self._emit(ready, lo, hi, batch_path(self.out_root, batch_id))
            still_open = contrib if hi is None else contrib.where(F.col("window_end_us") > hi)
            write_batch(still_open, self.contrib_root, batch_id)
            if self.side_outputs:
                for name, df in self.side_outputs(seen).items():
                    write_batch(df, f"{self.work}/{name}", batch_id)
        finally:
            if contrib is not None:
                contrib.unpersist()
            seen.unpersist()
        progress = self.spark.createDataFrame([(batch_id, m0, m_after)], PROGRESS)
        write_batch(progress, self.progress_root, batch_id)

    def run(self, stream: DataFrame, idle_batches: bool = True) -> None:
        run_available(stream.writeStream.foreachBatch(self.process), f"{self.work}/checkpoint",
                      spark=self.spark, idle_batches=idle_batches)

    def finish(self) -> None:
        """End of input: emit the windows that are still open."""
        m = self._m_before(1 << 62)
        lo = None if m is None else m - duration_us(self.delay)
        self._emit(self._stored(None), lo, None, f"{self.out_root}/batch_id=final")

    def result(self, schema: T.StructType) -> DataFrame:
        return read_batches(self.spark, self.out_root, schema)


def first_kept_window(rows: DataFrame, size: str, slide: str | None, delay_us: int) -> DataFrame:
    """Add ``_pane`` and ``_j0``: the row lies in windows ending at
    ``(_pane + j) * slide`` for j = 1 .. size/slide, and is kept in those with
    j >= _j0 (window ends rise while the row's ``_m`` is fixed).
    """
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide else size_us
    t = F.col("_t")
    pane = F.call_function("div", t - F.pmod(t, F.lit(slide_us)), F.lit(slide_us))
    lim = F.col("_m") - F.lit(delay_us)
    lim_pane = F.call_function("div", lim - F.pmod(lim, F.lit(slide_us)), F.lit(slide_us))
    j0 = F.when(F.col("_m").isNull(), F.lit(1)).otherwise(
        F.greatest(F.lit(1), lim_pane - pane + 1))
    return rows.withColumn("_pane", pane).withColumn("_j0", j0.cast("long"))


def kept_windows(grouped: DataFrame, size: str, slide: str | None) -> DataFrame:
    """Turn (``_pane``, ``_j0``) groups into the ends of their first and last kept window,
    ``first_end_us`` and ``window_end_us``."""
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide else size_us
    per = size_us // slide_us
    ends = {"first_end_us": (F.col("_pane") + F.col("_j0")) * F.lit(slide_us),
            "window_end_us": (F.col("_pane") + per) * F.lit(slide_us)}
    return grouped.where(F.col("_j0") <= per).withColumns(ends).drop("_pane", "_j0")


def exploded_windows(rows: DataFrame, size: str, slide: str | None) -> DataFrame:
    """Each row once per sliding window, with ``window_end_us``."""
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide else size_us
    t = F.col("_t")
    pane = F.call_function("div", t - F.pmod(t, F.lit(slide_us)), F.lit(slide_us))
    per = size_us // slide_us
    ends = (F.sequence((pane + 1) * F.lit(slide_us), (pane + per) * F.lit(slide_us),
                       F.lit(slide_us)))
    return rows.withColumn("window_end_us", F.explode(ends))


def kept_in_window(delay_us: int) -> Column:
    """A row stays in a window unless earlier arrivals passed its end + delay."""
    return F.col("_m").isNull() | (F.col("_m") < F.col("window_end_us") + F.lit(delay_us))


def to_timestamp_col(us: str) -> Column:
    return F.timestamp_micros(F.col(us))
