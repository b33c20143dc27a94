"""Extension points: Python logic applied per row batch, per task or per group.

These are the slow path, used where built-in expressions cannot state the
logic; data moves to Python in Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, dict], pd.DataFrame],
                   schema: str, setup: Callable[[], dict] | None = None,
                   teardown: Callable[[dict], None] | None = None) -> DataFrame:
    """Run ``fn`` over each task's batches, with setup before and teardown after.

    ``setup`` returns a context (connections, models, counters) shared by the
    task's batches; ``teardown`` runs even when ``fn`` fails.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else {}
        try:
            for batch in batches:
                yield fn(batch, ctx)
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(per_task, schema)


def id_lengths_per_task(df: DataFrame) -> DataFrame:
    """(seq, id, id_length in code points, task index) via a per-task mapper."""

    def setup() -> dict:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        return {"task": ctx.partitionId() if ctx is not None else 0, "rows": 0}

    def fn(batch: pd.DataFrame, ctx: dict) -> pd.DataFrame:
        ctx["rows"] += len(batch)
        lengths = batch["id"].map(lambda s: None if s is None else len(s))
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"],
                             "id_length": lengths.astype("Int32"),
                             "task": pd.Series([ctx["task"]] * len(batch), dtype="int32")})

    def teardown(ctx: dict) -> None:
        ctx.clear()

    return map_partitions(df, fn, "seq long, id string, id_length int, task int", setup, teardown)


def map_rows(df: DataFrame, fn: Callable[[pd.Series], pd.Series], column: str,
             output: str, return_type: str) -> DataFrame:
    """One value out per value in, computed on Arrow batches."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output, udf(F.col(column)))


def aggregate_with(df: DataFrame, keys: list[str], fn: Callable[[pd.Series], object],
                   column: str, output: str, return_type: str) -> DataFrame:
    """A grouped aggregate written in pandas (series in, scalar out)."""
    udf = F.pandas_udf(fn, return_type, F.PandasUDFType.GROUPED_AGG)
    return df.groupBy(*keys).agg(udf(F.col(column)).alias(output))


def apply_per_group(df: DataFrame, keys: list[str],
                    fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Whole groups to pandas and back; only for groups of bounded size."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def flat_map_rows(df: DataFrame, expand, alias: str = "item") -> DataFrame:
    """Zero or more rows out per row in: ``expand`` maps a row's columns to an
    array column, which is exploded (an empty array drops the row)."""
    return df.withColumn(alias, F.explode(expand))


def apply_window(df: DataFrame, keys: list[str], ts: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Whole tumbling windows of a key to pandas (``window_end`` added first).

    For window logic no built-in aggregate states; each window of a key must
    fit one task.
    """
    from .windows import window_end_of

    return (df.withColumn("window_end", window_end_of(ts, size))
              .groupBy(*keys, "window_end").applyInPandas(fn, schema))


def process_keyed(df: DataFrame, keys: list[str], fn, output_schema, state_schema,
                  timeout: str = "NoTimeout") -> DataFrame:
    """A keyed processor with state and timers on a stream.

    ``fn(key, batches, state)`` receives the key's rows of a micro-batch as
    pandas frames and a ``GroupState`` (value, ``setTimeoutTimestamp``,
    ``getCurrentWatermarkMs``, ``hasTimedOut``) and yields output frames;
    ``timeout`` is ``NoTimeout``, ``EventTimeTimeout`` (needs a watermark) or
    ``ProcessingTimeTimeout``.
    """
    return df.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema,
                                                    "append", timeout)
