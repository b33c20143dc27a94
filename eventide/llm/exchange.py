"""Exchange of fingerprints between tasks, and tables written between stages.

A task packs what it has to send into one binary value per target and batch
instead of one row per fingerprint. That keeps millions of fingerprints a second
out of the row format, while Spark still partitions, shuffles and retries the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_work_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_PER_TASK = 8
#: Entries that a task gathers before it packs and sends them.
_PACK = 1_000_000
#: Entries that a group of its own is worth.
_LEAST = 50_000

#: A hash for each entry that names its group, and the columns to send.
Part = tuple[np.ndarray, dict[str, np.ndarray]]


def prepare(spark: SparkSession) -> None:
    """Bounded Arrow batches, and shuffle files that go once their stage is written."""
    spark.conf.set(_BATCH_ROWS, "256")
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a stage to the shared checkpoint folder and read it back, so that later
    stages don't repeat it and survive lost executors."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    rows = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(min(256, int(rows))))  # texts may be long
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)


#: What the last task of this process left for the next one, by how it was made.
_LEFT: dict[tuple, object] = {}


@contextmanager
def reused[T](make: Callable[..., T], *sources: bytes) -> Iterator[T]:
    """``make(*sources)``, or the one that an earlier task of the same Python worker made, with
    all that it has learned. After an error it isn't used again."""
    made = _LEFT.pop((make, *sources), None)
    _LEFT.clear()
    made = make(*sources) if made is None else made
    yield made
    _LEFT[make, *sources] = made


def targets(spark: SparkSession, entries: int | None = None) -> int:
    """Number of packed groups; each task of an exchange takes several, one after the other.
    If the number of ``entries`` is known, few have few groups: every task sends each group a
    row, which would otherwise hold next to nothing."""
    most = _PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return most if entries is None else min(most, 1 + entries // _LEAST)


def packed(route: np.ndarray, groups: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group that ``route`` (a hash) names, its columns as bytes."""
    group = (route % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    out = {"target": pa.array(present, pa.int32())}
    for name, values in columns.items():
        moved, size = np.ascontiguousarray(values[order]), values.dtype.itemsize
        offsets = np.append(first, len(order)).astype(np.int32) * size
        out[name] = pa.Array.from_buffers(
            pa.binary(), len(present), [None, pa.py_buffer(offsets), pa.py_buffer(moved)])
    return pa.RecordBatch.from_pydict(out)


def sends(produce: Callable[[pa.RecordBatch], list[Part] | None],
          groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn what ``produce`` makes of each batch into packed rows. A result may have
    several parts with entries of different numbers for the same groups."""
    def packs(waiting: list[list[Part]]) -> pa.RecordBatch:
        batches = []
        for parts in zip(*waiting, strict=True):
            columns = {name: np.concatenate([part[1][name] for part in parts]) for name in parts[0][1]}
            batches.append(packed(np.concatenate([part[0] for part in parts]), groups, columns))
        columns = {name: batch.column(name) for batch in batches for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            parts = produce(batch)
            if parts is None or not len(parts[0][0]):
                continue
            waiting.append(parts)
            size += max(len(part[0]) for part in parts)
            if size >= _PACK:
                yield packs(waiting)
                waiting, size = [], 0
        if waiting:
            yield packs(waiting)
    return run


def _entries(column: pa.Array, kind: str, begin: int, end: int) -> np.ndarray:
    """What neighbouring rows of a packed column hold, without a copy."""
    first, last = np.frombuffer(column.buffers()[1], np.int32)[[column.offset + begin, column.offset + end]]
    return np.frombuffer(column.buffers()[2], np.uint8)[first:last].view(kind)


def exchanged(sent: DataFrame, columns: dict[str, str], judge: Callable[..., pa.RecordBatch],
              schema: str, with_target: bool = False) -> DataFrame:
    """Bring equal routes together and call ``judge`` once a target with all it got.

    ``columns`` names the packed columns and their numpy types. Spark sorts a task's rows by
    target, on disk where memory is short, so a task holds the entries of one target at a
    time. ``with_target`` also hands over the number of the target for each entry.
    """
    def verdicts(target: int, parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        arrays = {name: np.concatenate([part[name] for part in parts]) for name in columns}
        parts.clear()
        if with_target:
            arrays["target"] = np.full(len(arrays[next(iter(columns))]), target, np.int32)
        result = judge(**arrays)
        for at in range(0, result.num_rows, 100_000):
            yield result.slice(at, 100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = -1, []
        for batch in batches:
            target = batch.column("target").to_numpy()
            edges = [*np.flatnonzero(np.append(True, target[1:] != target[:-1])[:len(target)]).tolist(), len(target)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if target[begin] != current:
                    if parts:
                        yield from verdicts(current, parts)
                    current = target[begin]
                parts.append({name: _entries(batch.column(name), kind, begin, end) for name, kind in columns.items()})
        if parts:
            yield from verdicts(current, parts)

    partitions = int(sent.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(partitions, "target").sortWithinPartitions("target").mapInArrow(run, schema)


def carried(df: DataFrame, *more: Column) -> DataFrame:
    """Each whole row as the struct ``row``, so that its column names can't clash with
    those of an operator, and further columns beside it."""
    return df.select(F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("row"), *more)


def with_results(df: DataFrame, carried_from: DataFrame, results: list[str]) -> DataFrame:
    """The columns of the carried rows and the results; on a clash the result stands."""
    kept = [F.col("row").getField(name).alias(name) if name not in results else F.col(name)
            for name in carried_from.columns]
    return df.select(*kept, *[name for name in results if name not in carried_from.columns])


def text_key() -> Column:
    """Joins verdicts to texts. Rows equal in id and text get equal verdicts, so they
    may share a key; a null id is allowed."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def smallest(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the smallest value among the entries of its group."""
    _, group = np.unique(groups, return_inverse=True)
    low = np.full(group.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(low, group, values)
    return low[group]
