"""Near-duplicate vectors by p-stable hashing.

Random projections of normalised vectors, shifted and cut into cells, fall into the same
cell for vectors that are close. Several projections make a bucket and several tables of
buckets make a miss unlikely; vectors that share a bucket are then compared exactly.

A bucket that holds more than ``BLOCK_ROWS`` vectors is cut into blocks, and each pair of
blocks is compared in a task of its own, so a hot bucket spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp
from eventide.llm.components import connected

#: At a cosine of 0.98, vectors meet in a table with a chance of about 0.5: all 16 tables
#: miss such a pair about once in 60,000 times, and closer pairs less often.
TABLES = 16
_PROJECTIONS = 4
_CELL = 1.0
BLOCK_ROWS = 2048


def _buckets(unit: np.ndarray) -> np.ndarray:
    """Bucket of every vector in every table."""
    random = np.random.default_rng(5)
    projections = random.normal(size=(unit.shape[1], TABLES * _PROJECTIONS))
    cells = np.floor((unit @ projections) / _CELL + random.uniform(size=TABLES * _PROJECTIONS)).astype(np.int64)
    cells = cells.reshape(len(unit), TABLES, _PROJECTIONS).view(np.uint64)
    hashed = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), (len(unit), TABLES)).copy()
    for place in range(_PROJECTIONS):
        hashed = fp.mix(hashed * np.uint64(31) + cells[:, :, place])
    return hashed


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of components, vectors of length one in double precision and which
    rows have one: not null, not zero and all components finite."""
    size = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    first = np.cumsum(size) - size
    for width in np.unique(size[size > 0]):
        rows = np.flatnonzero(size == width)
        vectors = values[first[rows][:, None] + np.arange(width)]
        with np.errstate(all="ignore"):
            largest = np.abs(vectors).max(axis=1, initial=0)
            scaled = vectors / largest[:, None]
            unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        good = np.isfinite(unit).all(axis=1)
        if good.any():
            yield unit[good], rows[good]


def _linked(key: np.ndarray, unit: np.ndarray, table: np.ndarray, block: np.ndarray, cosine: float):
    """Links among the vectors of one pair of blocks: how many each has that no earlier
    table shows, and the smallest key of each one's group."""
    close = unit @ unit.T >= cosine
    np.fill_diagonal(close, False)
    if block[0] != block[-1]:
        close &= block[:, None] != block
    root = np.arange(len(key))
    while True:
        low = np.minimum(root, np.where(close, root, len(key)).min(axis=1))
        low = low[low]
        if (low == root).all():
            break
        root = low
    buckets = _buckets(unit[(some := np.flatnonzero(close.any(axis=1)))])[:, :table]
    fresh = close[np.ix_(some, some)]
    for earlier in buckets.T:
        fresh &= earlier[:, None] != earlier
    count = np.zeros(len(key), np.int64)
    count[some] = fresh.sum(axis=1)
    return some, count[some], key[root[some]]


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``key``, ``links`` and ``root`` of linked vectors, a row for each bucket where links
    were found. ``vectors`` has ``key``, ``label`` and ``embedding``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit, rows in _units(batch.column("embedding")):
                # Only vectors of one label and one number of components meet.
                kind = fp.mix(fp.mix(batch.column("label").to_numpy()[rows].view(np.uint64)) + np.uint64(unit.shape[1]))
                held = np.ascontiguousarray(unit).view(f"V{8 * unit.shape[1]}").ravel().tolist()
                buckets = _buckets(unit)
                for table in range(TABLES):
                    yield pa.RecordBatch.from_pydict({
                        "bucket": fp.mix(buckets[:, table] ^ kind).view(np.int64), "table": np.full(len(rows), table, np.int32),
                        "key": batch.column("key").to_numpy()[rows], "unit": pa.array(held, pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pa.concat_batches([waiting, batch])
            part = waiting.column("part").to_numpy()
            edges = np.flatnonzero(part[1:] != part[:-1]) + 1
            if len(edges):
                yield from groups(waiting.slice(0, edges[-1]), np.concatenate([[0], edges]))
                waiting = waiting.slice(edges[-1])
        if waiting is not None and waiting.num_rows:
            yield from groups(waiting, np.array([0, waiting.num_rows]))

    def groups(batch: pa.RecordBatch, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, table, block = (batch.column(name).to_numpy() for name in ("key", "table", "block"))
        found = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                unit = np.frombuffer(b"".join(batch.column("unit").slice(a, b - a).to_pylist())).reshape(b - a, -1)
                some, links, root = _linked(key[a:b], unit, table[a], block[a:b], cosine)
                found.append((key[a:b][some], links, root))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["key", "links", "root"])

    entries = ex.written(vectors.select("key", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(
        spread, "bucket long, table int, key long, unit binary"), "vector-buckets")
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("rows"), blocks.alias("blocks")).where("rows > 1")
    # Block b of n takes part in n comparisons: with itself and with every other block.
    placed = entries.join(shared.select("bucket", "blocks"), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "part", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.select("part", "table", "block", "key", "unit").repartition(partitions, "part").sortWithinPartitions(
        "part", "block").mapInArrow(compare, "key long, links long, root long")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label and length whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``label`` and ``embedding``; ignores other columns. Returns a row for
    each input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether it is the vector's own). Vectors that are null, zero or
    not finite, and rows without a label, have no links. Rows repeated in full count once.
    """
    ex.prepare(vectors.sparkSession)
    keyed = vectors.select("vec_id", "label", "embedding", F.xxhash64("vec_id", "label", "embedding").alias("key"))
    usable = keyed.where("vec_id is not null and label is not null and embedding is not null "
                         "and not exists(embedding, x -> x is null)")
    found = ex.written(vector_links(usable.dropDuplicates(["key"]), cosine), "vector-links")
    groups = connected(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    ids = keyed.select("key", "vec_id").distinct()
    members = groups.withColumnRenamed("item", "key").join(ids, "key")
    lowest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = members.join(lowest, "component").select("key", "component_id").join(
        found.groupBy("key").agg(F.sum("links").alias("n_links")), "key")
    own = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(linked, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings of one label."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
