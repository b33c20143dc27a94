"""Compression of vectors to short codes, one byte for each of their parts.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks start from the vectors with the smallest
ids and move to the means of the parts that choose each entry.

The nearest entry is found by equal-average search: entries are sorted by the sum of their
components and tried outwards from the part's own sum. Two parts of ``d`` components whose
sums differ by ``g`` are at least ``g * g / d`` apart (squared), so the search stops once
that exceeds the best distance. Components are whole numbers, which makes every distance,
tie and mean exact and the same on any number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exchange as ex

PARTS = 16
#: At most 256, so that an entry's number fits a byte.
ENTRIES = 64
ROUNDS = 2
#: Steps to a component of one.
SCALE = 256
#: Largest component of a vector; beyond it, squared distances might not fit a long.
LARGEST = float(1 << 16)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; ties go to the first."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sorted_entries, sums = entries[order], entries.sum(axis=1)[order]
    own, last, width = points.sum(axis=1), len(entries) - 1, points.shape[1]
    above = np.searchsorted(sums, own)
    below = above - 1
    far = np.int64(1 << 31)
    best = np.full(len(points), np.iinfo(np.int64).max // width)
    chosen = np.full(len(points), len(entries))
    left = np.arange(len(points))
    while len(left):
        down, up = below[left], above[left]
        gap_down = np.where(down >= 0, own[left] - sums[np.maximum(down, 0)], far)
        gap_up = np.where(up <= last, sums[np.minimum(up, last)] - own[left], far)
        gap, downwards = np.minimum(gap_down, gap_up), gap_down <= gap_up
        open_ = (gap < far) & (gap * gap <= best[left] * width)
        left, downwards = left[open_], downwards[open_]
        place = np.where(downwards, below[left], above[left])
        distance = np.square(points[left] - sorted_entries[place]).sum(axis=1)
        closer = (distance < best[left]) | ((distance == best[left]) & (order[place] < chosen[left]))
        best[left[closer]], chosen[left[closer]] = distance[closer], order[place[closer]]
        below[left[downwards]] -= 1
        above[left[~downwards]] += 1
    return chosen, best


def _steps(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, by vector, part and place."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Rows whose vector can be coded: it has no null, infinite or undefined component, none
    beyond ``LARGEST``, and the length of the vector with the smallest ``vec_id``."""
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = vectors.where(fine & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    size = whole.select(F.size("embedding").alias("size"), "vec_id").orderBy(F.asc_nulls_last("vec_id"), "size").first()
    return whole.where(F.size("embedding") == (size["size"] if size else 0))


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and place, learned from all ``usable_vectors``."""
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    books = _steps(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts that choose it. What
    comes back has one row for each component of the codebooks, however many vectors there are."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            points = _steps(batch.column("embedding"), len(books))
            for part, book in enumerate(books):
                chosen, _ = nearest(points[:, part], book)
                np.add.at(total[part], chosen, points[:, part])
                count[part] += np.bincount(chosen, minlength=len(book))
        part, entry, place = (axis.ravel() for axis in np.indices(books.shape))
        used = count[part, entry] > 0
        yield pa.RecordBatch.from_pydict({
            "part": part[used], "entry": entry[used], "place": place[used],
            "total": total.ravel()[used], "n": count[part, entry][used]})

    found = vectors.select("embedding").mapInArrow(sums, "part long, entry long, place long, total long, n long")
    moved = books.copy()
    for row in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return moved


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` of ``usable_vectors`` with ``code``, a byte for each part, and
    ``error``, the squared distance between the vector and what its code stands for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _steps(batch.column("embedding"), len(books))
            found = [nearest(points[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(np.sum([distance for _, distance in found], axis=0))], names=["vec_id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode_vector(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in the steps of the codebooks."""
    return np.concatenate([book[entry] for book, entry in zip(books, code, strict=True)])


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all usable embeddings, with each label's total error (rows without a label
    count as one) and a digest of the codebooks."""
    vectors = usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    books = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = ex.written(encode_vectors(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
