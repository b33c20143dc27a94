"""Quality grades of texts by ordinal regression on rated examples.

A single score, the sum of the weights of a text's hashed features, is compared with
ordered thresholds (a cumulative-link model): the chance of a grade above k is the
logistic function of the score less threshold k. That gives an expected grade and, for
selection, the chance of at least a wanted grade.

Features are which words a text holds, which word ends, and whether words repeat at once.
The model is fitted on a bounded number of rated rows and applied to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp

#: Rated rows that the model is fitted on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
_BITS = 18
#: Examples that must share a feature before it gets a weight.
_LEAST = 4


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, a column each."""
        return _logistic(scores[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of every text, and where each text's begin."""
    flat, offsets = fp.text_bytes(column, lower=True)
    begin, end, first = fp.find_words(flat, offsets, fp.SPACED)
    words = fp.word_hashes(flat, begin, end)
    tails = fp.word_hashes(flat, np.maximum(begin, end - 2), end) + np.uint64(1)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    again = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1])) + 1
    hashed = np.concatenate([words, fp.mix(tails), np.zeros(len(again), np.uint64)]) >> np.uint64(64 - _BITS)
    key = np.sort((np.concatenate([text, text, text[again]]) << _BITS) | hashed.astype(np.int64))
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    return key & ((1 << _BITS) - 1), np.searchsorted(key >> _BITS, np.arange(len(column) + 1))


def fit(features: np.ndarray, first: np.ndarray, grades: np.ndarray, levels: int, rounds: int = 12) -> OrdinalModel:
    """Fit by adaptive gradient steps over small batches of examples in a fixed order."""
    common = np.bincount(features, minlength=1 << _BITS) >= _LEAST
    weights, thresholds = np.zeros(1 << _BITS), np.linspace(-1, 1, levels - 1)
    seen, seen_thresholds = np.full(1 << _BITS, 1e-2), np.full(levels - 1, 1e-2)
    count, random = np.diff(first), np.random.default_rng(7)
    steps = np.arange(levels - 1)
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(grades)), max(1, len(grades) // 64)):
            held = features[fp.consecutive(first[rows], count[rows])]
            row = np.repeat(np.arange(len(rows)), count[rows])[common[held]]
            held = held[common[held]]
            scores = np.bincount(row, weights[held], minlength=len(rows))
            above = _logistic(scores[:, None] - thresholds)
            edge = np.concatenate([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))], axis=1)
            grade = grades[rows]
            chance = np.maximum(edge[np.arange(len(rows)), grade] - edge[np.arange(len(rows)), grade + 1], 1e-9)
            slope = above * (1 - above)
            sign = (steps == grade[:, None] - 1).astype(float) - (steps == grade[:, None])
            pull = sign * slope / chance[:, None]
            change = np.bincount(held, pull.sum(axis=1)[row], minlength=1 << _BITS) / len(rows) - 1e-5 * weights
            seen += change ** 2
            weights += 0.3 * change / np.sqrt(seen)
            change = -pull.mean(axis=0)
            seen_thresholds += change ** 2
            thresholds = np.sort(thresholds + 0.1 * change / np.sqrt(seen_thresholds))
    return OrdinalModel((weights * common).astype(np.float32), thresholds)


def train(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = SAMPLE_ROWS) -> OrdinalModel:
    """``ratings`` has ``doc_id`` and ``grade`` from 0 to ``levels`` - 1; rows without
    either are left out. At most ``sample`` of them are used."""
    chosen = ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade").orderBy(
        F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, first = text_features(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "grade": batch.column("grade"),
                "features": [features[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        run, "doc_id long, grade int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    if not rows.num_rows:
        return OrdinalModel(np.zeros(1 << _BITS, np.float32), np.linspace(-1, 1, levels - 1))
    held = rows.column("features").to_pylist()
    first = np.concatenate([[0], np.cumsum([len(x) // 4 for x in held])])
    return fit(np.frombuffer(b"".join(held), np.int32), first, rows.column("grade").to_numpy().astype(np.int64), levels)


def grade_texts(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``above`` (the chance of a grade above each threshold),
    replacing columns of those names. Needs ``text``; a null or empty text has no features
    and gets the chances of a score of 0."""
    ex.prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = ex.carried(docs, F.col("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("above", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, first = text_features(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(shared.value.weights[features], dtype=np.float64)])
            above = shared.value.above(total[first[1:]] - total[first[:-1]])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "expected_grade": above.sum(axis=1), "above": pa.array(list(above), pa.list_(pa.float64()))})

    return ex.with_results(rows.mapInArrow(run, schema), docs, ["expected_grade", "above"])


def grades(labels: DataFrame) -> DataFrame:
    """Three grades from two labels: 0 toxic, 1 poor, 2 good. Rows that lack a label that
    decides are left out."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, F.col("quality") + 1).cast("int").alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its expected grade (0 toxic, 1 poor, 2 good), the chance that it is
    good, and whether to keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(docs, grades(spark.read.parquet(f"{folder}/labels.parquet")), levels=3)
    good = F.col("above")[1]
    return grade_texts(docs, model).select("doc_id", "expected_grade", good.alias("p_good"), (good >= 0.5).alias("keep"))
