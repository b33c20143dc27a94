"""Language of whole texts, by a convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes. Filters of several widths slide
over each window, the strongest response of each filter is kept, and a softmax turns the
responses into chances. The windows' chances are averaged over a text. The network is
trained in numpy on a bounded number of labelled texts; every text is predicted whole.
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

#: Labelled texts that the network is trained on at most, chosen by a hash of their ids.
SAMPLE_ROWS = 4_000
WINDOW_BYTES = 128
_WIDTHS = (2, 3, 4)
_FILTERS = 16
_BLOCK = 512


@dataclass
class ByteNetwork:
    """For each width one table a byte place (256 bytes by filters), and the last layer."""

    languages: list[str]
    tables: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    training: bool = False

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter to each window, and where it is."""
        strongest, places = [], []
        for tables in self.tables:
            length = windows.shape[1] - len(tables) + 1
            total = np.take(tables[0], windows[:, :length], axis=0)
            for place in range(1, len(tables)):
                total += np.take(tables[place], windows[:, place:place + length], axis=0)
            places.append(total.argmax(axis=1) if self.training else np.zeros(0))
            strongest.append(total.max(axis=1))
        return np.maximum(np.concatenate(strongest, axis=1), 0), places

    def chances(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.responses(windows)[0] @ self.output + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def byte_windows(column: pa.Array, size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled with zero bytes, and the
    number of each window's text."""
    flat, offsets = fp.text_bytes(column, lower=True)
    length = np.diff(offsets)
    count = -(-length // size)
    text = np.repeat(np.arange(len(length)), count)
    place = fp.consecutive(np.zeros(len(count), np.int64), count) * size
    at = (offsets[text] + place)[:, None] + np.arange(size)
    padded = np.append(flat, np.uint8(0))
    return np.where(at < offsets[1:][text][:, None], padded[np.minimum(at, len(flat))], 0).astype(np.uint8), text


def fit(windows: np.ndarray, languages: list[str], answers: np.ndarray, rounds: int = 4) -> ByteNetwork:
    """Adaptive gradient steps over small batches. Only the place of a filter's strongest
    response passes the error on, so a step changes few table entries."""
    random = np.random.default_rng(11)
    network = ByteNetwork(languages, [random.normal(0, 0.1, (width, 256, _FILTERS)).astype(np.float32) for width in _WIDTHS],
                          random.normal(0, 0.1, (len(_WIDTHS) * _FILTERS, len(languages))), np.zeros(len(languages)), training=True)
    seen = [np.full_like(table, 1e-2) for table in network.tables]
    seen_output = np.full_like(network.output, 1e-2)
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
            held, places = network.responses(windows[rows])
            error = _softmax(held @ network.output + network.bias)
            error[np.arange(len(rows)), answers[rows]] -= 1
            error /= len(rows)
            back = (error @ network.output.T) * (held > 0)
            change = held.T @ error
            seen_output += change ** 2
            network.output -= 0.1 * change / np.sqrt(seen_output)
            network.bias -= 0.1 * error.sum(axis=0)
            for k, (table, place) in enumerate(zip(network.tables, places, strict=True)):
                part = back[:, k * _FILTERS:(k + 1) * _FILTERS]
                change = np.zeros_like(table)
                for step in range(len(table)):
                    byte = windows[rows[:, None], place + step]
                    np.add.at(change[step], (byte, np.arange(_FILTERS)), part)
                seen[k] += change ** 2
                table -= 0.05 * change / np.sqrt(seen[k])
    network.training = False
    network.output, network.bias = network.output.astype(np.float32), network.bias.astype(np.float32)
    return network


def train(labelled: DataFrame, sample: int = SAMPLE_ROWS) -> ByteNetwork | None:
    """Train on ``doc_id``, ``text`` and ``lang``. Rows without a language or a text are
    left out; without any row there is no network. Up to eight windows spread over each
    text are used."""
    chosen = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang").orderBy(
        F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"), "lang").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, text = byte_windows(batch.column("text"))
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            spread = [windows[np.unique(np.linspace(a, b - 1, 8).astype(int))].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "windows": spread})

    rows = chosen.mapInArrow(run, "lang string, windows binary").toArrow()
    if not rows.num_rows:
        return None
    held, names = rows.column("windows").to_pylist(), rows.column("lang").to_pylist()
    languages = sorted(set(names))
    answers = np.repeat([languages.index(name) for name in names], [len(x) // WINDOW_BYTES for x in held])
    return fit(np.frombuffer(b"".join(held), np.uint8).reshape(-1, WINDOW_BYTES), languages, answers)


def detect_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its chance), replacing columns of those names.
    Needs ``text``. A text that is null or has no letter is ``und`` with score 0, as is
    every text where there is no network."""
    ex.prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = ex.carried(docs, F.col("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            names, scores = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            if network is not None:
                windows, text = byte_windows(batch.column("text"))
                total = np.zeros((batch.num_rows, len(network.languages)))
                for at in range(0, len(windows), _BLOCK):
                    np.add.at(total, text[at:at + _BLOCK], network.chances(windows[at:at + _BLOCK]))
                told = np.flatnonzero(batch.column("letters").to_numpy(zero_copy_only=False))
                names[told] = np.array(network.languages, object)[total[told].argmax(axis=1)]
                scores[told] = total[told].max(axis=1) / total[told].sum(axis=1)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "lang_pred": pa.array(names, pa.string()),
                                              "score": np.clip(scores, 0, 1)})

    return ex.with_results(rows.mapInArrow(run, schema), docs, ["lang_pred", "score"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its predicted language. A quarter of the documents, by a checksum of
    their ids, is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    network = train(docs.where(part != 2).select("doc_id", "text", "lang"))
    return detect_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
