"""Removal of passages that occur more than once in a corpus, by doubling windows.

A passage counts as repeated when ``length`` consecutive words of it start anywhere
else, in another document or in the same one. Comparing every window of that length
would exchange a fingerprint for each word, so short windows are compared first and
only those that repeat are extended to twice their length:

1. windows of a quarter of the length, at anchor places that equal passages share;
2. survivors at half the length, to the side that lies inside the passage;
3. survivors at the full length, window by window.

Runs of windows that repeat as a whole, as inside copied passages, are settled in
the first exchange by one fingerprint for the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp

WINDOW_WORDS = 35

_RUN = "key long, start int, windows int, whole boolean, open boolean"


def _send_runs(docs: DataFrame, length: int) -> DataFrame:
    groups, quarter = ex.targets(docs.sparkSession), -(-length // 4)

    def runs(batch: pa.RecordBatch) -> list[ex.Part] | None:
        flat, offsets = fp.text_bytes(batch.column("text"))
        begin, end, first = fp.find_words(flat, offsets, fp.SPACED)
        words = fp.word_hashes(flat, begin, end)
        text, start, last, anchor, grams = fp.anchored_runs(words, first, length, quarter)
        if not len(text):
            return None
        full, half = fp.window_hashes(words, length), fp.window_hashes(words, 2 * quarter)
        # A window whose anchor stands near its start also holds the words after the
        # anchor, any other window those before it.
        near = length - 2 * quarter
        right = np.where(anchor - last <= near, half[np.minimum(anchor, len(half) - 1)], 0)
        left = np.where(anchor - start > near, half[np.maximum(anchor - quarter, 0)], 0)
        return [(grams[anchor], {
            "gram": grams[anchor].astype(np.uint32),
            "right": right.astype(np.uint32), "left": left.astype(np.uint32),
            "whole": fp.mix(full[start] * np.uint64(31) + full[last] + (last - start).astype(np.uint64)),
            "key": batch.column("key").to_numpy()[text], "start": (start - first[text]).astype(np.int32),
            "windows": (last - start + 1).astype(np.int32)})]

    columns = ("gram", "right", "left", "whole", "key", "start", "windows")
    return docs.select("text", ex.text_key().alias("key")).mapInArrow(
        ex.sends(runs, groups), "target int, " + ", ".join(f"{name} binary" for name in columns))


def _judge_runs(gram, right, left, whole, key, start, windows) -> pa.RecordBatch:
    """Of the runs whose short windows repeat: those that repeat as a whole, and those
    that another run agrees with at twice the length but not as a whole (open)."""
    alive = np.flatnonzero(ex.repeated(gram))
    right, left, whole = right[alive], left[alive], whole[alive]
    again = ex.repeated(whole)
    _, once = np.unique(whole, return_index=True)
    extended = (ex.repeated(right[once]) & (right[once] != 0)) | (ex.repeated(left[once]) & (left[once] != 0))
    opened = np.zeros(len(alive), bool)
    opened[once[extended]] = True
    told = np.flatnonzero(again | opened)
    return pa.RecordBatch.from_pydict({
        "key": key[alive][told], "start": start[alive][told], "windows": windows[alive][told],
        "whole": again[told], "open": opened[told]})


def _send_windows(docs: DataFrame, opened: DataFrame, length: int) -> DataFrame:
    groups = ex.targets(docs.sparkSession, opened.agg(F.sum("windows")).first()[0] or 0)
    runs = opened.groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def windows(batch: pa.RecordBatch) -> list[ex.Part]:
        flat, offsets = fp.text_bytes(batch.column("text"))
        begin, end, first = fp.find_words(flat, offsets, fp.SPACED)
        full = fp.window_hashes(fp.word_hashes(flat, begin, end), length)
        start, text = fp.spread_runs(batch.column("runs"))
        hashes = full[start + first[text]]
        return [(hashes, {"window": hashes, "key": batch.column("key").to_numpy()[text],
                          "start": start.astype(np.int32)})]

    return docs.select("text", ex.text_key().alias("key")).join(runs, "key").mapInArrow(
        ex.sends(windows, groups), "target int, window binary, key binary, start binary")


def _judge_windows(window, key, start) -> pa.RecordBatch:
    told = np.flatnonzero(ex.repeated(window))
    return pa.RecordBatch.from_pydict({
        "key": key[told], "start": start[told], "windows": np.ones(len(told), np.int32)})


def repeated_runs(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Runs of repeated windows: text key, first window start (word number) and count."""
    if length < 4:
        raise ValueError("a window needs at least four words")
    runs = ex.written(ex.exchanged(
        _send_runs(docs, length),
        {"gram": "<u4", "right": "<u4", "left": "<u4", "whole": "<u8", "key": "<i8",
         "start": "<i4", "windows": "<i4"}, _judge_runs, _RUN), "repeated-runs")
    windows = ex.exchanged(
        _send_windows(docs, runs.where("open"), length),
        {"window": "<u8", "key": "<i8", "start": "<i4"}, _judge_windows,
        "key long, start int, windows int")
    single = ex.written(windows, "repeated-windows")
    return runs.where("whole").select("key", "start", "windows").unionAll(single)


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Cut every word that a repeated window of ``length`` words covers.

    Needs the columns ``doc_id`` and ``text`` and keeps all others. ``text`` becomes
    what is left, with its spacing; ``n_words`` and ``n_removed`` count words, and a
    column of either name is replaced. A null text stays null and counts no words; texts
    shorter than a window lose nothing; rows repeated in full are copies of each other.
    """
    ex.prepare(docs.sparkSession)
    spots = repeated_runs(docs, length).groupBy("key").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    rows = ex.carried(docs, F.col("text"), ex.text_key().alias("key")).join(spots, "key", "left")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            flat, offsets = fp.text_bytes(text)
            begin, end, first = fp.find_words(flat, offsets, fp.SPACED)
            start, row = fp.spread_runs(batch.column("runs"))
            gone = fp.covered(start + first[row], length, len(begin))
            cut = np.flatnonzero(gone)
            # A cut word takes the white space after it along, so its neighbours stay apart.
            stop = np.append(begin, len(flat))[1:]
            final = first[1:][np.diff(first) > 0] - 1
            stop[final] = end[final]
            drop = np.zeros(len(flat) + 1, np.int32)
            np.add.at(drop, begin[cut], 1)
            np.add.at(drop, stop[cut], -1)
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"),
                "text": fp.kept_text(text, flat, offsets, np.cumsum(drop[:-1]) == 0),
                "n_words": np.diff(first), "n_removed": np.diff(removed[first])})

    return ex.with_results(rows.select("row", "text", "runs").mapInArrow(run, schema), docs,
                           ["text", "n_words", "n_removed"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages cover and a digest of the rest
    (its words joined by single spaces)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
