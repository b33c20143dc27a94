"""Removal of byte strings that an earlier document already holds, by a dictionary of phrases.

Texts are parsed into phrases: runs of strings of ``length`` bytes that share their
trigger, the piece with the smallest hash. Neighbouring phrases overlap, so no string is
cut. Equal strings always lie in phrases with equal triggers.

* The dictionary keeps each distinct phrase once, with the smallest document id that has
  it. In highly repetitive text nearly every phrase of a copy ends here.
* Distinct phrases that agree beyond their trigger are put in suffix order. Strings that
  start with equal bytes are neighbours in that order, whichever phrases they come from.
* The parse (where each phrase occurs) carries both findings back to the documents.

The order is split by trigger, so each task sorts its own share of the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp

STRING_BYTES = 50
TRIGGER_BYTES = 8

_LAST = 2 ** 63 - 1
_KEYS = ["doc", "digest"]
_BYTE_VALUES = fp.mix(np.arange(1, 257, dtype=np.uint64))


def _keys() -> list[Column]:
    """Document order (no id comes last) and a digest that tells rows of one id apart."""
    return [F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.hash("text").alias("digest")]


def _send_phrases(docs: DataFrame, length: int) -> DataFrame:
    groups, trigger = ex.targets(docs.sparkSession), min(TRIGGER_BYTES, length // 3)
    half = (length + trigger + 1) // 2

    def phrases(batch: pa.RecordBatch) -> list[ex.Part] | None:
        flat, offsets = fp.text_bytes(batch.column("text"))
        values = _BYTE_VALUES[flat]
        text, start, last, anchor, grams = fp.anchored_runs(values, offsets, length, trigger)
        if not len(text):
            return None
        near, part = length - half, fp.window_hashes(values, half)
        full = fp.window_hashes(values, length)
        right = np.where(anchor - last <= near, part[np.minimum(anchor, len(part) - 1)], 0)
        left = np.where(anchor - start > near, part[np.maximum(anchor + trigger - half, 0)], 0)
        return [(grams[anchor], {
            "right": right.astype(np.uint32), "left": left.astype(np.uint32),
            "phrase": fp.mix(full[start] * np.uint64(31) + full[last] + (last - start).astype(np.uint64)),
            "doc": batch.column("doc").to_numpy()[text],
            "digest": batch.column("digest").to_numpy()[text],
            "start": (start - offsets[text]).astype(np.int32),
            "windows": (last - start + 1).astype(np.uint8 if length < 256 else np.int32)})]

    columns = ("right", "left", "phrase", "doc", "digest", "start", "windows")
    return docs.select("text", *_keys()).mapInArrow(
        ex.sends(phrases, groups), "target int, " + ", ".join(f"{name} binary" for name in columns))


def _judge_phrases(right, left, phrase, doc, digest, start, windows, target) -> pa.RecordBatch:
    """Phrases that an earlier document has too (known), and dictionary entries that
    another entry agrees with beyond the trigger (open)."""
    order = np.lexsort((doc, phrase))
    ranked, entry_doc = phrase[order], doc[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    known = np.zeros(len(order), bool)
    known[order] = entry_doc > np.repeat(entry_doc[first], np.diff(np.append(first, len(order))))
    entries = order[first]
    shared = ((ex.repeated(right[entries]) & (right[entries] != 0))
              | (ex.repeated(left[entries]) & (left[entries] != 0)))
    opened = np.zeros(len(order), bool)
    opened[order] = np.repeat(shared, np.diff(np.append(first, len(order))))
    opened &= ~known
    told = np.flatnonzero(known | opened)
    return pa.RecordBatch.from_pydict({
        "doc": doc[told], "digest": digest[told], "start": start[told],
        "windows": windows[told].astype(np.int32), "known": known[told], "target": target[told]})


def _send_entries(docs: DataFrame, opened: DataFrame, length: int) -> DataFrame:
    """The bytes of the open dictionary entries, to the tasks that know their triggers."""
    groups = ex.targets(docs.sparkSession)
    runs = opened.groupBy(*_KEYS).agg(F.collect_list(F.struct("start", "windows", "target")).alias("runs"))

    def entries(batch: pa.RecordBatch) -> list[ex.Part]:
        flat, offsets = fp.text_bytes(batch.column("text"))
        runs = batch.column("runs")
        fields, row = runs.flatten(), np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        start, windows = fields.field("start").to_numpy(), fields.field("windows").to_numpy()
        target = fields.field("target").to_numpy().astype(np.uint64)
        size = windows.astype(np.int64) + length - 1
        return [(target, {"doc": batch.column("doc").to_numpy()[row],
                          "digest": batch.column("digest").to_numpy()[row],
                          "start": start.astype(np.int32), "windows": windows.astype(np.int32)}),
                (np.repeat(target, size), {"spelled": flat[fp.consecutive(start + offsets[row], size)]})]

    return docs.select("text", *_keys()).join(runs, _KEYS).mapInArrow(
        ex.sends(entries, groups), "target int, doc binary, digest binary, start binary, windows binary, spelled binary")


def suffix_ranks(flat: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` bytes; equal beginnings share a rank.
    Each round doubles the number of bytes that the ranks tell apart."""
    padded = np.concatenate([flat, np.zeros(8, np.uint8)])
    size = min(8, depth)
    head = np.ndarray((len(flat),), ">u8", padded, strides=(1,)).astype(np.uint64)
    rank = np.unique(head >> np.uint64(64 - 8 * size), return_inverse=True)[1].astype(np.uint64)
    while size < depth:
        step = min(size, depth - size)
        after = np.zeros(len(rank), np.uint64)
        after[:-step] = rank[step:] + np.uint64(1)
        rank = np.unique((rank << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64)
        size += step
    return rank


def _judge_entries(length: int):
    def judge(doc, digest, start, windows, spelled) -> pa.RecordBatch:
        size = windows.astype(np.int64) + length - 1
        places = fp.consecutive(np.cumsum(size) - size, windows.astype(np.int64))
        entry = np.repeat(np.arange(len(windows)), windows)
        rank = suffix_ranks(spelled, length)[places]
        known = doc[entry] > ex.smallest(rank, doc[entry])
        # Neighbouring strings of an entry go back as one run.
        joined = known[1:] & known[:-1] & (entry[1:] == entry[:-1])
        begin = np.flatnonzero(known & ~np.concatenate([[False], joined]))
        stop = np.flatnonzero(known & ~np.concatenate([joined, [False]])) + 1
        at = fp.consecutive(start, windows.astype(np.int64))
        return pa.RecordBatch.from_pydict({
            "doc": doc[entry][begin], "digest": digest[entry][begin],
            "start": at[begin].astype(np.int32), "windows": (stop - begin).astype(np.int32)})
    return judge


def earlier_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Runs of strings that an earlier document has: document order and digest, the first
    string's start (byte number) and the number of strings."""
    if length < 12:
        raise ValueError("strings need at least 12 bytes")
    schema = "doc long, digest int, start int, windows int"
    phrases = ex.written(ex.exchanged(
        _send_phrases(docs, length),
        {"right": "<u4", "left": "<u4", "phrase": "<u8", "doc": "<i8", "digest": "<i4",
         "start": "<i4", "windows": "u1" if length < 256 else "<i4"},
        _judge_phrases, f"{schema}, known boolean, target int", with_target=True), "phrases")
    single = ex.written(ex.exchanged(
        _send_entries(docs, phrases.where("not known"), length),
        {"doc": "<i8", "digest": "<i4", "start": "<i4", "windows": "<i4", "spelled": "u1"},
        _judge_entries(length), schema), "dictionary-order")
    return phrases.where("known").select(*_KEYS, "start", "windows").unionAll(single)


def remove_earlier(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``.

    Needs ``doc_id`` (a number) and ``text`` and keeps all other columns. Adds ``kept``
    (binary, since a cut may split a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``, replacing columns of those names. A null text counts as empty; a null id
    as larger than any other; documents equal in id never remove each other's bytes.
    """
    ex.prepare(docs.sparkSession)
    spots = earlier_strings(docs, length).groupBy(*_KEYS).agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))
    rows = ex.carried(docs, F.col("text"), *_keys()).join(spots, _KEYS, "left").select("row", "text", "runs")
    made = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, kind) for name, kind in made.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = fp.text_bytes(batch.column("text"))
            start, row = fp.spread_runs(batch.column("runs"))
            gone = fp.covered(start + offsets[row], length, len(flat))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(flat)]
            opens[edges] = gone[edges]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "kept": fp.kept_bytes(flat, offsets, ~gone),
                "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans)})

    return ex.with_results(rows.mapInArrow(run, schema), docs, list(made))


def earlier_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes and spans that earlier documents already hold and a digest
    of the remaining bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_earlier(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
