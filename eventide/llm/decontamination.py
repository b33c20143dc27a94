"""Removal of benchmark passages from training texts, with an FM-index per shard.

A shard of training documents is indexed once: its suffix array gives the
Burrows-Wheeler transform, whose ranks a wavelet matrix answers. All benchmark phrases
are then searched backwards at the same time, their occurrences located from sampled
suffix positions, and the words that they cover merged into spans to cut.

The index holds only words that occur in the benchmark; runs of them too short for any
phrase can't hold one and are left out. The benchmark is sent to the tasks in blocks of
bounded size, so it may outgrow a task's memory.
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

WINDOW_WORDS = 10
BLOCK_BYTES = 16_000_000
_SHARD_BYTES = 6_000_000
_SAMPLED = 8
_HITS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
                                  T.StructField("item", T.StringType())]))


class ShardIndex:
    """FM-index of a sequence of numbers from 1 up to ``top`` (1 separates runs)."""

    def __init__(self, symbols: np.ndarray, top: int):
        sequence = np.append(symbols, 0).astype(np.int64)
        size, rank = 1, np.unique(sequence, return_inverse=True)[1]
        while rank.max() + 1 < len(rank):
            after = np.zeros(len(rank), np.int64)
            after[:-size] = rank[size:] + 1
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            size *= 2
        suffixes = np.argsort(rank)
        self.last = sequence[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=top + 1))])
        self.sampled = suffixes % _SAMPLED == 0
        self.place = np.where(self.sampled, suffixes, -1)
        self.levels = []
        rest = self.last
        for bit in range(top.bit_length() - 1, -1, -1):
            ones = (rest >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            rest = np.concatenate([rest[ones == 0], rest[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each end."""
        begin = np.zeros_like(end)
        for bit, ones in self.levels:
            is_one = (symbol >> bit) & 1 == 1
            zeros = len(ones) - 1 - ones[-1]
            begin = np.where(is_one, zeros + ones[begin], begin - ones[begin])
            end = np.where(is_one, zeros + ones[end], end - ones[end])
        return end - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all suffixes that start with each phrase (one phrase a line)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1]:
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of the suffixes in these rows: step back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(todo := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[todo]]
            rows[todo] = self.before[symbol] + self.rank(symbol, rows[todo])
            steps[todo] += 1
        return self.place[rows] + steps


@dataclass
class Phrases:
    """Benchmark phrases of a block: hashes of its words in order, and by length the
    phrases (as word numbers, from 2) with the items that hold them."""

    words: np.ndarray
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]


def read_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """All windows of consecutive words of the items; an item of fewer words is one."""
    flat, offsets = fp.text_bytes(pa.array([text for _, text in items], pa.string()), lower=True)
    begin, end, first = fp.find_words(flat, offsets, fp.PLAIN)
    words, symbols = np.unique(fp.word_hashes(flat, begin, end), return_inverse=True)
    found: dict[tuple[int, ...], set[str]] = {}
    for (name, _), a, b in zip(items, first[:-1], first[1:], strict=True):
        length = min(window, b - a)
        for at in range(a, b - length + 1 if length else a):
            found.setdefault(tuple(symbols[at:at + length] + 2), set()).add(name)
    by_length: dict[int, tuple[list, list]] = {}
    for phrase, names in found.items():
        lines, holders = by_length.setdefault(len(phrase), ([], []))
        lines.append(phrase)
        holders.append(sorted(names))
    return Phrases(words, {n: (np.array(lines), holders) for n, (lines, holders) in by_length.items()})


def occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> Iterator[tuple[int, int, int, str]]:
    """Text number, first and end word, and item of every place where a phrase stands."""
    if not len(hashes) or not len(phrases.words):
        return
    near = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    known = phrases.words[near] == hashes
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Runs of benchmark words inside one text.
    new = np.ones(len(known), bool)
    new[1:] = (known[1:] != known[:-1]) | (text[1:] != text[:-1])
    opens = np.flatnonzero(new)
    size = np.diff(np.append(opens, len(known)))
    long = known[opens] & (size >= min(phrases.by_length))
    if not long.any():
        return
    opens, size = opens[long], size[long]
    places = fp.consecutive(opens, size + 1)
    symbols = near[np.minimum(places, len(near) - 1)] + 2
    symbols[np.cumsum(size + 1) - 1] = 1
    index = ShardIndex(symbols, len(phrases.words) + 1)
    for length, (lines, holders) in phrases.by_length.items():
        low, high = index.search(lines)
        phrase = np.repeat(np.arange(len(lines)), high - low)
        word = places[index.locate(fp.consecutive(low, high - low))]
        for at, which in zip(word.tolist(), phrase.tolist(), strict=True):
            where = int(text[at])
            for item in holders[which]:
                yield where, at - int(first[where]), at - int(first[where]) + length, item


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.column("text").nbytes
        if size >= _SHARD_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every word that an occurrence of a benchmark window covers.

    ``benchmark`` has ``item_id`` and ``text``; ``docs`` has ``text`` and keeps its other
    columns. Words are runs of ASCII letters and digits (A-Z as a-z) and of all other
    non-ASCII characters. ``text`` becomes what is left; ``n_words``, ``n_hit`` and
    ``items`` (ids of the items found, sorted as text) are added or replaced. A null text
    has no words and stays null; an item without id is named by an empty text.
    """
    spark = docs.sparkSession
    ex.prepare(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    rows = ex.carried(docs, F.col("text"), F.array().cast(_HITS).alias("hits"))
    for block in range(blocks):
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = spark.sparkContext.broadcast(read_phrases([tuple(x) for x in share.collect()], window))
        rows = rows.mapInArrow(_searching(phrases), rows.schema)
    made = [T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))]
    result = rows.mapInArrow(_cut, T.StructType([rows.schema["row"], *made]))
    return ex.with_results(result, docs, [field.name for field in made])


def _searching(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        for batch in _shards(batches):
            flat, offsets = fp.text_bytes(batch.column("text"), lower=True)
            begin, end, first = fp.find_words(flat, offsets, fp.PLAIN)
            kind = kind or batch.schema.field("hits").type
            hits = dict(enumerate(batch.column("hits").to_pylist())) if phrases.value.by_length else {}
            found = False
            for text, start, stop, item in occurrences(fp.word_hashes(flat, begin, end), first, phrases.value):
                hits[text].append({"start": start, "stop": stop, "item": item})
                found = True
            column = pa.array(list(hits.values()), kind) if found else batch.column("hits")
            out = pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), column],
                                             names=["row", "text", "hits"])
            for at in range(0, out.num_rows, 256):
                yield out.slice(at, 256)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, hits = batch.column("text"), batch.column("hits")
        flat, offsets = fp.text_bytes(text, lower=True)
        begin, end, first = fp.find_words(flat, offsets, fp.PLAIN)
        fields, row = hits.flatten(), np.repeat(np.arange(len(hits)), hits.value_lengths().to_numpy())
        change = np.zeros(len(begin) + 1, np.int64)
        np.add.at(change, fields.field("start").to_numpy() + first[row], 1)
        np.add.at(change, fields.field("stop").to_numpy() + first[row], -1)
        hit = np.cumsum(change[:-1]) > 0
        # A cut word takes what separates it from the next word along.
        stop = np.append(begin, len(flat))[1:]
        final = first[1:][np.diff(first) > 0] - 1
        stop[final] = end[final]
        drop = np.zeros(len(flat) + 1, np.int64)
        np.add.at(drop, begin[hit], 1)
        np.add.at(drop, stop[hit], -1)
        original, _ = fp.text_bytes(text)
        yield pa.RecordBatch.from_pydict({
            "row": batch.column("row"),
            "text": fp.kept_text(text, original, offsets, np.cumsum(drop[:-1]) == 0),
            "n_words": np.diff(first), "n_hit": np.diff(np.concatenate([[0], np.cumsum(hit)])[first]),
            "items": pa.array([sorted({x["item"] for x in one}) for one in hits.to_pylist()], pa.list_(pa.string()))})


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words benchmark items cover, and which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = remove_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
