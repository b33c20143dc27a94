"""Packing of tokenised documents into as few training sequences as possible.

How documents pack depends on their lengths alone, and there are no more lengths than a
sequence has tokens. So tasks tokenise and number the documents, and the driver plans with
one count per length, which stays small however many documents there are: each filling of a
sequence is planned once, with the number of sequences that get it.

The plan is found by bin completion: around the longest document left, the fillings that no
other one dominates are tried, those with the least waste first. Best-fit solutions serve as
incumbents, and a branch is left once its waste rules out using fewer sequences than the
best of them. The search begins with the sequences that best-fit leaves room in: they are few,
and one less of them is one less of all.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import exchange as ex
from eventide.llm.fingerprints import byte_letters

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Fillings that the search tries before it settles for the best plan found.
EFFORT = 2_000
_TOKENIZER = "word_bpe_49k.json"
_TOKENIZER_BYTES = 64_000_000
_CACHED_CHARS = 6_000_000
#: Plain letters: they have one lower-case letter each and never combine with a neighbour.
_LETTER = "A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-ſ"
_LATIN = re.compile(f"[{_LETTER}]+")
#: Between a letter and a punctuation mark that no contraction or special token contains.
_PART = re.compile(rf"(?<=[{_LETTER}])(?=[!-&(-/:;=?@\[-`{{}}~])|(?<=[!-&(-/:;=?@\[-`{{}}~])(?=[{_LETTER}])")
#: Unfinished branches that the search can go back to; each holds up to a few megabytes.
_OPEN_BRANCHES = 50

#: Copies of each length in a sequence, longest first, and how many sequences are filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


class PartIds(dict):
    """Token ids of parts of words, found once each. Latin letters alone need none of the
    tokenizer's rules for other text, only lower case and its byte letters."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.plain = all(self.of_letters(word) == self.of_any(word) for word in ("The", "naïve", "ŠTÍR", "x"))
        if any(len(_PART.split(token.content)) > 1 for token in tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("the tokenizer has special tokens that reach across parts of words")

    def of_letters(self, part: str) -> list[int]:
        return [token.id for token in self.model.tokenize(part.lower().encode().decode("latin-1").translate(self.letters))]

    def of_any(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def __missing__(self, part: str) -> list[int]:
        low = part.lower()
        if part != low and low in self and self.plain and _LATIN.fullmatch(part):
            found = self[low]
        else:
            found = self.of_letters(part) if self.plain and _LATIN.fullmatch(part) else self.of_any(part)
        self[part] = found
        return found


class TokenTable(dict):
    """Numbers distinct words and keeps their token ids; white space never joins a token."""

    def __init__(self, tokenizer: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.parts = PartIds(Tokenizer.from_buffer(tokenizer))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.parts.clear()
        self.fresh: list[str] = []
        self.ids, self.start, self.size, self.chars = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        self.again, self.last, self.batch = np.zeros(0, bool), np.zeros(0, np.int32), 0

    def forget_rare(self) -> None:
        """Keep only words that several batches had."""
        words, again, parts = list(self), self.again, dict(self.parts)
        ids, size = self.ids[np.repeat(again, self.size)], self.size[again]
        self.forget()
        kept = [words[i] for i in np.flatnonzero(again).tolist()]
        if 4 * sum(map(len, kept)) > 3 * _CACHED_CHARS:
            return
        self.update(zip(kept, range(len(kept))))
        self.parts.update((word, parts[word]) for word in kept if word in parts)
        self.ids, self.size, self.start, self.chars = ids, size, np.cumsum(size) - size, sum(map(len, kept))
        self.again, self.last = np.zeros(len(kept), bool), np.zeros(len(kept), np.int32)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        self.chars += len(word)
        return number

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        if self.chars > _CACHED_CHARS:
            self.forget_rare()
        words = [np.fromiter(map(self.__getitem__, text.replace("\n", " ").split(" ")), np.int64) if text else np.zeros(0, np.int64) for text in texts]
        parts = self.parts
        encoded = [parts[word] if word in parts else [i for part in _PART.split(word) for i in parts[part]] for word in self.fresh]
        size = np.fromiter(map(len, encoded), np.int64)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32)])
        self.again, self.last = (np.append(x, np.zeros(len(encoded), x.dtype)) for x in (self.again, self.last))
        self.fresh, self.batch = [], self.batch + 1
        used = np.concatenate(words) if words else np.zeros(0, np.int64)
        self.again[used[(self.last[used] > 0) & (self.last[used] < self.batch)]] = True
        self.last[used] = self.batch
        for text in words:
            size = self.size[text]
            # Each token's place: where its word's ids begin, plus its place in the word.
            yield self.ids[np.repeat(self.start[text] - np.cumsum(size) + size, size) + np.arange(size.sum())]


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer file, by default that of whole words in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER)
    if os.path.getsize(path) > _TOKENIZER_BYTES:
        raise ValueError("the tokenizer is too large to send to every task")
    with open(path, "rb") as file:
        return file.read()


def document_pieces(docs: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise ``text`` (null counts as empty), add the end token and cut what is longer than
    a sequence. Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``; other
    columns are ignored, and a repeated row gives its pieces again."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ex.reused(TokenTable, tokenizer) as table:
            for batch in batches:
                rows = []
                for row, ids in enumerate(table.encode(batch.column("text").to_pylist())):
                    ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                    for start in range(0, len(ids), size):
                        part = ids[start:start + size]
                        rows.append((row, start // size, start, len(part), zlib.crc32(part.tobytes())))
                if rows:
                    row, *columns = np.array(rows, np.int64).T
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                        names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def least_sequences(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can beat: documents longer than half a sequence
    never share one, and only some room beside them is of use to those of ``k`` tokens or more."""
    lengths = np.array(sorted(counts), np.int64)
    number = np.array([counts[length] for length in lengths.tolist()], np.int64)
    total = lengths * number
    bounds = [0]
    for k in {0, *lengths[lengths * 2 <= size].tolist()}:
        big, middle = lengths > size - k, (lengths * 2 > size) & (lengths <= size - k)
        small = (lengths >= k) & (lengths * 2 <= size)
        room = number[middle].sum() * size - total[middle].sum()
        bounds.append(int(number[big | middle].sum() + max(0, -((room - total[small].sum()) // size))))
    return max(bounds)


def best_fit(counts: dict[int, int], size: int) -> list[Filling]:
    """Best-fit decreasing: each length goes where the least room is left that takes it."""
    rooms: list[int] = []  # sorted; each with its groups of sequences filled alike
    groups: dict[int, list[Filling]] = {}

    def put(room: int, filling: tuple, sequences: int) -> None:
        if sequences:
            if room not in groups:
                rooms.insert(bisect_left(rooms, room), room)
            groups.setdefault(room, []).append((filling, sequences))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            place = bisect_left(rooms, length)
            room = rooms[place] if place < len(rooms) else size
            if place < len(rooms):
                filling, sequences = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[place]
            else:
                filling, sequences = (), -(-left // (size // length))
            # With room for several, the next ones still fit best into the same sequence.
            copies = min(room // length, left)
            used = min(sequences, left // copies)
            put(room - copies * length, (*filling, (length, copies)), used)
            if filling or not left - used * copies:
                put(room, filling, sequences - used if filling else 0)
            left -= used * copies
    return [group for room in rooms for group in groups[room]]


def _sums(items: list[tuple[int, int]], most: int) -> list[int]:
    """For each place in ``items`` (length, copies), the sums that it and all later ones can
    make up, as the bits of a number."""
    mask, sums = (1 << (most + 1)) - 1, [1]
    for length, copies in reversed(items):
        reach, step = sums[-1], 1
        copies = min(copies, most // length)
        while copies:
            step = min(step, copies)
            reach |= (reach << (length * step)) & mask
            copies, step = copies - step, step * 2
        sums.append(reach)
    return sums[::-1]


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """Undominated ways to fill ``room`` that leave at most ``waste``, the fullest first. A
    filling is dominated if a document left out could join it or take a shorter one's place."""
    items = sorted(((length, n) for length, n in counts.items() if n and length <= room), reverse=True)
    sums = _sums(items, room)

    def exact(at: int, total: int) -> Iterator[tuple[tuple[int, int], ...]]:
        if not total:
            yield ()
        while total and sums[at] >> total & 1:
            length, most = items[at]
            at += 1
            for copies in range(min(most, total // length), 0, -1):
                rest = total - copies * length
                if sums[at] >> rest & 1:
                    for more in exact(at, rest):
                        yield ((length, copies), *more)

    for left in range(min(waste, room) + 1):
        if sums[0] >> (room - left) & 1:
            for filling in exact(0, room - left):
                used = dict(filling)
                spare = sorted(length for length, n in items if n > used.get(length, 0))
                if all(bisect_right(spare, length) == bisect_right(spare, length + left) for length in (0, *used)):
                    yield filling


def plan_sequences(counts: dict[int, int], size: int, effort: int = EFFORT) -> list[Filling]:
    """Fillings that hold ``counts`` documents of each length in as few sequences as found.

    The result is the best possible when the search ends by itself within ``_OPEN_BRANCHES``
    fillings. It stops after trying ``effort`` of them, and the best plan so far stands; every
    document is in it either way."""
    best, bound = best_fit(counts, size), least_sequences(counts, size)
    if sum(n for _, n in best) > bound:
        full, loose, left = [], [], Counter()
        for filling, sequences in best:
            whole = sum(length * n for length, n in filling) == size
            (full if whole else loose).append((filling, sequences))
            for length, n in () if whole else filling:
                left[length] += n * sequences
        if full:
            best = full + _search(left, size, effort, loose, least_sequences(left, size))
    return _search(counts, size, effort, best, bound)


def _search(counts: dict[int, int], size: int, effort: int, best: list[Filling], bound: int) -> list[Filling]:
    """The best plan found for ``counts``, at least as good as ``best``."""
    fewest = sum(n for _, n in best)
    tokens = sum(length * n for length, n in counts.items())

    def branches(left: dict[int, int], wasted: int) -> Iterator[tuple[tuple[tuple[int, int], ...], int, int]]:
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        slack = (fewest - 1) * size - tokens - wasted
        for filling in fillings(others, size - longest, slack) if slack >= 0 else ():
            used = {**dict(filling), longest: dict(filling).get(longest, 0) + 1}
            waste = size - sum(length * n for length, n in used.items())
            most = min(left[length] // n for length, n in used.items())
            if waste:
                most = min(most, max(1, slack // waste))
            for sequences in dict.fromkeys((most, 1)):
                yield tuple(sorted(used.items(), reverse=True)), sequences, waste * sequences

    # Each level holds the branches of a partial plan, what it has filled and what is left.
    levels = deque([(branches(counts, 0), [], counts, 0)] if fewest > bound else [], maxlen=_OPEN_BRANCHES)
    while levels and fewest > bound and effort > 0:
        options, done, left, wasted = levels[-1]
        choice = next(options, None)
        if choice is None:
            levels.pop()
            continue
        effort -= 1
        filling, sequences, waste = choice
        if (fewest - 1) * size - tokens < wasted + waste:
            continue
        used = dict(filling)
        rest = {length: n - used.get(length, 0) * sequences for length, n in left.items()}
        rest = {length: n for length, n in rest.items() if n}
        plan = [*done, (filling, sequences)]
        whole = plan + best_fit(rest, size)
        if sum(n for _, n in whole) < fewest:
            best, fewest = whole, sum(n for _, n in whole)
        if rest:
            levels.append((branches(rest, wasted + waste), plan, rest, wasted + waste))
    return best


def _places(plan: list[Filling]) -> dict[str, np.ndarray]:
    """For each length of each filling: the first of its documents, counted within the
    length, how many go into one sequence, and where they begin."""
    rows, next_of, sequence = [], {}, 0
    for filling, sequences in plan:
        offset = 0
        for length, copies in filling:
            rows.append((length, next_of.get(length, 0), copies, sequence, offset))
            next_of[length] = rows[-1][1] + copies * sequences
            offset += length * copies
        sequence += sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "copies", "sequence", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, effort: int = EFFORT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size`` tokens.

    Rows of one length are interchangeable: they are numbered within each task, tasks are
    put in a row by their counts, and a row's number says which place of the plan is its own.
    """
    columns = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            kinds, first, n = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(first - seen[kinds], n)
            seen[kinds] += n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task)), pa.array(rank)], names=[*batch.schema.names, "_task", "_rank"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    numbered = ex.written(pieces.mapInArrow(number, f"{schema}, _task long, _rank long"), "numbered-pieces")
    counts = ex.written(numbered.groupBy("length", "_task").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size, effort)
    places = _places(plan)
    keys = places["length"] << 44 | places["first"] if plan else np.zeros(0, np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            sequence, copy = np.divmod(rank - places["first"][at], places["copies"][at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(places["sequence"][at] + sequence),
                 pa.array(places["offset"][at] + copy * length)], names=[*columns, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(before, ["length", "_task"]).select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(document_pieces(docs, read_tokenizer()))
