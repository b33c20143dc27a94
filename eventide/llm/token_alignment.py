"""Alignment of two tokenizers: which tokens of one stand for the same text as which of the other.

Both encode the same text, and wherever tokens of both end at the same byte, the text is cut.
Tokens between two cuts form a group and are linked with each other. How many documents link
two token ids then says how well one translates the other.

The ends of tokens come from the byte-level tokenizer's own spans. Those are exact to a
character; a token that is only a part of one is placed by its decoded bytes. The pieces of
the other tokenizer are their text, so their ends follow from their bytes alone.

No token of either tokenizer reaches from a word into the space after it, so groups lie within
words and each distinct word is aligned once. A task takes documents by the block: what leaves
it is each document's pairs, numbered within the block, and the block's list of pairs. Only the
lists meet across blocks; each block then gets the counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm import exchange as ex
from eventide.llm.fingerprints import byte_letters
from eventide.llm.sentencepiece_codec import read_model

BLOCK_CHARS = 4_000_000
_BYTE_TOKENIZER = "byte_bpe_50k.json"
_CACHED_CHARS = 2_500_000
_WORDS_AT_ONCE = 30_000
#: A space after any other character but white space begins a word.
_WORD = re.compile(r"(?<=\S) ")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Model setting that leaves out the space before a text, which is then put there as text.
_NO_PREFIX = b"\x1a\x02\x18\x00"


def token_ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray, running: np.ndarray) -> np.ndarray:
    """Byte at which each token ends. A span stands where it is as long as its token's bytes
    (``size``); tokens that share a character with others are placed by the ``running`` sum."""
    return np.where((end - begin == size) & (begin == running - size), end, running)


class Aligner(dict):
    """Numbers distinct words and aligns each once. By word: whether both tokenizers keep its
    text, its numbers of tokens (both), groups and links, its groups as text, and its linked
    pairs of ids (the first one times 2^32, plus the second) with how often each is linked."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.first = Tokenizer.from_buffer(byte_tokenizer)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model + _NO_PREFIX)
        letters = byte_letters()
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach across words")
        # The bytes of every id, and its text before another id of its side and before the next side.
        self.raw = [[bytes(letters.get(c, 0) for c in token) for token in tokens],
                    [bytes.fromhex(found[1]) if (found := _BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                     for piece in pieces]]
        self.size = [np.array([len(token) for token in side]) for side in self.raw]
        self.text = np.array([f"{i}{mark}" for side, last in zip(self.raw, "|;", strict=True) for mark in ("," + last)
                              for i in range(len(side))], object)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.chars = 0
        self.whole, self.sizes, self.groups = np.zeros(0, bool), np.zeros((0, 4), np.int64), []
        self.n_pairs, self.pairs, self.links, self.blocks = (np.zeros(0, np.int64) for _ in range(4))

    def forget_rare(self) -> None:
        """Keep only words that several blocks had, or any since they were last kept."""
        words, groups, often = list(self), self.groups, self.blocks > 1
        of_pairs = np.repeat(often, self.n_pairs)
        kept = [x[often] for x in (self.whole, self.sizes, self.n_pairs)] + [x[of_pairs] for x in (self.pairs, self.links)]
        self.forget()
        places = np.flatnonzero(often).tolist()
        chars = sum(len(words[i]) for i in places)
        if 4 * chars > 3 * _CACHED_CHARS:
            return
        self.update((words[i], number) for number, i in enumerate(places))
        self.chars, self.groups, self.blocks = chars, [groups[i] for i in places], np.ones(len(places), np.int64)
        self.whole, self.sizes, self.n_pairs, self.pairs, self.links = kept

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(" " + word)
        self.chars += len(word)
        return number

    def numbers(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, _WORD.split(text)), np.int64)

    def align_fresh(self) -> None:
        """Align the words that came up since the last call, many at once."""
        for at in range(0, len(self.fresh), _WORDS_AT_ONCE):
            self._align(self.fresh[at:at + _WORDS_AT_ONCE])
        self.fresh = []

    def _align(self, words: list[str]) -> None:
        first = self.first.encode_batch(words, add_special_tokens=False)
        flat = chain.from_iterable
        found = [e.ids for e in first], self.second.encode(words, num_threads=1)
        ids = [np.fromiter(flat(tokens), np.int64) for tokens in found]
        spans = np.fromiter(flat(flat(e.offsets for e in first)), np.int64).reshape(-1, 2)
        of = [np.repeat(np.arange(len(words)), [*map(len, tokens)]) for tokens in found]
        # Where each word begins, in characters and in bytes, and the byte of each character.
        raw = "".join(words).encode()
        at = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))
        chars = np.cumsum([0, *map(len, words)])
        begin = at[chars]
        spans = at[spans + chars[of[0]][:, None]] - begin[of[0]][:, None]

        whole = np.ones(len(words), bool)
        for side in (0, 1):
            decoded = b"".join(map(self.raw[side].__getitem__, ids[side].tolist()))
            if decoded != raw:
                ends = np.cumsum(np.bincount(of[side], self.size[side][ids[side]], len(words)).astype(np.int64)).tolist()
                whole &= [decoded[a:b] == raw[c:d] for a, b, c, d in zip([0, *ends], ends, begin.tolist(), begin[1:].tolist())]

        ends = []
        for side in (0, 1):
            kept = whole[of[side]]
            ids[side], of[side] = ids[side][kept], of[side][kept]
            size = self.size[side][ids[side]]
            running = np.cumsum(size)
            running -= (running - size)[np.searchsorted(of[side], of[side])]
            ends.append(of[side] << 40 | (running if side else token_ends(*spans[kept].T, size, running)))
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, side) for side in ends]
        self._keep(len(words), whole, ids, of, group, cuts >> 40)

    def _keep(self, n: int, whole: np.ndarray, ids: list, of: list, group: list, word_of: np.ndarray) -> None:
        # Each group's distinct ids and their number, by side; every two of them are linked.
        distinct = [np.unique(group[side] << 32 | ids[side], return_counts=True) for side in (0, 1)]
        partners = np.bincount(distinct[1][0] >> 32, minlength=len(word_of))
        n_partners = partners[distinct[0][0] >> 32]
        one = np.repeat(np.arange(len(n_partners)), n_partners)
        other = np.arange(len(one)) + np.repeat((np.cumsum(partners) - partners)[distinct[0][0] >> 32] - np.cumsum(n_partners) + n_partners, n_partners)
        links = distinct[0][1][one] * distinct[1][1][other]
        word = word_of[distinct[0][0][one] >> 32]
        total = np.zeros(n, np.int64)
        np.add.at(total, word, links)
        counts = [np.bincount(values, minlength=n) for values in (*of, word_of)]
        self.pairs = np.concatenate([self.pairs, (distinct[0][0][one] & 0xFFFFFFFF) << 32 | distinct[1][0][other] & 0xFFFFFFFF])
        self.links = np.concatenate([self.links, links])
        self.n_pairs = np.concatenate([self.n_pairs, np.bincount(word, minlength=n)])
        self.sizes = np.concatenate([self.sizes, np.stack([*counts, total], axis=1)])
        self.whole = np.concatenate([self.whole, whole])
        self.blocks = np.append(self.blocks, np.zeros(n, np.int64))

        place = np.concatenate([group[0] * 2, group[1] * 2 + 1])
        order = np.argsort(place, kind="stable")
        last = np.append(place[order][1:] != place[order][:-1], True)[:len(order)]
        sides = [len(side) for side in self.raw]
        text = np.concatenate([ids[0], ids[1] + 2 * sides[0]])[order] + last * np.where(order < len(ids[0]), *sides)
        tokens = self.text[text].tolist()
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        self.groups += ["".join(tokens[a:b]) for a, b in zip([0, *ends], ends)]


_TOTALS = "n_a long, n_b long, n_groups long, n_links long, groups string"


def _block(aligner: Aligner, number: int, ids: list[pa.Array], texts: list[np.ndarray], digest: bool) -> pa.RecordBatch:
    """Rows of a block's documents: totals, pairs by their place in the block's list, and how
    often each is linked. The first row also holds the list, with each pair's documents."""
    aligner.align_fresh()
    texts = [text if aligner.whole[text].all() else text[:0] for text in texts]
    used, word = np.unique(np.concatenate(texts), return_inverse=True)
    aligner.blocks[used] += 1
    doc = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    totals = np.zeros((len(texts), 4), np.int64)
    np.add.at(totals, doc, aligner.sizes[used][word])
    # Each document's distinct words with their number, then the pairs of those words.
    key, times = np.unique(doc * max(1, len(used)) + word, return_counts=True)
    doc, word = np.divmod(key, max(1, len(used)))
    n = aligner.n_pairs[used][word]
    at = np.repeat((np.cumsum(aligner.n_pairs) - aligner.n_pairs)[used][word] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs, place = np.unique(aligner.pairs[at], return_inverse=True)
    key, entry = np.unique(np.repeat(doc, n) * max(1, len(pairs)) + place, return_inverse=True)
    linked = np.zeros(len(key), np.int64)
    np.add.at(linked, entry, np.repeat(times, n) * aligner.links[at])
    doc, pair = np.divmod(key, max(1, len(pairs)))
    ends = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    groups = ["".join(map(aligner.groups.__getitem__, text.tolist()))[:-1] for text in texts]
    if digest:
        groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
    lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
    only_first = lambda values: pa.array([values, *[None] * (len(texts) - 1)], pa.list_(pa.int64()))
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.concat_arrays(ids), "block": np.full(len(texts), number),
        **{name: totals[:, i] for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        "groups": groups,
        "places": lists(pair.astype(np.int32)), "times": lists(linked),
        "pairs": only_first(pairs), "docs": only_first(np.bincount(pair, minlength=len(pairs)))})


def align_documents(docs: DataFrame, byte_tokenizer: bytes, piece_model: bytes,
                    digest: bool = False, block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of each ``text`` by a byte-level tokenizer and a SentencePiece model.

    Returns documents with ``doc_id``, numbers of tokens (``n_a``, ``n_b``), groups and links,
    ``n_best`` (links to the id that most documents link with the first one), ``count_sum``
    (documents that share a link, summed over links) and ``groups`` as text, like
    ``1,2|7;3|8,9``, or with ``digest`` the SHA-256 of that text, which is longer than the
    document; and pairs of ids ``a`` and ``b`` with ``docs``, the number of documents
    that link them, and ``best``. Texts that are null, empty, or that a tokenizer changes have
    no tokens. Repeated rows count as documents of their own; other columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = TaskContext.get().partitionId() << 32
        with ex.reused(Aligner, byte_tokenizer, piece_model) as aligner:
            ids, texts, chars = [], [], 0
            for batch in batches:
                begin = 0
                for row, text in enumerate(batch.column("text").to_pylist()):
                    texts.append(aligner.numbers(text) if text else np.zeros(0, np.int64))
                    chars += len(text or "")
                    if chars >= block_chars:
                        ids.append(batch.column("doc_id").slice(begin, row + 1 - begin))
                        yield _block(aligner, blocks, ids, texts, digest)
                        begin, blocks, ids, texts, chars = row + 1, blocks + 1, [], [], 0
                        if aligner.chars > _CACHED_CHARS:
                            aligner.forget_rare()
                if begin < batch.num_rows:
                    ids.append(batch.column("doc_id").slice(begin))
            if texts:
                yield _block(aligner, blocks, ids, texts, digest)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = ex.written(docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, block long, {_TOTALS}, places array<int>, times array<long>, pairs array<long>, docs array<long>"), "aligned-blocks")
    entries = found.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "pair")) \
        .select("block", "place", "pair.pairs", "pair.docs")
    # An id of the first tokenizer has at most as many partners as the second has ids.
    highest = F.max("docs").over(Window.partitionBy("a"))
    pairs = ex.written(entries.groupBy("pairs").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pairs", 32).cast("int"))
                       .withColumn("best", F.col("docs") == highest), "token-pairs")
    answers = entries.select(F.col("block").alias("of"), "place", "pairs").join(pairs, "pairs").select("of", "place", "docs", "best")

    def weigh(of: pa.Table, counts: pa.Table) -> pa.Table:
        docs_of, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        place = counts.column("place").to_numpy()
        docs_of[place], best[place] = counts.column("docs").to_numpy(), counts.column("best").to_numpy()
        places, times = (of.column(name).combine_chunks() for name in ("places", "times"))
        row = np.repeat(np.arange(of.num_rows), places.value_lengths().to_numpy())
        places, times = places.flatten().to_numpy(), times.flatten().to_numpy()
        sums = np.zeros((2, of.num_rows), np.int64)
        np.add.at(sums[0], row, times * best[places])
        np.add.at(sums[1], row, times * docs_of[places])
        return of.drop_columns(["block", "places", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    weighed = found.drop("pairs", "docs").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        weigh, f"doc_id {kind}, {_TOTALS}, n_best long, count_sum long")
    return weighed, pairs.select("a", F.col("pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "docs", "best")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of every document's tokens by a byte-level tokenizer of 50k and a
    SentencePiece model of 32k ids, with a digest of its groups."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], _BYTE_TOKENIZER), "rb") as file:
        byte_tokenizer = file.read()
    found, _ = align_documents(spark.read.parquet(f"{folder}/documents.parquet"), byte_tokenizer, read_model(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
