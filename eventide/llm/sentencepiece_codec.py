"""SentencePiece encoding and decoding of texts of any length.

A segmentation is right exactly when every two neighbouring pieces are what their joined
text encodes to. So the pieces of a giant text can be found in chunks, in parallel:

1. Each chunk lists the pieces that may lie across its borders and which of them a chain
   of pieces connects: a max-plus matrix from states at its start to states at its end, 0
   for a chain and minus infinity for none. It sees some text beyond its end.
2. The matrices of a text are combined; what remains is one piece across each border.
3. Each chunk encodes what lies between its own two border pieces.

Shorter texts are one chunk without open borders and are encoded at once, word by word:
no piece reaches from a word into the space after it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import exchange as ex
from eventide.llm.fingerprints import consecutive

CHUNK_CHARS = 65_536
_MODEL = "piece_bpe_32k.model"
_MODEL_BYTES = 64_000_000
_WORD = re.compile(" +[^ ]*|^[^ ]+")
_CACHED_WORDS = 200_000
#: Model setting that leaves out the space before a text, which is then put there as text.
_NO_PREFIX = b"\x1a\x02\x18\x00"


class Codec:
    """Encoder and decoder of a model; made once a task."""

    def __init__(self, model: bytes):
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.part = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_PREFIX)
        pieces = [self.whole.id_to_piece(i) for i in range(self.whole.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach across words")
        self.surfaces = {piece.replace("▁", " ") for piece in pieces}
        self.longest = max(map(len, pieces))

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Where the pieces of a part of a text begin and end. Bytes of a character that
        has no piece count as one."""
        found, at = [], 0
        for piece in self.part.encode(text, out_type=str):
            if re.fullmatch("<0x[0-9A-F]{2}>", piece):
                if int(piece[3:5], 16) & 0xC0 != 0x80:
                    found.append((at, at + 1))
                    at += 1
            else:
                found.append((at, at + len(piece)))
                at += len(piece)
        return found

    def border_states(self, text: str, border: int) -> list[tuple[int, int]]:
        """Every piece that may end at or reach across a border, relative to it."""
        return [(start - border, end - border)
                for start in range(max(0, border - self.longest), border)
                for end in range(border, min(len(text), start + self.longest) + 1)
                if end - start == 1 or text[start:end] in self.surfaces]

    def transfer(self, text: str, begin: int, end: int, entries: list, exits: list) -> np.ndarray:
        """Max-plus matrix of the chunk from ``begin`` to ``end``: which pieces across its
        borders one chain connects. Chains that share a piece continue alike after it, so
        most entries are followed only until they meet the chain from the chunk's start.
        The others, as in long runs of one character, are followed to the end."""
        index = {piece: i for i, piece in enumerate(exits)}
        matrix = np.full((len(entries), len(exits)), -np.inf)

        def chain(start: int, stop: int) -> list[tuple[int, int]]:
            return [(a + start, b + start) for a, b in self.spans(text[start:stop])]

        def leaves(pieces: list[tuple[int, int]]) -> int:
            if len(exits) == 1:
                return 0
            return next(index[a - end, b - end] for a, b in pieces if b >= end)

        middle = chain(begin, len(text))
        known, common = set(middle), leaves(middle)
        for i, (start, stop) in enumerate(entries):
            if start == stop:
                matrix[i, common] = 0
                continue
            piece = (start + begin, stop + begin)
            near = chain(piece[0], min(len(text), piece[1] + 16 * self.longest))
            if near[0] != piece:
                continue
            if known.isdisjoint(near[:-2]):
                far = chain(piece[0], len(text))
                matrix[i, leaves(far)] = 0 if far[0] == piece else -np.inf
            else:
                matrix[i, common] = 0
        return matrix


class WordEncoder(dict):
    """Numbers distinct words and encodes each once, those of a batch together."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of whole texts."""
        if len(self) > _CACHED_WORDS:
            self.forget()
        words = [np.fromiter(map(self.__getitem__, _WORD.findall(" " + text.replace("▁", " "))), np.int64)
                 if text else np.zeros(0, np.int64) for text in texts.to_pylist()]
        fresh = self.codec.part.encode(self.fresh, num_threads=1)
        self.fresh = []
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(fresh), np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, fresh)], dtype=np.int64)])
        word = np.concatenate([np.zeros(0, np.int64), *words])
        count = np.diff(self.ends)[word]
        stops = np.append(0, np.cumsum(count))[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(self.ids[consecutive(self.ends[word], count)]),
                                        mask=texts.is_null())


class Decoder:
    """Decodes many texts at once from a table of the pieces' bytes."""

    def __init__(self, codec: Codec):
        self.library = codec.whole
        numbers = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in numbers]
        raw = [bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
               for i, piece in enumerate(pieces)]
        self.bytes, self.size = np.frombuffer(b"".join(raw), np.uint8), np.array([*map(len, raw)])
        self.begin = np.cumsum(self.size) - self.size
        self.spaced = np.array([piece.startswith("▁") for piece in pieces])
        self.plain = np.array([not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)) for i in numbers])

    def decode(self, pieces: pa.Array) -> pa.Array:
        """Texts of lists of ids. The library itself decodes batches with ids that stand for
        no text, or with bytes that make no character."""
        ids, length = pieces.flatten().to_numpy(), pieces.value_lengths().fill_null(0).to_numpy()
        if self.plain[ids].all():
            begin, size, first = self.begin[ids], self.size[ids], np.cumsum(length) - length
            # The space that encoding put before a text goes again.
            opens = first[length > 0]
            opens = opens[self.spaced[ids[opens]]]
            begin[opens] += 1
            size[opens] -= 1
            ends = np.append(0, np.cumsum(size))[np.append(first, len(ids))].astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(self.bytes[consecutive(begin, size)])])
            try:
                return pc.if_else(pieces.is_null(), pa.scalar(None, pa.string()), text.cast(pa.string()))
            except pa.ArrowInvalid:
                pass
        return pa.array([None if row is None else self.library.decode(row) for row in pieces.to_pylist()], pa.string())


def max_plus(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Best sums over the states between two chunks."""
    return (one[:, :, None] + other[None, :, :]).max(axis=1)


def border_path(matrices: list[np.ndarray]) -> list[int]:
    """The state at each inner border on the best path through all chunks."""
    after = [matrices[-1]]
    for matrix in matrices[-2:0:-1]:
        after.append(max_plus(matrix, after[-1]))
    path, state = [], 0
    for matrix, rest in zip(matrices[:-1], reversed(after), strict=True):
        state = int(np.argmax(matrix[state] + rest.max(axis=1)))
        path.append(state)
    return path


def read_model(path: str | None = None) -> bytes:
    """The model file, by default the 32k model in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], _MODEL)
    if os.path.getsize(path) > _MODEL_BYTES:
        raise ValueError("the model is too large to send to every task")
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add ``pieces``, the ids that the model's own encoder gives, replacing a column of
    that name. Needs ``doc_id`` and ``text``; a null text has null pieces, an empty one none."""
    spark = docs.sparkSession
    ex.prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    ids = T.StructField("pieces", T.ArrayType(T.IntegerType()))
    rows = ex.carried(docs, F.col("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    schema = T.StructType([rows.schema["row"], ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Codec(shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), encoder.encode(batch.column("text"))], names=["row", "pieces"])

    short = rows.where(size <= chunk_chars).mapInArrow(run, schema)
    giant = docs.where(size > chunk_chars)
    found = _encode_chunks(giant.select("text", ex.text_key().alias("text_key")).dropDuplicates(["text_key"]), shared, chunk_chars)
    long = ex.carried(giant, ex.text_key().alias("text_key")).join(found, "text_key").select("row", "pieces")
    return ex.with_results(short.unionAll(long), docs, ["pieces"])


def _encode_chunks(texts: DataFrame, shared, chunk: int) -> DataFrame:
    """Pieces of giant texts by their key: one row a chunk until the last step."""
    margin = 512

    # A chunk comes with the text around it that border pieces reach into.
    whole = F.concat(F.lit(" "), F.regexp_replace("text", "▁", " "))
    chunks = ex.written(texts.select("text_key", whole.alias("whole")).select(
        "text_key", "whole", F.length("whole").alias("size"),
        F.explode(F.sequence(F.lit(0), F.floor((F.length("whole") - 1) / chunk).cast("int"))).alias("chunk")).select(
        "text_key", "chunk", "size", F.greatest(F.col("chunk") * chunk - margin, F.lit(0)).alias("from"),
        F.expr(f"substring(whole, greatest(chunk * {chunk} - {margin}, 0) + 1, "
               f"least(chunk * {chunk}, {margin}) + {chunk + margin})").alias("part")), "text-chunks")

    def ends(codec: Codec, row: dict) -> tuple[int, int, list, list]:
        begin = row["chunk"] * chunk - row["from"]
        last = (row["chunk"] + 1) * chunk >= row["size"]
        end = row["size"] - row["from"] if last else begin + chunk
        return (begin, end, codec.border_states(row["part"], begin) if row["chunk"] else [(0, 0)],
                [(0, 0)] if last else codec.border_states(row["part"], end))

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            rows = batch.to_pylist()
            matrices = []
            for row in rows:
                begin, end, entries, exits = ends(codec, row)
                matrices.append({"rows": len(entries), "cells": codec.transfer(row["part"], begin, end, entries, exits).ravel()})
            yield pa.RecordBatch.from_pydict({
                "text_key": batch.column("text_key"), "chunk": batch.column("chunk"),
                "matrix": pa.array(matrices, pa.struct([("rows", pa.int32()), ("cells", pa.list_(pa.float64()))]))})

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for chain in batch.column("chain").to_pylist():
                matrices = [np.array(x["matrix"]["cells"]).reshape(x["matrix"]["rows"], -1) for x in chain]
                paths.append([0, *border_path(matrices), 0])
            yield pa.RecordBatch.from_pydict({"text_key": batch.column("text_key"), "path": pa.array(paths, pa.list_(pa.int32()))})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            pieces = []
            for row in batch.to_pylist():
                begin, end, entries, exits = ends(codec, row)
                pieces.append(codec.part.encode(row["part"][begin + entries[row["entry"]][1]:end + exits[row["exit"]][1]]))
            yield pa.RecordBatch.from_pydict({
                "text_key": batch.column("text_key"), "chunk": batch.column("chunk"), "pieces": pa.array(pieces, pa.list_(pa.int32()))})

    matrices = chunks.mapInArrow(transfers, "text_key long, chunk int, matrix struct<rows:int,cells:array<double>>")
    paths = matrices.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("chain")).mapInArrow(
        combine, "text_key long, path array<int>")
    own = chunks.join(paths, "text_key").select(
        *chunks.columns, F.col("path")[F.col("chunk")].alias("entry"), F.col("path")[F.col("chunk") + 1].alias("exit"))
    return own.mapInArrow(encode, "text_key long, chunk int, pieces array<int>").groupBy("text_key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))), lambda x: x["pieces"])).alias("pieces"))


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``pieces``, replacing a column of that name. Null
    pieces have a null text."""
    ex.prepare(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = ex.carried(encoded, F.col("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Codec(shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), decoder.decode(batch.column("pieces"))], names=["row", "decoded"])

    schema = T.StructType([rows.schema["row"], T.StructField("decoded", T.StringType())])
    return ex.with_results(rows.mapInArrow(run, schema), encoded, ["decoded"])


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Per document its piece ids, their number, and whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = read_model(model_path)
    decoded = decode_texts(encode_texts(docs, model), model)
    return decoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "pieces",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
