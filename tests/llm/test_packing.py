"""Packing against every possible packing, and token ids against whole-text encoding."""

import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import packing
from tests.conftest import spark

__all__ = ["spark"]


def fewest_sequences(lengths, size):
    """Smallest number of sequences, by trying every way to fill each."""
    @lru_cache(None)
    def pack(left):
        if not left:
            return 0
        found = []
        for chosen in range(1 << (len(left) - 1)):
            inside = [n for i, n in enumerate(left[1:]) if chosen >> i & 1]
            if left[0] + sum(inside) <= size:
                found.append(1 + pack(tuple(n for i, n in enumerate(left[1:]) if not chosen >> i & 1)))
        return min(found)
    return pack(tuple(sorted(lengths, reverse=True)))


def test_small_plans_are_the_best_possible():
    rng, improved = random.Random(1), 0
    for case in range(200):
        size = rng.choice([10, 20, 30])
        shortest, longest = (1, size) if case % 2 else (size // 6 + 1, size // 2)
        lengths = Counter(rng.randint(shortest, longest) for _ in range(rng.randint(1, 8)))
        plan = packing.plan_sequences(lengths, size, effort=10**6)
        held = Counter()
        for filling, sequences in plan:
            assert sum(length * n for length, n in filling) <= size
            for length, n in filling:
                held[length] += n * sequences
        fewest = fewest_sequences(tuple(lengths.elements()), size)
        assert held == lengths and sum(n for _, n in plan) == fewest >= packing.least_sequences(lengths, size)
        improved += sum(n for _, n in packing.best_fit(lengths, size)) > fewest
    assert improved  # best-fit alone doesn't get there


def test_a_stopped_search_still_holds_every_document():
    lengths = Counter(np.random.default_rng(1).integers(1000, 2000, 5000).tolist())
    plan = packing.plan_sequences(lengths, 4096, effort=50)
    assert sum(n * sequences for filling, sequences in plan for _, n in filling) == 5000
    assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(lengths, 4096))


@pytest.mark.parametrize("seed", [0, 2, 4])
def test_sequences_with_room_left_are_packed_anew(seed):
    lengths = Counter(np.minimum(np.random.default_rng(seed).exponential(60, 4000).astype(int) + 5, 256).tolist())
    fewest = packing.least_sequences(lengths, 256)
    assert sum(n for _, n in packing.best_fit(lengths, 256)) > fewest
    plan = packing.plan_sequences(lengths, 256, effort=200)
    assert sum(n for _, n in plan) == fewest
    held = Counter()
    for filling, sequences in plan:
        assert sum(length * n for length, n in filling) <= 256
        for length, n in filling:
            held[length] += n * sequences
    assert held == lengths


@pytest.mark.parametrize("cached", [30_000_000, 10])
def test_documents_in_sequences(spark, monkeypatch, cached):
    monkeypatch.setattr(packing, "_CACHED_CHARS", cached)
    rng = random.Random(3)
    words = ["The", "CAFÉ", "é", "don't", "12", " x", "日本", "a\tb", "\n", "<|endoftext|>", "!!", "🙂", "ΣΑΣ", "\x1cq", "", " "]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += [None, "", " ", "long " * 5000, "x" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(4)
    model = packing.read_tokenizer()
    rows = packing.pack(packing.document_pieces(docs, model, size=512), size=512).collect()
    whole = Tokenizer.from_buffer(model)
    pieces = {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        found = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found] == [
            (at // 512, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512)]
    held = {}
    for row in rows:
        held.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in held.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(held) == packing.least_sequences(Counter(r["length"] for r in rows), 512)


def test_words_that_recur_are_kept(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_CHARS", 100)
    model = packing.read_tokenizer()
    table, whole = packing.TokenTable(model), Tokenizer.from_buffer(model)
    for batch in range(12):
        texts = [f"The cat, don't {batch}x new{batch}", None, f"sat The word{batch * 7} cat,"]
        assert [ids.tolist() for ids in table.encode(texts)] == [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert table["cat,"] < 5 and len(table) < 30


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.document_pieces(docs, packing.read_tokenizer())).collect() == []
