"""Token alignment against whole texts encoded at once and compared pair by pair."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import token_alignment
from eventide.llm.fingerprints import byte_letters
from eventide.llm.sentencepiece_codec import read_model
from tests.conftest import spark

__all__ = ["spark"]


def whole_text_groups(text, first, second, letters):
    """Groups of a text as lists of ids, found from the running bytes of whole encodings."""
    raw = (" " + text).encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return []
    ends = lambda tokens: [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    groups, begin = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append(([i for i, end in zip(a, a_ends) if begin < end <= cut], [i for i, end in zip(b, b_ends) if begin < end <= cut]))
        begin = cut
    return groups


@pytest.mark.parametrize("block_chars", [8_000_000, 500])
def test_alignment_of_odd_texts(spark, monkeypatch, block_chars):
    monkeypatch.setattr(token_alignment, "_CACHED_CHARS", 300)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()
    rng = random.Random(7)
    parts = ["the", " the", "ing", " ", "  ", "\n", " \n", "\t ", "é", "日本語", "🙂👍", "don't", "<|endoftext|>", "<s>", "<0x0A>", "==" * 9,
             "\u00a0", "\u2028", "e\u0301", "2024", "ﬁ", "\x1c", " .", "Straße"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "a ", "  ", "a▁b", "▁", texts[0], texts[0], "x" * 2000, " " * 700, "\x00 a"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found, pairs = token_alignment.align_documents(docs, tokenizer, read_model(), block_chars=block_chars)

    first, second = Tokenizer.from_buffer(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=read_model())
    first.encode_special_tokens = True
    groups = [whole_text_groups(t, first, second, byte_letters()) if t else [] for t in texts]
    links = [[(a, b) for one, other in doc for a in one for b in other] for doc in groups]
    count = Counter(pair for doc in links for pair in set(doc))
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    for row in found.collect():
        doc, linked = groups[row["doc_id"]], links[row["doc_id"]]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in doc), repr(texts[row["doc_id"]])
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in doc), sum(len(b) for _, b in doc))
        assert (row["n_groups"], row["n_links"]) == (len(doc), len(linked))
        assert (row["n_best"], row["count_sum"]) == (sum(count[p] == highest[p[0]] for p in linked), sum(count[p] for p in linked))
    assert found.count() == len(texts)
    assert {(r["a"], r["b"]): (r["docs"], r["best"]) for r in pairs.collect()} == {p: (n, n == highest[p[0]]) for p, n in count.items()}


def test_spans_are_refined_by_bytes():
    # The last character's four bytes are tokens of their own, all with the span of the character.
    begin, end, size = np.array([0, 2, 2, 2, 2]), np.array([2, 6, 6, 6, 6]), np.array([2, 1, 1, 1, 1])
    assert token_alignment.token_ends(begin, end, size, np.cumsum(size)).tolist() == [2, 3, 4, 5, 6]


def test_pieces_are_placed_without_spans():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        aligner = token_alignment.Aligner(file.read(), read_model())

    class IdsOnly:
        def __init__(self, model):
            self.model = model

        def encode(self, words, num_threads):
            return self.model.encode(words, num_threads=num_threads)

    text = "a b Straße \U0001f9ff"
    expected = [*aligner.numbers(text)], aligner.align_fresh(), aligner.groups
    aligner.forget()
    aligner.second = IdsOnly(aligner.second)
    found = [*aligner.numbers(text)], aligner.align_fresh(), aligner.groups
    assert found == expected and aligner.groups[:2] == ["257|264;", "275|287;"]


def test_words_that_recur_are_aligned_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "_CACHED_CHARS", 60)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        sources = file.read(), read_model()
    aligned, fresh = [], []
    for task in range(3):
        # Each task makes its own or gets the one that the last task left.
        with token_alignment.ex.reused(token_alignment.Aligner, *sources) as aligner:
            for block in range(2):
                text = aligner.numbers(f"the cat sat on{task}{block} Straße")
                fresh.append(len(aligner.fresh))
                aligner.align_fresh()
                aligner.blocks[text] += 1
                aligned.append([aligner.groups[i] for i in text.tolist()])
            aligner.forget_rare()
    assert fresh == [5, 1, 1, 1, 1, 1]
    assert all(words[:3] + words[4:] == aligned[0][:3] + aligned[0][4:] for words in aligned)


def test_digests_of_groups(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert found[1]["groups_sha256"] == hashlib.sha256(b"257|264;275|287").hexdigest() and found[1]["count_sum"] == 2
    assert found[2]["groups_sha256"] == "" and found[2]["n_a"] == 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.aligned_documents(spark, str(tmp_path)).collect() == []
