"""Trained models on held-out rows, the tokenizer against its own library, and vectors
against all pairs."""

import random

import numpy as np

from eventide.llm import language_id, quality_classifier, sentencepiece_codec, vector_dedup
from tests.conftest import spark

__all__ = ["spark"]


def test_pieces_equal_those_of_the_library_in_any_chunks(spark):
    model = sentencepiece_codec.read_model()
    library = sentencepiece_codec.Codec(model).whole
    rng = random.Random(2)
    parts = ["a", "  ", " ", "the", "日本", "é", "\n", "ing", " the", "🙂", "==" * 20, " " * 21, "lolo"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 500))) for _ in range(12)]
    texts += ["", None, " ", "a" * 1500, " " * 900, "".join(rng.choice("abcdef") for _ in range(2000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sentencepiece_codec.encode_texts(docs, model, chunk_chars=400)
    for row in sentencepiece_codec.decode_texts(encoded, model).collect():
        text = texts[row["doc_id"]]
        assert row["pieces"] == (None if text is None else library.encode(text)) and row["decoded"] == text


def test_grades_of_held_out_texts(spark):
    # Made-up texts: the word decides the grade.
    rng = random.Random(5)
    fill = lambda: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(5)) for _ in range(30))
    rows = [(i, f"{fill()} {('bad', 'dull', 'fine')[i % 3]} {fill()}", i % 3) for i in range(900)]
    rows += [(901, None, 1), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality_classifier.train(docs, docs.where("doc_id < 600 or doc_id > 900"), levels=3)
    graded = quality_classifier.grade_texts(docs.where("doc_id >= 600"), model).collect()
    assert sum(round(r["expected_grade"]) == r["grade"] for r in graded if r["doc_id"] < 900) > 280
    assert all(r["above"][0] >= r["above"][1] for r in graded) and len(graded) == 302


def test_languages_of_held_out_texts(spark):
    # Made-up languages with letters of their own.
    rng = random.Random(6)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, text(("aeiost", "äöuchz", "éèlque")[i % 3]), "xyz"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None, "x"), (301, "12 34", "y"), (302, "aest", None)], "doc_id long, text string, lang string")
    network = language_id.train(docs.where("doc_id < 200"))
    found = {r["doc_id"]: r for r in language_id.detect_languages(docs, network).collect()}
    assert sum(found[i]["lang_pred"] == found[i]["lang"] for i in range(200, 300)) > 95
    assert found[300]["lang_pred"] == found[301]["lang_pred"] == "und" and len(found) == 303


def test_vectors_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 16)  # so that one group is cut into blocks
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(60, 24))
    vectors = np.concatenate([base, base[0] + random_.normal(size=(50, 24)) * 0.08, base[5:8] * 3])
    labels = [i % 2 for i in range(60)] + [0] * 50 + [1, 0, 1]
    rows = [(i, labels[i], v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, 0, None), (201, 0, [0.0] * 24), (202, None, base[0].tolist()), (203, 0, [float("nan")] * 24), (204, 1, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    assert [found[i]["n_links"] for i in range(len(rows))] == close.sum(axis=1).tolist() and close.sum() > 500
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _, _ in odd)


def test_vectors_of_every_length_are_linked(spark):
    random_ = np.random.default_rng(3)
    vectors = [random_.normal(size=24) for _ in range(12)] + [random_.normal(size=16) for _ in range(5)]
    rows = [(i, 0, v.tolist()) for i, v in enumerate([*vectors, *vectors])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").coalesce(1)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_vectors(table).collect()}
    assert found == {i: (1, i % len(vectors)) for i in range(len(rows))}
