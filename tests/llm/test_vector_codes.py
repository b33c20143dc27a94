"""Vector codes against a plain search through every entry."""

import hashlib

import numpy as np

from eventide.llm import vector_codes
from tests.conftest import spark

__all__ = ["spark"]


def brute_nearest(point, book):
    distances = [sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def brute_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of (id, vector) rows, one part at a time."""
    rows = sorted((i, [int(np.floor(256.0 * x)) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for _, v in rows:
                members.setdefault(brute_nearest(cut(v, p), books[p])[0], []).append(cut(v, p))
            for entry, points in members.items():
                books[p][entry] = [sum(column) // len(points) for column in zip(*points)]
    found = {i: [brute_nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in rows}
    return {i: ("".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


def test_search_finds_the_first_nearest_entry():
    random = np.random.default_rng(4)
    for width, spread in ((1, 3), (4, 2), (4, 40), (7, 300)):
        book = random.integers(-spread, spread, (40, width))
        points = random.integers(-spread, spread, (500, width))
        chosen, distance = vector_codes.nearest(points, book)
        assert list(zip(chosen.tolist(), distance.tolist())) == [brute_nearest(p.tolist(), book.tolist()) for p in points]


def test_codes_of_all_vectors(spark, tmp_path):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(150, 32)) * 0.2
    vectors[70:90] = vectors[3]
    rows = [(i * 3 % 151, v.tolist(), [0, 1, None][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 0, "x"), (-2, [None] * 32, 0, "x"), (-3, [float("nan")] * 32, 1, "x"), (-4, [float("inf")] * 32, 1, "x"),
           (-5, [], 1, "x"), (500, [0.5] * 16, 1, "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(5) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compressed_embeddings(spark, str(tmp_path)).collect()
    codes, books = brute_codes([(i, v) for i, v, _, _ in rows])
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == codes and len(found) == len(rows)
    labels = {i: label for i, _, label, _ in rows}
    for row in found:
        assert row["label_error"] == sum(e for i, (_, e) in codes.items() if labels[i] == labels[row["vec_id"]])
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(text.encode()).hexdigest()}
    # A code leads back to a vector that is as far away as its error says.
    i, vector = rows[0][0], np.floor(256 * np.array(rows[0][1]))
    assert np.square(vector_codes.decode_vector(bytes.fromhex(codes[i][0]), np.array(books)) - vector).sum() == codes[i][1]


def test_no_usable_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compressed_embeddings(spark, str(tmp_path)).collect() == []
