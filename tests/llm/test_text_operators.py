"""Text operators against brute-force versions, on small rows with odd ones among them."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import (decontamination, jaccard_join, license_rules, license_scan, sharding,
                          substring_dedup, suffix_dedup)
from tests.conftest import spark

__all__ = ["spark"]

SPACED, PLAIN = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, n_words string, row int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    made = []
    for i in range(40):
        words = [word() for _ in range(rng.randint(0, 90))]
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 20):]
        made.append("  ".join(words) if i % 7 == 0 else " ".join(words))
    near = made[8].split(" ")
    near[len(near) // 2] = "changed"
    made += [made[8], made[8], " ".join(near), "de " * 80, "x" * 500, "", None, "\n\t ", "One Two", "one two",
             " ".join(passage) + "\n" + " ".join(passage)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "kept", i) for i, t in texts.items()], SCHEMA).repartition(3)


def test_repeated_passages(docs, texts):
    words, seen = {i: re.findall(SPACED, t or "") for i, t in texts.items()}, defaultdict(int)
    for w in words.values():
        for at in range(len(w) - 11):
            seen[tuple(w[at:at + 12])] += 1
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs, length=12).collect()}
    removed = 0
    for i, w in words.items():
        gone = [any(seen[tuple(w[p:p + 12])] > 1 for p in range(max(0, k - 11), min(k, len(w) - 12) + 1)) for k in range(len(w))]
        assert re.findall(SPACED, rows[i]["text"] or "") == [x for x, g in zip(w, gone) if not g]
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["row"]) == (len(w), sum(gone), i)
        removed += sum(gone)
    assert removed > 100 and rows[46]["text"] is None


def test_few_windows_are_sent_in_few_rows(spark):
    table = spark.createDataFrame([(i, " ".join(f"w{i * j}" for j in range(100))) for i in range(200)], "doc_id long, text string")
    opened = table.select(substring_dedup.ex.text_key().alias("key"), F.lit(0).alias("start"), F.lit(89).alias("windows"))
    sent = substring_dedup._send_windows(table, opened, 12).collect()
    assert sum(len(row["window"]) for row in sent) == 200 * 89 * 8
    assert len(sent) <= 8  # one for each task


def test_earlier_byte_strings(docs, texts):
    data, first = {i: (t or "").encode() for i, t in texts.items()}, {}
    for i, b in data.items():
        for at in range(len(b) - 29):
            first.setdefault(b[at:at + 30], i)
    rows = {r["doc_id"]: r for r in suffix_dedup.remove_earlier(docs, length=30).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for at in range(len(b) - 29):
            if first[b[at:at + 30]] < i:
                gone[at:at + 30] = b"\1" * 30
        assert bytes(rows[i]["kept"]) == bytes(x for x, g in zip(b, gone) if not g)
        assert rows[i]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert sum(r["n_removed"] for r in rows.values()) > 500


def test_suffix_ranks_follow_byte_order():
    import numpy as np

    data = b"abracadabra abracadabra"
    ranks = suffix_dedup.suffix_ranks(np.frombuffer(data, np.uint8), 12)
    heads = [data[i:i + 12].ljust(12, b"\0") for i in range(len(data))]
    assert [sorted(set(heads)).index(h) for h in heads] == ranks.tolist()


@pytest.mark.parametrize("size,percent,block", [(4, 85, 2 ** 14), (2, 50, 2 ** 14), (2, 50, 3)])
def test_near_duplicates(docs, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", block)
    sets = {}
    for i, text in texts.items():
        w = re.findall(SPACED, lower(text))
        sets[i] = {tuple(w[p:p + size]) for p in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(4):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.near_duplicates(docs, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert sum(group[i] != i for i in group) >= 3


def test_a_common_shingle_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ENTRIES", 32, raising=False)
    exchanged, sent = jaccard_join.ex.exchanged, []
    monkeypatch.setattr(jaccard_join.ex, "exchanged", lambda df, *more: sent.append(df) or exchanged(df, *more))
    table = spark.createDataFrame([(i, f"common phrase u{i}") for i in range(300)], "doc_id long, text string")
    assert all(r["component_id"] == r["doc_id"] for r in jaccard_join.near_duplicates(table, 1, 60).collect())
    compared = [df for df in sent if "summary" in df.columns]
    for df in compared:
        tokens = b"".join(bytes(r["token"]) for r in df.select("token").collect())
        together = Counter(tokens[at:at + 8] for at in range(0, len(tokens), 8))
        assert 10 < max(together.values()) < 120
    assert len(compared) == 3


def test_texts_of_a_large_group_are_sent_once_or_twice(spark, monkeypatch):
    verified, sent = jaccard_join._verified, []
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *more: sent.append(pairs.count()) or verified(pairs, *more))
    common = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(i, f"{common} end{i}") for i in range(100)], "doc_id long, text string")
    assert all(r["component_id"] == 0 for r in jaccard_join.near_duplicates(table, 2, 80).collect())
    assert sum(sent) < 200


def test_texts_of_long_documents_that_differ_are_not_sent(spark, monkeypatch):
    verified, sent = jaccard_join._verified, []
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *more: sent.extend(pairs.collect()) or verified(pairs, *more))
    # Made-up texts: every two share a passage; the last two are near copies on either side of 1024 shingles.
    texts = [[f"s{number // 2}w{i}" for i in range(200)] + [f"d{number}w{i}" for i in range(1400)] for number in range(6)]
    texts += [[f"near{i}" for i in range(length)] for length in (1000, 1050)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(table, 2, 80).collect()}
    assert found == {**{i: i for i in range(7)}, 7: 6}
    assert len(sent) == 1


def test_near_duplicates_along_chains_and_trees(spark):
    # Made-up revisions: each changes one word of an earlier text, so most are similar to few others.
    rng, texts, tree = random.Random(7), [], []
    for number in range(150):
        revisions = [[f"w{rng.randrange(10 ** 9)}" for _ in range(24)]]
        for step in range(rng.randint(3, 9)):
            words = list(revisions[-1] if number % 2 else rng.choice(revisions))
            words[(step * 7 + 3) % 24] = f"w{rng.randrange(10 ** 9)}"
            revisions.append(words)
        texts += revisions
        tree += [number] * len(revisions)
    sets = [{tuple(words[at:at + 2]) for at in range(23)} for words in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if tree[i] == tree[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(table, 2, 80).collect()}
    assert [found[i] for i in range(len(texts))] == group and len(set(group)) < len(texts) / 3


@pytest.mark.parametrize("block_bytes", [16_000_000, 300])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = {1: texts[8], 2: " ".join((texts[12] or "").split()[5:20]), 10: "One Two", 11: "", 12: None}
    windows = defaultdict(set)
    for name, text in items.items():
        w = re.findall(PLAIN, lower(text))
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at:at + 10])].add(str(name))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.remove_benchmark(docs, benchmark, block_bytes=block_bytes).collect()}
    for i, text in texts.items():
        w, names = re.findall(PLAIN, lower(text)), set()
        hit = [False] * len(w)
        for phrase, holders in windows.items():
            for at in range(len(w) - len(phrase) + 1):
                if tuple(w[at:at + len(phrase)]) == phrase:
                    names |= holders
                    hit[at:at + len(phrase)] = [True] * len(phrase)
        assert (rows[i]["n_words"], rows[i]["n_hit"], rows[i]["items"]) == (len(w), sum(hit), sorted(names))
        assert re.findall(PLAIN, lower(rows[i]["text"])) == [x for x, h in zip(w, hit) if not h]


def test_licenses_keep_the_surest_and_the_base(spark):
    texts = [(1, "Licensed under the Apache License, Version 2.0. MIT License!"), (2, "mit freundlichen"), (3, None),
             (4, "SPDX-License-Identifier: GPL-3.0-only"), (5, "CC BY-NC 4.0")]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    labels = {i: [(x["label"], x["first_word"]) for x in r["licenses"]] for i, r in rows.items()}
    assert ("apache-2.0", 3) in labels[1] and ("apache", 3) in labels[1] and ("mit", 8) in labels[1]
    assert labels[2] == labels[3] == [] and rows[3]["n_words"] == 0
    assert labels[4] == [("gpl-3.0", 0)] and labels[5] == [("cc-by-nc-4.0", 0)]


def test_keywords_of_license_rules_drop_no_match():
    rules = license_rules.build_rules()
    gated, all_rules = (license_scan.gate_rules(x) for x in (rules, [rule._replace(keyword="") for rule in rules]))
    names = ["gpl", "gnu lgpl", "agpl", "gfdl", "fdl", "apache", "mpl", "epl", "eupl", "cddl", "osl", "afl", "apsl", "lppl", "cecill b"]
    for name in [*names, "mozilla public license", "gnu general public licence", "php license"]:
        for text in (f" released under the {name} ", f" under terms of the {name} 2 0 or any later version "):
            found = license_scan.find_licenses(text.encode(), gated)
            assert found and found == license_scan.find_licenses(text.encode(), all_rules)


def test_shards_are_even_and_rebalancing_moves_little(spark, docs, tmp_path):
    placed = sharding.assign_shards(docs, shards=3, slots=512).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert len(placed) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    weights = spark.range(1000).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 50 + 1).alias("bytes"))
    store = str(tmp_path / "map")
    one = {r["virtual_slot"]: r["shard"] for r in sharding.edit_map(spark, weights, 10, store, 0).collect()}
    two = {r["virtual_slot"]: r["shard"] for r in sharding.edit_map(spark, weights, 11, store, 1).collect()}
    moved = [two[s] for s in one if one[s] != two[s]]
    assert len(moved) < 200 and moved.count(10) > 0.8 * len(moved)
    assert spark.read.parquet(store).select("version").distinct().count() == 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (substring_dedup.remove_repeats(none), suffix_dedup.remove_earlier(none), jaccard_join.near_duplicates(none),
                   decontamination.remove_benchmark(none, benchmark), license_scan.scan_licenses(none), sharding.assign_shards(none, 4)):
        assert result.count() == 0
    assert decontamination.remove_benchmark(docs, benchmark).where("n_hit > 0").count() == 0
