"""License notices in whole texts, found by ordered signature rules.

Hundreds of regular expressions would be slow on every text, so each runs only where one of
its keywords occurs; rules share keywords, and each is looked for once. Overlapping matches are
settled by score: one that lies inside a match at least as sure is dropped, except for the
base phrases, which are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp
from eventide.llm.license_rules import Rule, build_rules

_FOUND = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
    T.StructField("end_word", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("base", T.BooleanType())]))


Gated = dict[bytes, list[tuple[re.Pattern, Rule]]]


def gate_rules(rules: list[Rule]) -> Gated:
    """Compiled rules by keyword; a rule with several keywords stands under each."""
    gated: Gated = {}
    for rule in rules:
        pattern = re.compile(f"(?<= )(?:{rule.pattern})(?= )".encode())
        for keyword in rule.keyword.split("|"):
            gated.setdefault(keyword.encode(), []).append((pattern, rule))
    return gated


def find_licenses(words: bytes, gated: Gated) -> list[dict]:
    """Matches in a text whose words stand between single spaces, by first word."""
    chosen = {rule: pattern for keyword, rules in gated.items() if keyword in words for pattern, rule in rules}
    spans = [(rule, match.start(), match.end()) for rule, pattern in chosen.items() for match in pattern.finditer(words)]
    # The surest and then the longest first: each later one inside an earlier one is dropped.
    spans.sort(key=lambda x: (-x[0].score, x[1] - x[2], x[1], x[0].label))
    kept: list[tuple[Rule, int, int]] = []
    for rule, start, end in spans:
        if rule.base or not any(a <= start and end <= b for other, a, b in kept if not other.base):
            kept.append((rule, start, end))
    return [{"label": rule.label, "first_word": (first := words.count(b" ", 0, start) - 1),
             "end_word": first + 1 + words.count(b" ", start, end), "score": rule.score, "base": rule.base}
            for rule, start, end in sorted(kept, key=lambda x: (x[1], x[2], x[0].label))]


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (label, first and end word, score, base), replacing
    columns of those names. Needs ``text``; a null text has no words and no matches. Words
    are runs of ASCII letters and digits (A-Z as a-z) and of all non-ASCII characters."""
    ex.prepare(docs.sparkSession)
    chosen = rules if rules is not None else build_rules()
    rows = ex.carried(docs, F.col("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("licenses", _FOUND)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gated = gate_rules(chosen)
        spaced = np.where(fp.PLAIN[fp.LOWER], fp.LOWER, ord(" ")).astype(np.uint8)
        kind = None
        for batch in batches:
            kind = kind or pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                                               ("score", pa.float64()), ("base", pa.bool_())]))
            flat, offsets = fp.text_bytes(batch.column("text"))
            clean = spaced[flat].tobytes()
            texts = [clean[a:b].split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "n_words": [len(words) for words in texts],
                "licenses": pa.array([find_licenses(b" " + b" ".join(words) + b" ", gated) for words in texts], kind)})

    return ex.with_results(rows.mapInArrow(run, schema), docs, ["n_words", "licenses"])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the licenses it names and where the base phrases stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("licenses", lambda x: x["base"])
    starts = F.transform(base, lambda x: x["first_word"])

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))
