"""From raw documents to training tokens, in stages that each build on the last one's output.

``run(spark, folder)`` reads ``documents`` (with ``labels`` and ``benchmark``) from a folder
of tables, applies the stages in order and returns the last one's result. Every stage is
written before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (decontamination, exchange, jaccard_join, quality_classifier, sentencepiece_codec,
                          substring_dedup)

#: Chance of being good below which a document is rejected.
LEAST_GOOD = 0.5


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    return changed.select(*[F.length("text").cast("long").alias(name) if name == "n_chars" else F.col(f"`{name}`")
                            for name in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the graded examples show to be toxic or poor. Texts without
    words have nothing to judge and stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_classifier.train(docs, quality_classifier.grades(labels), levels=3)
    graded = quality_classifier.grade_texts(docs, model)
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike("[^ \\t-\\r]")
    return graded.where((F.col("above")[1] >= LEAST_GOOD) | wordless).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80% of their five-word shingles, keep the one with the
    smallest id; of rows equal in id and text, one."""
    groups = jaccard_join.near_duplicates(docs, size=5, percent=80)
    kept = exchange.written(groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct(), "kept-documents")
    # Null ids are told apart by a column of their own: so the join and the removal of copies
    # can use the same partitions, and whole texts are shuffled once.
    key = {"known_id": F.col("doc_id").isNotNull(), "some_id": F.coalesce("doc_id", F.lit(0))}
    left = docs.withColumns(key).join(kept.select(*[column.alias(name) for name, column in key.items()]), [*key], "left_semi")
    return left.withColumn("text_digest", F.xxhash64("text")).dropDuplicates([*key, "text_digest"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too, and drop documents that
    held nothing else."""
    cut = substring_dedup.remove_repeats(docs)
    return _documents(cut.where("n_words = 0 or n_removed < n_words"), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark, and drop documents that held nothing else."""
    cut = decontamination.remove_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _documents(cut.where("n_words = 0 or n_hit < n_words"), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the texts' SentencePiece ids."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate documents", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = exchange.written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
