"""The stages from raw documents to token ids."""

import corpus_pipeline
from tests.conftest import spark

__all__ = ["spark"]


def test_one_of_each_is_kept_and_texts_are_shuffled_once(spark):
    # Made-up texts: a near copy, copies under one id, two texts under one id, and rows without id or text.
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(0, "zero"), (None, "none"), (None, "none"), (None, "other"), (3, long), (4, f"{long} end"), (5, "five"),
            (5, "five"), (5, "six"), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = corpus_pipeline.keep_one_of_each(spark, docs, "")
        plan = left._jdf.queryExecution().executedPlan().toString()
        found = [tuple(row) for row in left.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange") == 2  # the documents and the ids to keep
    assert sorted(found, key=str) == sorted({row for row in rows if row[0] != 4}, key=str)
