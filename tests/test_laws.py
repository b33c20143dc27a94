"""Laws the jobs promise: round trips, exact coverage, bounded error."""

import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream

from . import oracle

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_behavior_messages_parse_back(spark, scale):
    base = oracle.data_dir(scale)
    msgs = clickstream.behavior_messages(spark, base)
    parsed = clickstream.parse_behavior_lines(msgs)
    rows = clickstream.behavior_rows(spark, base).dropDuplicates(["seq"]).drop("seq")
    # An empty behavior and a null one both print as empty text.
    rows = rows.withColumn("behavior", F.when(F.col("behavior") == "", None)
                           .otherwise(F.col("behavior")))
    assert oracle.spark_rows(parsed) == oracle.spark_rows(rows)
    assert msgs.where(F.col("key").isNotNull()).count() == 0


def test_behavior_quarantine_reasons(spark):
    base = oracle.data_dir("odd")
    reasons = {r["reason"] for r in clickstream.behavior_quarantine(spark, base).collect()}
    assert reasons <= {"null_category", "bad_behavior"}
    assert clickstream.behavior_quarantine(spark, base).where(
        (F.col("reason") == "bad_behavior") & F.col("category_id").isNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_visitors_within_five_percent(spark, scale):
    base = oracle.data_dir(scale)
    approx = clickstream.approx_visitors_hourly(spark, base)
    exact = clickstream.unique_visitors_hourly(spark, base)
    both = approx.join(exact, "window_end")
    assert both.count() == exact.count() == approx.count()
    worst = both.select(F.max(F.abs(F.col("uv_estimate") - F.col("uv")) / F.col("uv"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("scale", SCALES)
def test_visitor_counts_are_ordered(spark, scale):
    base = oracle.data_dir(scale)
    pv = clickstream.page_views_hourly(spark, base).select("window_end", "cnt")
    uv = clickstream.unique_visitors_hourly(spark, base).select("window_end", "uv")
    slots = clickstream.bitmap_visitors_hourly(spark, base)
    joined = pv.join(uv, "window_end").join(slots, "window_end")
    assert joined.where((F.col("uv_slots") > F.col("uv")) | (F.col("uv") > F.col("cnt"))).count() == 0
    collisions = clickstream.bitmap_visitors_hourly(spark, base, bits=6)
    assert collisions.where(F.col("uv_slots") > 64).count() == 0
