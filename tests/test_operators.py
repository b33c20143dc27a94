"""Operator properties: split scans equal plain windows, placement keeps rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from eventide.operators.routing import redistribute
from eventide.operators.running import Scan, ordered_scan, with_buckets, with_ranges
from eventide.operators.windows import sliding_count
from eventide.plans.sensors import readings

from . import oracle


@pytest.fixture(scope="module")
def hot(spark):
    """Readings where one sensor holds a third of all rows."""
    df = readings(spark, oracle.data_dir("sf0.01"))
    hot_rows = df.where("id <> 'sensor_1'").limit(6000).withColumn("id", F.lit("sensor_hot")) \
        .withColumn("seq", F.col("seq") + 10_000_000)
    return df.unionByName(hot_rows).cache()


def scans():
    return [Scan("n", "count"), Scan("s", "sum", F.col("temperature")),
            Scan("mx", "max", F.col("temperature"), inclusive=False),
            Scan("first", "min", F.struct("seq", "epoch_s")),
            Scan("txt", "concat", F.substring("id", -1, 1))]


def plain(df, keys):
    w = Window.partitionBy(*keys).orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "seq", F.count(F.lit(1)).over(run).alias("n"), F.sum("temperature").over(run).alias("s"),
        F.max("temperature").over(before).alias("mx"),
        F.min(F.struct("seq", "epoch_s")).over(run).alias("first"),
        F.array_join(F.collect_list(F.substring("id", -1, 1)).over(run), "").alias("txt"))


@pytest.mark.parametrize("keys", [["id"], []])
def test_bucketed_scan_equals_window(spark, hot, keys):
    split = ordered_scan(hot, keys, ["seq"], scans(), rows_per_bucket=700)
    got = oracle.spark_rows(split.select("seq", "n", "s", "mx", "first", "txt"))
    want = oracle.spark_rows(plain(hot, keys))
    assert len(got) == len(want)
    assert all(oracle.same_value(a, b) for a, b in zip(got, want))


@pytest.mark.parametrize("order", [["seq"], ["epoch_s", "seq"]])
def test_buckets_split_a_hot_key(hot, order):
    buckets = with_buckets(hot, order, 700)
    largest = buckets.groupBy("id", "_bucket").count().agg(F.max("count")).first()[0]
    assert largest <= 1000 < hot.where("id = 'sensor_hot'").count()
    bounds = buckets.groupBy("_bucket").agg(F.min(order[0]).alias("low"), F.max(order[0]).alias("high")).orderBy("_bucket").collect()
    assert all(a["high"] <= b["low"] for a, b in zip(bounds, bounds[1:]))


@pytest.mark.parametrize("rows_per_bucket", [700, 1_000_000])
def test_scan_by_time_equals_window(hot, rows_per_bucket):
    rows = hot.withColumn("id", F.when(F.col("id") != "sensor_2", F.col("id")))
    order = ["epoch_s", "seq"]
    got = ordered_scan(rows, ["id"], order, scans(), rows_per_bucket).select("seq", "n", "mx", "first", "txt")
    w = Window.partitionBy("id").orderBy(*order)
    run, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    want = rows.select("seq", F.count(F.lit(1)).over(run).alias("n"), F.max("temperature").over(before).alias("mx"),
                       F.min(F.struct("seq", "epoch_s")).over(run).alias("first"),
                       F.array_join(F.collect_list(F.substring("id", -1, 1)).over(run), "").alias("txt"))
    assert oracle.spark_rows(got) == oracle.spark_rows(want)


def test_sliding_count_panes_equal_window_function(spark, hot):
    ts = F.timestamp_seconds("epoch_s")
    mine = sliding_count(hot, ["id"], ts, "1 minute", "15 seconds")
    builtin = (hot.groupBy(F.window(ts, "1 minute", "15 seconds").alias("w"), "id")
               .agg(F.count(F.lit(1)).alias("cnt"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "id", "cnt"))
    assert oracle.spark_rows(mine) == oracle.spark_rows(builtin)


@pytest.mark.parametrize("how", ["shuffle", "hash", "global"])
def test_redistribute_keeps_rows(spark, hot, how):
    placed = redistribute(hot, how, 4, "id")
    assert oracle.spark_rows(placed) == oracle.spark_rows(hot)
    parts = placed.select(F.spark_partition_id().alias("p"), "id")
    if how == "global":
        assert parts.select("p").distinct().count() == 1
    if how == "hash":
        assert parts.groupBy("id").agg(F.countDistinct("p").alias("k")).where("k > 1").count() == 0


def test_one_outlying_time_leaves_the_ranges_balanced(spark):
    df = spark.range(20_000).select(F.when(F.col("id") == 0, 0).otherwise(
        F.col("id") + 1_700_000_000_000_000).cast("long").alias("t"))
    placed = with_ranges(df, F.col("t"), 20)
    largest = placed.groupBy("_bucket").count().agg(F.max("count")).first()[0]
    assert largest < 2_000


def test_equal_times_share_a_range(spark):
    df = spark.range(1_000).select((F.col("id") % 3).alias("t"))
    placed = with_ranges(df, F.col("t"), 10)
    assert placed.groupBy("t").agg(F.countDistinct("_bucket").alias("n")).agg(F.max("n")).first()[0] == 1


def test_retract_changelog_folds_to_final_aggregates(spark, hot):
    from eventide.operators.changelog import retract_changelog, sql_query

    log = retract_changelog(hot.where("id in ('sensor_1', 'sensor_2')"), "id", ["seq"],
                            [Scan("cnt", "count"), Scan("s", "sum", F.col("temperature"))])
    folded = (log.withColumn("sign", F.when(F.col("is_add"), 1).otherwise(-1))
              .groupBy("id").agg(F.sum(F.col("sign") * F.col("cnt")).alias("cnt")))
    final = sql_query(spark, "SELECT id, count(*) AS cnt FROM r WHERE id IN ('sensor_1', "
                      "'sensor_2') GROUP BY id", r=hot)
    assert oracle.spark_rows(folded) == oracle.spark_rows(final)


def test_flat_map_and_window_apply(spark):
    from eventide.operators.extend import apply_window, flat_map_rows

    df = spark.createDataFrame([(1, "a b c", 0), (2, "", 10), (3, "d", 20)],
                               "seq long, words string, t long") \
        .withColumn("ts", F.timestamp_seconds("t"))
    words = flat_map_rows(df.where("words <> ''"), F.split("words", " "), "word")
    assert sorted(r["word"] for r in words.collect()) == ["a", "b", "c", "d"]

    def first_seq(pdf):
        return pdf.sort_values("seq").head(1)[["window_end", "seq"]]

    per_window = apply_window(df, [], "ts", "15 seconds", first_seq,
                              "window_end timestamp, seq long")
    assert sorted(r["seq"] for r in per_window.collect()) == [1, 3]
