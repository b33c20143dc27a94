"""Continuous hot items, hot pages, hourly visitors and per-window minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import duration_us, floor_div, from_micros
from ..operators.topk import top_of_runs
from ..operators.windows import window_runs
from ..plans.access_log import parse_access_lines
from ..session import new_work_dir, use_utc
from ..sources.tables import stream_table
from .common import once_per_arrival, run_available
from .windows import (LateAwareWindows, exploded_windows, first_kept_window,
                      kept_in_window, kept_windows, to_timestamp_col)

def TOP_COUNTS(key_type: T.DataType) -> T.StructType:
    """Rows per key that count in the same windows, by the first and the last one's end."""
    return T.StructType([T.StructField("first_end_us", T.LongType()), T.StructField("window_end_us", T.LongType()),
                         T.StructField("key", key_type), T.StructField("cnt", T.LongType())])


def RANKED(key: str, key_type: T.DataType) -> T.StructType:
    """Final rankings per window."""
    return T.StructType([T.StructField("window_end", T.TimestampType()),
                         T.StructField("rnk", T.IntegerType()),
                         T.StructField(key, key_type), T.StructField("cnt", T.LongType())])


def _ranker(key: str, n: int, slide: str):
    slide_us = duration_us(slide)

    def finalize(contrib: DataFrame) -> DataFrame:
        spans = contrib.select(F.col("key").alias(key), (floor_div(F.col("first_end_us") - 1, slide_us) + 1).alias("_from"),
                               (floor_div(F.col("window_end_us"), slide_us) + 1).alias("_to"), F.col("cnt").alias("_n"))
        top = top_of_runs(window_runs(spans, [key]), key, n)
        return top.select(from_micros(F.col("_window") * F.lit(slide_us)).alias("window_end"), "rnk",
                          key, F.col("_n").alias("cnt"))
    return finalize


def _counter(size: str, slide: str, delay_us: int, where=None):
    def contribute(seen: DataFrame) -> DataFrame:
        rows = seen if where is None else seen.where(where)
        marked = first_kept_window(rows, size, slide, delay_us)
        return kept_windows(marked.groupBy("_pane", "_j0", "key").agg(F.count(F.lit(1)).alias("cnt")), size, slide)
    return contribute


def hot_items_stream_job(spark: SparkSession, work: str, n: int = 5,
                         disorder: str = "200 milliseconds") -> LateAwareWindows:
    """Top items per sliding hour; rows count in windows they are not late for.

    The stream must hold each arrival once (see :func:`~eventide.streaming.common.once_per_arrival`)."""
    delay_us = duration_us(disorder)
    return LateAwareWindows(
        spark, work,
        event_us=lambda df: F.col("epoch_s") * F.lit(1_000_000),
        rows=lambda df: df.select(
            "seq", "epoch_s", F.when(F.col("behavior") == "pv", F.col("item_id")).alias("key")),
        contribute=_counter("1 hour", "5 minutes", delay_us, F.col("key").isNotNull()),
        contrib_schema=TOP_COUNTS(T.LongType()),
        finalize=_ranker("item_id", n, "5 minutes"), delay=delay_us)


def hot_items_top5_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final hot-item rankings of the behavior feed replayed as a stream."""
    use_utc(spark)
    job = hot_items_stream_job(spark, new_work_dir(spark, "hot_items_stream"))
    job.run(once_per_arrival(stream_table(spark, base_dir, "behavior_log")), idle_batches=False)
    job.finish()
    return job.result(RANKED("item_id", T.LongType()))


def hot_pages_stream_job(spark: SparkSession, work: str, n: int = 5, disorder: str = "1 second",
                         lateness: str = "60 seconds", size: str = "10 minutes",
                         slide: str = "1 minute") -> LateAwareWindows:
    """Top GET urls per sliding window with a late side output and a quarantine."""
    delay_us = duration_us(disorder) + duration_us(lateness)
    slide_us, size_us = duration_us(slide), duration_us(size)

    def rows(batch: DataFrame) -> DataFrame:
        return parse_access_lines(batch.dropDuplicates(["seq"])).where(F.col("reason").isNull())

    def sides(seen: DataFrame) -> dict[str, DataFrame]:
        last_end = F.col("_t") - F.pmod(F.col("_t"), F.lit(slide_us)) + F.lit(size_us)
        late = seen.where(F.col("_m") >= last_end + F.lit(delay_us))
        return {"late": late.select("seq", "ts", "url", to_timestamp_col("_m").alias("max_seen"))}

    get = F.col("method") == "GET"
    job = LateAwareWindows(
        spark, work, event_us=lambda df: F.unix_micros("ts"), rows=rows,
        contribute=lambda seen: _counter(size, slide, delay_us, get)(
            seen.withColumn("key", F.col("url"))),
        contrib_schema=TOP_COUNTS(T.StringType()), finalize=_ranker("url", n, slide),
        delay=delay_us, side_outputs=sides)
    return job


def hot_pages_top5_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final hot-page rankings of the access log replayed as a stream.

    Unparseable lines go to ``quarantine`` and requests too late for all
    their windows to ``late`` beside the rankings.
    """
    use_utc(spark)
    work = new_work_dir(spark, "hot_pages_stream")
    job = hot_pages_stream_job(spark, work)
    lines = stream_table(spark, base_dir, "access_lines")
    quarantine = (parse_access_lines(lines).where(F.col("reason").isNotNull())
                  .select("seq", "line", "reason").writeStream.format("parquet")
                  .option("path", f"{work}/quarantine").outputMode("append"))
    run_available(quarantine, f"{work}/quarantine_checkpoint")
    job.run(once_per_arrival(lines), idle_batches=False)
    job.finish()
    return job.result(RANKED("url", T.StringType()))


UV_CONTRIB = T.StructType([T.StructField("window_end_us", T.LongType()),
                           T.StructField("user_id", T.LongType())])
UV_RESULT = T.StructType([T.StructField("label", T.StringType()),
                          T.StructField("window_end", T.TimestampType()),
                          T.StructField("uv", T.LongType())])


def unique_visitors_stream_job(spark: SparkSession, work: str) -> LateAwareWindows:
    """Distinct visitors per hour, assuming ascending time (a row is late
    once an earlier arrival reached its window's end).

    The stream must hold each arrival once (see :func:`~eventide.streaming.common.once_per_arrival`)."""
    def contribute(seen: DataFrame) -> DataFrame:
        pv = seen.where(F.col("behavior") == "pv")
        w = exploded_windows(pv, "1 hour", None).where(kept_in_window(0))
        return w.select("window_end_us", "user_id").distinct()

    def finalize(contrib: DataFrame) -> DataFrame:
        out = contrib.groupBy("window_end_us").agg(F.countDistinct("user_id").alias("uv"))
        return out.select(F.lit("uv").alias("label"),
                          to_timestamp_col("window_end_us").alias("window_end"), "uv")

    return LateAwareWindows(
        spark, work, event_us=lambda df: F.col("epoch_s") * F.lit(1_000_000),
        rows=lambda df: df.select("seq", "epoch_s", "behavior", "user_id"),
        contribute=contribute, contrib_schema=UV_CONTRIB, finalize=finalize, delay=0)


def unique_visitors_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    job = unique_visitors_stream_job(spark, new_work_dir(spark, "unique_visitors_stream"))
    job.run(once_per_arrival(stream_table(spark, base_dir, "behavior_log")), idle_batches=False)
    job.finish()
    return job.result(UV_RESULT)


MIN_CONTRIB = T.StructType([
    T.StructField("window_end_us", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("best", T.StructType([T.StructField("t", T.DoubleType()),
                                        T.StructField("s", T.LongType()),
                                        T.StructField("e", T.LongType())])),
    T.StructField("cnt", T.LongType())])
MIN_RESULT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("epoch_s", T.LongType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("cnt", T.LongType())])


def window_min_stream_job(spark: SparkSession, work: str, size: str = "15 seconds",
                          delay: str = "2 seconds", lateness: str = "60 seconds"
                          ) -> LateAwareWindows:
    """Coldest reading per sensor and window; too-late readings go to ``too_late``."""
    limit_us = duration_us(delay) + duration_us(lateness)

    def contribute(seen: DataFrame) -> DataFrame:
        kept = exploded_windows(seen.where(F.col("temperature").isNotNull()), size, None) \
            .where(kept_in_window(limit_us))
        best = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"),
                        F.col("epoch_s").alias("e"))
        return kept.groupBy("window_end_us", "id").agg(F.min(best).alias("best"),
                                                       F.count(F.lit(1)).alias("cnt"))

    def finalize(contrib: DataFrame) -> DataFrame:
        out = contrib.groupBy("window_end_us", "id").agg(F.min("best").alias("best"),
                                                         F.sum("cnt").alias("cnt"))
        return out.select("id", to_timestamp_col("window_end_us").alias("window_end"),
                          F.col("best.s").alias("seq"), F.col("best.e").alias("epoch_s"),
                          F.col("best.t").alias("temperature"), F.col("cnt").cast("long"))

    def sides(seen: DataFrame) -> dict[str, DataFrame]:
        w = exploded_windows(seen, size, None)
        return {"too_late": w.where(~kept_in_window(limit_us)).select("seq", "id", "epoch_s",
                                                                       "temperature")}

    return LateAwareWindows(
        spark, work, event_us=lambda df: F.col("epoch_s") * F.lit(1_000_000),
        rows=lambda df: df.dropDuplicates(["seq"]), contribute=contribute,
        contrib_schema=MIN_CONTRIB, finalize=finalize, delay=limit_us, side_outputs=sides)


def sensor_window_min_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    job = window_min_stream_job(spark, new_work_dir(spark, "window_min_stream"))
    job.run(once_per_arrival(stream_table(spark, base_dir, "sensor_readings")),
            idle_batches=False)
    job.finish()
    return job.result(MIN_RESULT)


# --- independent SQL of the same results (DuckDB, raw tables by name) --------
# m is the largest event time among earlier arrivals; a row stays in a window
# while m < window end + delay.

HOT_ITEMS_STREAM_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
m AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM b),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id, m FROM m, range(1, 13) AS r(i)
      WHERE behavior = 'pv'),
c AS (SELECT end_s, item_id, count(*) AS cnt FROM w
      WHERE m IS NULL OR m * 1000000 < end_s * 1000000 + 200000 GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk,
       item_id, cnt
FROM c QUALIFY rnk <= 5
"""

UNIQUE_VISITORS_STREAM_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
m AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM b)
SELECT 'uv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM m WHERE behavior = 'pv' AND (m IS NULL OR m < (epoch_s // 3600 + 1) * 3600)
GROUP BY ALL
"""

WINDOW_MIN_STREAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM r),
k AS (SELECT * FROM m WHERE temperature IS NOT NULL
        AND (m IS NULL OR m < (epoch_s // 15 + 1) * 15 + 62))
SELECT id, window_end, b.s AS seq, b.e AS epoch_s, b.t AS temperature, cnt FROM (
  SELECT id, make_timestamp((epoch_s // 15 + 1) * 15 * 1000000) AS window_end,
         min(struct_pack(t := temperature, s := seq, e := epoch_s)) AS b, count(*) AS cnt
  FROM k GROUP BY ALL)
"""


def _hot_pages_stream_sql() -> str:
    from ..plans.access_log import PARSED_ACCESS_SQL

    return f"""
WITH r AS ({PARSED_ACCESS_SQL}),
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM r),
w AS (SELECT epoch(ts)::BIGINT // 60 + i AS end_m, url, m FROM m, range(1, 11) AS x(i)
      WHERE method = 'GET'),
c AS (SELECT end_m, url, count(*) AS cnt FROM w
      WHERE m IS NULL OR m < make_timestamp(end_m * 60000000) + INTERVAL 61 SECOND GROUP BY ALL)
SELECT make_timestamp(end_m * 60000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_m ORDER BY cnt DESC, url) AS INTEGER) AS rnk,
       url, cnt
FROM c QUALIFY rnk <= 5
"""


HOT_PAGES_STREAM_SQL = _hot_pages_stream_sql()


PV_CONTRIB = T.StructType([T.StructField("window_end_us", T.LongType()),
                           T.StructField("cnt", T.LongType())])
PV_RESULT = T.StructType([T.StructField("label", T.StringType()),
                          T.StructField("window_end", T.TimestampType()),
                          T.StructField("cnt", T.LongType())])


def page_views_stream_job(spark: SparkSession, work: str) -> LateAwareWindows:
    """Page views per hour, assuming ascending time: a view is left out once an
    earlier arrival has reached its hour's end."""
    def contribute(seen: DataFrame) -> DataFrame:
        pv = seen.where(F.col("behavior") == "pv")
        kept = exploded_windows(pv, "1 hour", None).where(kept_in_window(0))
        return kept.groupBy("window_end_us").agg(F.count(F.lit(1)).alias("cnt"))

    def finalize(contrib: DataFrame) -> DataFrame:
        out = contrib.groupBy("window_end_us").agg(F.sum("cnt").cast("long").alias("cnt"))
        return out.select(F.lit("pv").alias("label"),
                          to_timestamp_col("window_end_us").alias("window_end"), "cnt")

    return LateAwareWindows(
        spark, work, event_us=lambda df: F.col("epoch_s") * F.lit(1_000_000),
        rows=lambda df: df.dropDuplicates(["seq"]).select("seq", "epoch_s", "behavior"),
        contribute=contribute, contrib_schema=PV_CONTRIB, finalize=finalize, delay=0)


def page_views_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final hourly page views of the behavior feed replayed as a stream."""
    use_utc(spark)
    job = page_views_stream_job(spark, new_work_dir(spark, "page_views_stream"))
    job.run(once_per_arrival(stream_table(spark, base_dir, "behavior_log")), idle_batches=False)
    job.finish()
    return job.result(PV_RESULT)


PAGE_VIEWS_STREAM_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
m AS (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM b)
SELECT 'pv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS cnt
FROM m WHERE behavior = 'pv' AND (m IS NULL OR m < (epoch_s // 3600 + 1) * 3600)
GROUP BY ALL
"""
