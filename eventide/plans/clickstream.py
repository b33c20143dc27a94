"""Clickstream jobs: hot items, item counts, page views and visitors.

Input is the behavior feed (``seq, user_id, item_id, category_id, behavior,
epoch_s``). A page view is a row whose behavior is exactly ``pv``; replayed
deliveries share a ``seq`` and count once. Windows are aligned to the epoch,
half-open and labelled by their exclusive end in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_BITS, DEFAULT_SEED, slot_hash
from ..functions.records import csv_line
from ..functions.times import duration_us, epoch_seconds
from ..operators.dedupe import once_per
from ..operators.running import Scan, ordered_scan
from ..operators.topk import sliding_top_n
from ..operators.windows import sliding_count, tumbling_count, window_end_of
from ..session import use_utc
from ..sources.tables import read_table

# The four behaviors of a valid clickstream row, compared exactly.
BEHAVIORS = ("pv", "cart", "fav", "buy")

HOUR = "1 hour"
FIVE_MINUTES = "5 minutes"


def behavior_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "behavior_log")


def page_view_rows(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """One row per distinct ``pv`` delivery, with the requested columns."""
    df = behavior_rows(spark, base_dir).where(F.col("behavior") == "pv")
    return once_per(df.select("seq", *[c for c in cols if c != "seq"]), "seq")


def parse_behavior_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Behavior CSV text ``user_id,item_id,category_id,behavior,epoch_s`` to
    typed rows; a field that does not convert (or is empty) gives null."""
    f = F.split(F.col(column), ",", -1)
    return lines.select(
        F.get(f, 0).try_cast("long").alias("user_id"),
        F.get(f, 1).try_cast("long").alias("item_id"),
        F.nullif(F.get(f, 2), F.lit("")).try_cast("int").alias("category_id"),
        F.nullif(F.get(f, 3), F.lit("")).alias("behavior"),
        F.get(f, 4).try_cast("long").alias("epoch_s"))


# --- validation -------------------------------------------------------------

def behavior_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivery with ``reason`` null when valid."""
    df = once_per(behavior_rows(spark, base_dir), "seq")
    reason = (F.when(F.col("category_id").isNull(), F.lit("null_category"))
               .when(F.col("behavior").isNull() | ~F.col("behavior").isin(*BEHAVIORS),
                     F.lit("bad_behavior")))
    return df.withColumn("reason", reason)


def validate_behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean typed behavior rows: valid category and an exact behavior."""
    checked = behavior_checked(spark, base_dir)
    return (checked.where(F.col("reason").isNull())
            .select("seq", "user_id", "item_id", "category_id", "behavior",
                    epoch_seconds("epoch_s").alias("ts")))


def behavior_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows failing validation, with every original field and the reason."""
    checked = behavior_checked(spark, base_dir)
    return checked.where(F.col("reason").isNotNull())


def write_validated_behavior(spark: SparkSession, base_dir: str, clean_path: str,
                             quarantine_path: str) -> None:
    """Write the clean table and the quarantine from one checked pass."""
    checked = behavior_checked(spark, base_dir).persist()
    try:
        (checked.where(F.col("reason").isNull())
         .select("seq", "user_id", "item_id", "category_id", "behavior",
                 epoch_seconds("epoch_s").alias("ts"))
         .write.mode("errorifexists").parquet(clean_path))
        checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        checked.unpersist()


# --- sliding item counts and rankings ----------------------------------------

def item_window_counts(spark: SparkSession, base_dir: str, size: str = HOUR,
                       slide: str = FIVE_MINUTES) -> DataFrame:
    """Views per item per sliding window."""
    pv = page_view_rows(spark, base_dir, "item_id", "epoch_s")
    return sliding_count(pv, ["item_id"], epoch_seconds("epoch_s"), size, slide)


def hot_items(views: DataFrame, key: str, size: str = HOUR, slide: str = FIVE_MINUTES,
              n: int = 5) -> DataFrame:
    """The ``n`` most viewed values of ``key`` per sliding window.

    ``views`` holds one row per view with ``key`` and ``epoch_s``. Ties go
    to the smaller key.
    """
    return sliding_top_n(views, key, epoch_seconds("epoch_s"), size, slide, n)


def hot_items_top5(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The five most viewed items of every hour-long window sliding by 5 min."""
    pv = page_view_rows(spark, base_dir, "item_id", "epoch_s")
    return hot_items(pv, "item_id", n=n)


def hot_categories_top5(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The five most viewed categories per sliding hour."""
    pv = page_view_rows(spark, base_dir, "category_id", "epoch_s") \
        .where(F.col("category_id").isNotNull())
    return hot_items(pv, "category_id", n=n)


def ranking_report(top: DataFrame, key: str = "item_id") -> DataFrame:
    """One text block per window: its end, then one line per rank.

    A window holds at most n ranked rows, so the collected list is bounded.
    """
    line = F.format_string("rank=%d item=%d views=%d", F.col("rnk"), F.col(key), F.col("cnt"))
    per_window = top.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rnk", line.alias("line")))).alias("ranked"))
    header = F.concat(F.lit("window_end="),
                      F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    body = F.transform("ranked", lambda r: r["line"])
    return per_window.select(
        "window_end",
        F.array_join(F.concat(F.array(header), body), "\n").alias("report"))


def hot_items_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each window's top-five ranking rendered as text."""
    return ranking_report(hot_items_top5(spark, base_dir))


def write_hot_items(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the ranked rows, one folder per day of window end."""
    (hot_items_top5(spark, base_dir)
     .withColumn("day", F.to_date("window_end"))
     .write.mode("errorifexists").partitionBy("day").parquet(out_path))


# Views are counted per item and slide. Each of those counts enters the item's total at the
# first window that holds it and leaves after the last one; totals are equal in between.
ITEM_COUNTS_STATEMENT = """
WITH views AS (
  SELECT any_value(item_id) AS item_id, any_value(epoch_s) * 1000000 AS us
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY seq),
counted AS (
  SELECT item_id, us - {size} - pmod(us - {size}, {slide}) + {slide} AS enters,
         us - pmod(us, {slide}) + {slide} AS leaves, count(*) AS n
  FROM views
  GROUP BY ALL),
changes AS (
  SELECT item_id, inline(array(struct(enters AS at, n AS change), struct(leaves AS at, -n AS change)))
  FROM counted),
totals AS (
  SELECT item_id, at, lead(at) OVER in_order AS next, sum(change) OVER in_order AS cnt
  FROM changes
  WINDOW in_order AS (PARTITION BY item_id ORDER BY at)),
runs AS (
  SELECT item_id, cnt, explode(sequence(at, next - {slide}, {slide})) AS start
  FROM totals
  WHERE next > at AND cnt > 0)
SELECT timestamp_micros(start) AS window_start, timestamp_micros(start + {size}) AS window_end, item_id, cnt
FROM runs
"""


def item_window_counts_sql(spark: SparkSession, base_dir: str, view: str = "user_behavior",
                           size: str = HOUR, slide: str = FIVE_MINUTES) -> DataFrame:
    """Sliding item counts as one SQL statement over a registered view."""
    behavior_rows(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(ITEM_COUNTS_STATEMENT.format(
        view=view, size=f"{duration_us(size)}L", slide=f"{duration_us(slide)}L"))


# --- page views and visitors ---------------------------------------------------

def page_views_hourly(spark: SparkSession, base_dir: str, size: str = HOUR) -> DataFrame:
    """Page views per tumbling hour, labelled ``pv``."""
    pv = page_view_rows(spark, base_dir, "epoch_s")
    counts = tumbling_count(pv, [], epoch_seconds("epoch_s"), size)
    return counts.select(F.lit("pv").alias("label"), "window_end", "cnt")


def page_views_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views so far, in arrival order, for every view."""
    pv = page_view_rows(spark, base_dir)
    out = ordered_scan(pv, [], ["seq"], [Scan("views_so_far", "count")])
    return out.select("seq", "views_so_far")


def visitor_rows(spark: SparkSession, base_dir: str, size: str = HOUR) -> DataFrame:
    """(window_end, user_id) of every page view.

    Distinct counts ignore copies, so no deduplication pass is needed.
    """
    df = behavior_rows(spark, base_dir).where(F.col("behavior") == "pv")
    return df.select(window_end_of(epoch_seconds("epoch_s"), size).alias("window_end"),
                     "user_id")


def unique_visitors_hourly(spark: SparkSession, base_dir: str, size: str = HOUR) -> DataFrame:
    """Exact distinct visitors per hour, labelled ``uv``."""
    rows = visitor_rows(spark, base_dir, size)
    return (rows.groupBy("window_end").agg(F.countDistinct("user_id").alias("uv"))
            .select(F.lit("uv").alias("label"), "window_end", "uv"))


def bitmap_visitors(rows: DataFrame, user: str = "user_id", seed: int = DEFAULT_SEED,
                    bits: int = DEFAULT_BITS) -> DataFrame:
    """Distinct hash slots per window.

    Tasks send each (window, slot) pair once, a few bytes, so a window costs at most
    ``2^bits`` pairs a task however many rows it has.
    """
    slots = rows.select("window_end", slot_hash(user, seed, bits).alias("slot")).distinct()
    return slots.groupBy("window_end").agg(F.count("slot").alias("uv_slots"))


def bitmap_visitors_hourly(spark: SparkSession, base_dir: str, bits: int = DEFAULT_BITS,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Visitors per hour as distinct slots of the user hash."""
    return bitmap_visitors(visitor_rows(spark, base_dir), "user_id", seed, bits)


def bitmap_visitors_running(spark: SparkSession, base_dir: str, bits: int = DEFAULT_BITS,
                            seed: int = DEFAULT_SEED, size: str = HOUR) -> DataFrame:
    """Per window, the running slot count at each view that sets a new slot.

    The first view of each (window, slot) is found with a partial min
    aggregate, which copies of a delivery don't change; numbering those first views in arrival order is a running
    count per window, split by arrival ranges so one busy hour is not one
    task.
    """
    pv = behavior_rows(spark, base_dir).where(F.col("behavior") == "pv")
    firsts = (pv.select(window_end_of(epoch_seconds("epoch_s"), size).alias("window_end"),
                        slot_hash("user_id", seed, bits).alias("slot"), "seq")
              .groupBy("window_end", "slot").agg(F.min("seq").alias("seq")))
    out = ordered_scan(firsts, ["window_end"], ["seq"], [Scan("uv_so_far", "count")])
    return out.select("window_end", "seq", "uv_so_far")


def approx_visitors_hourly(spark: SparkSession, base_dir: str, rsd: float = 0.01,
                           size: str = HOUR) -> DataFrame:
    """Approximate distinct visitors per hour with HyperLogLog++ sketches.

    Sketch size depends only on ``rsd``; merging sketches is order- and
    partition-independent.
    """
    rows = visitor_rows(spark, base_dir, size)
    return (rows.groupBy("window_end")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")))


def user_slot_hash(spark: SparkSession, base_dir: str, bits: int = DEFAULT_BITS,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """The slot of every distinct user id."""
    users = behavior_rows(spark, base_dir).select("user_id").distinct()
    return users.select("user_id", slot_hash("user_id", seed, bits).alias("slot"))


# --- publishing ------------------------------------------------------------------

def behavior_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed CSV messages, one per distinct delivery."""
    df = once_per(behavior_rows(spark, base_dir), "seq")
    return df.select(F.lit(None).cast("string").alias("key"),
                     csv_line(["user_id", "item_id", "category_id", "behavior", "epoch_s"])
                     .alias("value"))


# --- independent SQL of the same results -----------------------------------------
# Plain SQL statements of the same results over the raw tables (registered
# under their own names), written for DuckDB; the test suite runs them as an
# independent check of the Spark plans. Windows are computed on whole seconds.

_PV = "(SELECT DISTINCT seq, user_id, item_id, category_id, epoch_s FROM behavior_log WHERE behavior = 'pv')"
_SLOT = ("list_reduce(str_split(CAST(user_id AS VARCHAR), ''), "
         "lambda h, c: (h * 61 + ascii(c)) % 536870912, 0::BIGINT)")

VALID_BEHAVIOR_SQL = """
SELECT DISTINCT seq, user_id, item_id, category_id, behavior,
       make_timestamp(epoch_s * 1000000) AS ts
FROM behavior_log
WHERE category_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
"""

ITEM_WINDOW_COUNTS_SQL = f"""
SELECT make_timestamp(((epoch_s // 300 + i) * 300 - 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s // 300 + i) * 300 * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM {_PV} AS pv, range(1, 13) AS r(i)
GROUP BY ALL
"""

HOT_ITEMS_TOP5_SQL = f"""
WITH c AS (
  SELECT (epoch_s // 300 + i) * 300 AS end_s, item_id, count(*) AS cnt
  FROM {_PV} AS pv, range(1, 13) AS r(i)
  GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk,
       item_id, cnt
FROM c QUALIFY rnk <= 5
"""

HOT_CATEGORIES_TOP5_SQL = f"""
WITH c AS (
  SELECT (epoch_s // 300 + i) * 300 AS end_s, category_id, count(*) AS cnt
  FROM {_PV} AS pv, range(1, 13) AS r(i)
  WHERE category_id IS NOT NULL
  GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS INTEGER) AS rnk,
       category_id, cnt
FROM c QUALIFY rnk <= 5
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH top AS ({HOT_ITEMS_TOP5_SQL})
SELECT window_end,
       strftime(window_end, 'window_end=%Y-%m-%d %H:%M:%S')
       || string_agg(chr(10) || 'rank=' || rnk || ' item=' || item_id || ' views=' || cnt, ''
                     ORDER BY rnk) AS report
FROM top GROUP BY window_end
"""

PAGE_VIEWS_HOURLY_SQL = f"""
SELECT 'pv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) AS cnt
FROM {_PV} AS pv GROUP BY ALL
"""

PAGE_VIEWS_RUNNING_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS views_so_far
FROM (SELECT DISTINCT seq FROM behavior_log WHERE behavior = 'pv')
"""

UNIQUE_VISITORS_HOURLY_SQL = """
SELECT 'uv' AS label, make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

BITMAP_VISITORS_HOURLY_SQL = f"""
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT {_SLOT}) AS uv_slots
FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL
"""

BITMAP_VISITORS_RUNNING_SQL = f"""
WITH firsts AS (
  SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, {_SLOT} AS slot, min(seq) AS seq
  FROM {_PV} AS pv GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, seq,
       row_number() OVER (PARTITION BY end_s ORDER BY seq) AS uv_so_far
FROM firsts
"""

USER_SLOT_HASH_SQL = f"""
SELECT DISTINCT user_id, {_SLOT} AS slot FROM behavior_log
"""

BEHAVIOR_MESSAGES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       coalesce(CAST(user_id AS VARCHAR), '') || ',' || coalesce(CAST(item_id AS VARCHAR), '')
       || ',' || coalesce(CAST(category_id AS VARCHAR), '') || ',' || coalesce(behavior, '')
       || ',' || coalesce(CAST(epoch_s AS VARCHAR), '') AS value
FROM (SELECT DISTINCT * FROM behavior_log)
"""
