"""Sensor jobs: per-sensor aggregates, running values, windows and alerts.

Readings are ``seq, id, epoch_s, temperature, extra``; replayed deliveries
share a ``seq`` and count once. "In arrival order" means by ``seq``. Ids are
compared verbatim, so case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import epoch_seconds
from ..operators.alerts import jump_alerts, rising_alerts
from ..operators.dedupe import once_per
from ..operators.lateness import lateness_class, with_max_seen
from ..operators.routing import route, split_by
from ..operators.running import Scan, ordered_scan
from ..operators.windows import min_by_per_window, tumbling_count, window_end_of
from ..session import use_utc
from ..sources.tables import SENSOR_READINGS, read_table

HIGH = 30.0
WINDOW = "15 seconds"
DELAY = "2 seconds"
LATENESS = "60 seconds"


def readings(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """One row per distinct delivery, optionally only those matching ``where``.

    Copies of a delivery are identical, so the filter is applied before the
    deduplication, where it reaches the parquet scan.
    """
    use_utc(spark)
    df = read_table(spark, base_dir, "sensor_readings")
    if where is not None:
        df = df.where(where)
    return once_per(df, "seq")


def valued(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct readings that carry a temperature."""
    return readings(spark, base_dir, F.col("temperature").isNotNull())


# --- batch aggregates -------------------------------------------------------

def sensor_extra_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the fourth field per sensor (null when all are null)."""
    return readings(spark, base_dir).groupBy("id").agg(
        F.sum("extra").cast("double").alias("extra_sum"))


def sensor_reduce_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first reading's seq and time per sensor, and the temperature sum."""
    first = F.min(F.struct("seq", "epoch_s"))
    out = readings(spark, base_dir).groupBy("id").agg(
        first.alias("_first"), F.sum("temperature").alias("temperature_sum"))
    return out.select("id", F.col("_first.seq").alias("first_seq"),
                      F.col("_first.epoch_s").alias("first_epoch_s"), "temperature_sum")


def count_avg(df: DataFrame) -> DataFrame:
    """Rows and mean non-null temperature per sensor."""
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                F.avg("temperature").alias("avg_temp"))


def sensor_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor, relational form."""
    return count_avg(readings(spark, base_dir))


COUNT_AVG_STATEMENT = """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM (SELECT seq, any_value(id) AS id, any_value(temperature) AS temperature
      FROM {table} GROUP BY seq)
GROUP BY id
"""


def sensor_count_avg_sql(spark: SparkSession, base_dir: str, table: str = "sensor") -> DataFrame:
    """The same count and mean from SQL over a table with a declared schema."""
    use_utc(spark)
    spark.read.schema(SENSOR_READINGS).parquet(
        f"{base_dir.rstrip('/')}/sensor_readings.parquet").createOrReplaceTempView(table)
    return spark.sql(COUNT_AVG_STATEMENT.format(table=table))


def changelog_scans() -> list[Scan]:
    """Running values that ``changelog_rows`` needs. Sums are exact, so that a retraction
    equals the addition it withdraws to the last digit."""
    t = F.col("temperature").cast("decimal(38,18)")
    return [Scan("cnt", "count"), Scan("_s", "sum", t), Scan("_c", "count", t),
            Scan("_ps", "sum", t, inclusive=False), Scan("_pc", "count", t, inclusive=False)]


def changelog_rows(run: DataFrame) -> DataFrame:
    """Each reading's changes: unless it is the sensor's first, the previous count and mean
    are retracted; then the new ones are added, both under its seq."""
    add = F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("cnt"),
                   (F.col("_s") / F.nullif(F.col("_c"), F.lit(0))).alias("avg_temp"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("cnt"),
                       (F.col("_ps") / F.nullif(F.col("_pc"), F.lit(0))).alias("avg_temp"))
    changes = F.when(F.col("cnt") > 1, F.array(retract, add)).otherwise(F.array(add))
    out = run.select("seq", "id", F.explode(changes).alias("c"))
    return out.select("seq", "c.is_add", "id", F.col("c.cnt").cast("long").alias("cnt"),
                      F.col("c.avg_temp").cast("double").alias("avg_temp"))


def count_avg_changelog(df: DataFrame) -> DataFrame:
    """Retract changelog of the running count and mean per sensor."""
    return changelog_rows(ordered_scan(df.select("seq", "id", "temperature"), ["id"], ["seq"], changelog_scans()))


def sensor_count_avg_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_avg_changelog(readings(spark, base_dir))


# --- running values in arrival order ------------------------------------------

def sensor_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum temperature, with the time of the sensor's first row."""
    scans = [Scan("_first", "min", F.struct("seq", "epoch_s")),
             Scan("max_temp", "max", F.col("temperature"))]
    out = ordered_scan(readings(spark, base_dir), ["id"], ["seq"], scans)
    return out.select("seq", "id", F.col("_first.epoch_s").alias("first_epoch_s"), "max_temp")


def sensor_running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reading holding the maximum so far; the earlier one wins ties."""
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"),
                    F.col("epoch_s").alias("e"))
    out = ordered_scan(valued(spark, base_dir), ["id"], ["seq"], [Scan("_best", "max", best)])
    return out.select("seq", "id", (-F.col("_best.neg_seq")).alias("max_seq"),
                      F.col("_best.e").alias("max_epoch_s"), F.col("_best.t").alias("max_temp"))


def sensor_running_max_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum temperature stamped with the current reading's time."""
    out = ordered_scan(valued(spark, base_dir), ["id"], ["seq"],
                       [Scan("max_temp", "max", F.col("temperature"))])
    return out.select("seq", "id", "epoch_s", "max_temp")


def sensor_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor running count of readings."""
    out = ordered_scan(readings(spark, base_dir).select("seq", "id"), ["id"], ["seq"],
                       [Scan("n", "count")])
    return out.select("seq", "id", "n")


def reading_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running number of readings over the whole feed, without a key."""
    out = ordered_scan(readings(spark, base_dir).select("seq"), [], ["seq"],
                       [Scan("total", "count")])
    return out.select("seq", "total")


def count_window_avg(df: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size``.

    The mean is a difference of exact decimal prefix sums, looked up with an
    equi-join on (id, row number), so no window frame ever needs a whole
    sensor on one task.
    """
    exact = F.col("temperature").cast("decimal(38,18)")
    run = ordered_scan(df.select("seq", "id", "temperature"), ["id"], ["seq"],
                       [Scan("rn", "count"), Scan("csum", "sum", exact)])
    due = run.where(F.col("rn") % slide == 0)
    earlier = run.select(F.col("id").alias("_id"), F.col("rn").alias("_rn"),
                         F.col("csum").alias("_csum"))
    joined = due.join(earlier, (due["id"] == earlier["_id"])
                      & (earlier["_rn"] == due["rn"] - size), "left")
    n = F.least(F.col("rn"), F.lit(size))
    avg = (F.col("csum") - F.coalesce(F.col("_csum"), F.lit(0))) / n
    return joined.select("id", "seq", avg.cast("double").alias("avg_temp"))


def sensor_count_window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_window_avg(valued(spark, base_dir))


# --- alerts ---------------------------------------------------------------------

def sensor_jump_alerts(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings at least ``threshold`` degrees away from the sensor's previous one."""
    out = jump_alerts(valued(spark, base_dir).select("seq", "id", "temperature"),
                      threshold=threshold)
    return out.select("id", "seq", "prev_temperature", "temperature")


def sensor_rising_alerts(spark: SparkSession, base_dir: str, duration: int = 10) -> DataFrame:
    """Alerts for temperatures that keep rising for ``duration`` seconds."""
    return rising_alerts(valued(spark, base_dir), duration=duration)


def sensor_follow_up_timers(spark: SparkSession, base_dir: str, delay: int = 10) -> DataFrame:
    """Distinct (sensor, fire time) of the timers readings set."""
    use_utc(spark)
    df = read_table(spark, base_dir, "sensor_readings")
    return df.select("id", (F.col("epoch_s") + F.lit(delay)).alias("fire_epoch_s")).distinct()


def sensor_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: temperature history, last temperature per UTC day, total, count.

    The history is one list per sensor by definition; it is gathered with
    a partial aggregate and sorted once.
    """
    df = valued(spark, base_dir)
    per_day = (df.groupBy("id", F.date_format(epoch_seconds("epoch_s"), "yyyy-MM-dd").alias("day"))
               .agg(F.max(F.struct("seq", "temperature")).alias("_last"))
               .groupBy("id")
               .agg(F.map_from_entries(F.collect_list(
                   F.struct("day", F.col("_last.temperature")))).alias("last_by_day")))
    totals = df.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "temperature"))).alias("_h"),
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))
    out = totals.join(per_day, "id")
    return out.select("id", F.transform("_h", lambda x: x["temperature"]).alias("history"),
                      "last_by_day", "total", "n")


# --- routing and merging -----------------------------------------------------------

def sensor_split_threshold(spark: SparkSession, base_dir: str, limit: float = HIGH) -> DataFrame:
    """Each reading with its output: ``main`` above the limit, else ``side``."""
    df = readings(spark, base_dir)
    out = split_by(df, F.col("temperature") > F.lit(limit), "main", "side", "output")
    return out.select("seq", "id", "epoch_s", "temperature", "output")


def temperature_route(df: DataFrame, limit: float = HIGH) -> DataFrame:
    """Add ``route``: high, low or other by temperature; the first matching rule wins."""
    t = F.col("temperature")
    return route(df, [(t.isNull(), "other"), (t > F.lit(limit), "high")], "low", "route")


def sensor_route(spark: SparkSession, base_dir: str, limit: float = HIGH) -> DataFrame:
    """Each reading with its route by temperature."""
    return temperature_route(readings(spark, base_dir), limit).select("seq", "id", "temperature", "route")


def write_routes(df: DataFrame, column: str, out_path: str) -> None:
    """Write each route to its own folder in one pass (``column=<value>``)."""
    df.write.mode("errorifexists").partitionBy(column).parquet(out_path)


def sensor_warning_merge(spark: SparkSession, base_dir: str, limit: float = HIGH) -> DataFrame:
    """High readings as warnings and the rest as normal states, in one stream.

    The split and the merge are one projection over a single scan.
    """
    df = valued(spark, base_dir)
    high = F.col("temperature") > F.lit(limit)
    return df.select("seq", "id",
                     F.when(high, F.col("temperature")).alias("temperature"),
                     F.when(high, F.lit("high temp warning")).otherwise(F.lit("normal"))
                     .alias("status"))


def sensor_select(spark: SparkSession, base_dir: str, target: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, relational form."""
    df = readings(spark, base_dir, F.col("id") == F.lit(target))
    return df.select("seq", "id", "temperature")


SELECT_STATEMENT = """
SELECT DISTINCT seq, id, temperature FROM {view} WHERE id = '{target}'
"""
# DISTINCT over all selected columns runs after the WHERE, so the filter
# reaches the scan; copies of a delivery are identical rows.


def sensor_select_sql(spark: SparkSession, base_dir: str, target: str = "sensor_1",
                      view: str = "sensor") -> DataFrame:
    """Readings of one sensor from a SQL string over the view ``sensor``."""
    use_utc(spark)
    read_table(spark, base_dir, "sensor_readings").createOrReplaceTempView(view)
    return spark.sql(SELECT_STATEMENT.format(view=view, target=target.replace("'", "''")))


# --- windows ----------------------------------------------------------------------

def sensor_tumbling_summary(spark: SparkSession, base_dir: str, size: str = WINDOW) -> DataFrame:
    """Readings per sensor and 15 s event-time window."""
    out = tumbling_count(readings(spark, base_dir), ["id"], epoch_seconds("epoch_s"), size)
    return out.select("id", "window_end", "cnt")


def tumbling_count_by_arrival(df: DataFrame, arrival: str, size: str = WINDOW) -> DataFrame:
    """Readings per sensor per window of arrival time (processing time)."""
    out = tumbling_count(df, ["id"], arrival, size)
    return out.select("id", "window_end", "cnt")


def sensor_tumbling_count(spark: SparkSession, base_dir: str, size: str = WINDOW) -> DataFrame:
    """Readings per sensor per 15 s window of arrival time.

    A stored feed has no processing time, so the reading's own time stands
    in for its arrival; the streaming form uses the clock.
    """
    df = readings(spark, base_dir).withColumn("arrival", epoch_seconds("epoch_s"))
    return tumbling_count_by_arrival(df, "arrival", size)


def sensor_window_min(spark: SparkSession, base_dir: str, size: str = WINDOW) -> DataFrame:
    """The coldest reading per sensor and window, ties to the smaller seq."""
    return min_by_per_window(valued(spark, base_dir), ["id"], epoch_seconds("epoch_s"), size,
                             "temperature", ["seq"], ["seq", "epoch_s", "temperature"])


def classify_readings(df: DataFrame, size: str = WINDOW, delay: str = DELAY,
                      lateness: str = LATENESS, seen_before: Column | None = None) -> DataFrame:
    """Add ``window_end`` and ``lateness`` (on_time / late / too_late). ``seen_before`` is the
    largest event time of rows that arrived before all of ``df``."""
    ts = epoch_seconds("epoch_s")
    seen = with_max_seen(df, ts)
    if seen_before is not None:
        seen = seen.withColumn("max_seen", F.greatest("max_seen", seen_before))
    return (seen.withColumn("window_end", window_end_of(ts, size))
                .withColumn("lateness", lateness_class("max_seen", "window_end", delay, lateness)))


def reading_lateness_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading's lateness class against the feed-wide watermark."""
    out = classify_readings(readings(spark, base_dir))
    return out.select("seq", "id", "epoch_s", "window_end", "lateness")


def write_lateness_outputs(spark: SparkSession, base_dir: str, classes_path: str,
                           too_late_path: str) -> None:
    """Write all classes, and the too-late rows to their side output."""
    classes = reading_lateness_classes(spark, base_dir).persist()
    try:
        classes.write.mode("errorifexists").parquet(classes_path)
        classes.where(F.col("lateness") == "too_late").write.mode("errorifexists").parquet(too_late_path)
    finally:
        classes.unpersist()


def window_min_late_updates(classes: DataFrame) -> DataFrame:
    """Every emission of the coldest reading per sensor and window.

    Emission 0 reports the on-time rows; each accepted late row (in arrival
    order) adds an emission over the on-time rows and the late rows so far.
    """
    coldest = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"),
                       F.col("epoch_s").alias("e"))
    keyed = classes.where(F.col("lateness") != "too_late").withColumn("_c", coldest)
    base = (keyed.where(F.col("lateness") == "on_time")
            .groupBy("id", "window_end").agg(F.min("_c").alias("_best")))
    late = ordered_scan(keyed.where(F.col("lateness") == "late"), ["id", "window_end"], ["seq"],
                        [Scan("emission", "count"), Scan("_run", "min", F.col("_c"))])
    first = base.select("id", "window_end", F.lit(0).alias("emission"), "_best")
    updates = (late.join(base, ["id", "window_end"], "left")
               .select("id", "window_end", "emission",
                       F.least("_best", "_run").alias("_best")))
    out = first.unionByName(updates)
    return out.select("id", "window_end", F.col("emission").cast("int"),
                      F.col("_best.s").alias("seq"), F.col("_best.e").alias("epoch_s"),
                      F.col("_best.t").alias("temperature"))


def sensor_window_min_late_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-update emissions; every arrival advances the watermark, but only
    readings with a temperature are reported."""
    classes = classify_readings(readings(spark, base_dir))
    return window_min_late_updates(classes.where(F.col("temperature").isNotNull()))


# --- key-value upsert ----------------------------------------------------------------

def latest_per_sensor(df: DataFrame) -> DataFrame:
    """The last-arrived temperature of each sensor (largest seq wins)."""
    last = df.where(F.col("temperature").isNotNull()).groupBy("id").agg(
        F.max(F.struct("seq", "temperature")).alias("_l"))
    return last.select("id", F.col("_l.temperature").alias("temperature"),
                       F.col("_l.seq").alias("seq"))


def sensor_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_per_sensor(readings(spark, base_dir))


def upsert_latest(spark: SparkSession, updates: DataFrame, current_snapshot: str | None,
                  new_snapshot: str) -> DataFrame:
    """Merge (id, temperature, seq) rows into the key-value table ``sensor_temp``.

    Parquet has no in-place update, so a merge reads the current snapshot
    (if any), keeps the larger seq per id and writes a new snapshot folder;
    the snapshot being read is never overwritten. Re-applying the same
    updates gives the same content.
    """
    merged = updates.select("id", "temperature", "seq")
    if current_snapshot is not None:
        merged = spark.read.parquet(current_snapshot).select("id", "temperature", "seq") \
            .unionByName(merged)
    latest_per_sensor(merged).write.mode("errorifexists").parquet(new_snapshot)
    return spark.read.parquet(new_snapshot)


# --- mapping, redistribution, unions ------------------------------------------------------

def sensor_redistribute(spark: SparkSession, base_dir: str, mode: str = "hash",
                        n: int = 4) -> DataFrame:
    """Every row, replays included, placed by ``mode`` (shuffle, hash or global)."""
    from ..operators.routing import redistribute

    use_utc(spark)
    return redistribute(read_table(spark, base_dir, "sensor_readings"), mode, n, "id")


def sensor_id_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading's id, its length in code points and the task that mapped it."""
    from ..operators.extend import id_lengths_per_task

    return id_lengths_per_task(readings(spark, base_dir).select("seq", "id"))


# --- independent SQL of the same results (DuckDB, raw tables by name) --------

_R = "(SELECT DISTINCT * FROM sensor_readings)"
_V = "(SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL)"
_W = "(PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)"
_CLASSES = f"""
SELECT seq, id, epoch_s, temperature,
       make_timestamp((epoch_s // 15 + 1) * 15 * 1000000) AS window_end,
       CASE WHEN m IS NULL THEN 'on_time'
            WHEN m >= (epoch_s // 15 + 1) * 15 + 62 THEN 'too_late'
            WHEN m >= (epoch_s // 15 + 1) * 15 + 2 THEN 'late'
            ELSE 'on_time' END AS lateness
FROM (SELECT *, max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM {_R})
"""

SENSOR_EXTRA_SUM_SQL = f"SELECT id, CAST(sum(extra) AS DOUBLE) AS extra_sum FROM {_R} GROUP BY id"

SENSOR_REDUCE_FIRST_SQL = f"""
SELECT id, min(seq) AS first_seq, arg_min(epoch_s, seq) AS first_epoch_s,
       sum(temperature) AS temperature_sum
FROM {_R} GROUP BY id
"""

SENSOR_COUNT_AVG_SQL = f"SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM {_R} GROUP BY id"

SENSOR_COUNT_AVG_CHANGELOG_SQL = f"""
WITH r AS (
  SELECT seq, id, count(*) OVER w AS cnt, sum(temperature) OVER w AS s,
         count(temperature) OVER w AS c
  FROM {_R} WINDOW w AS {_W}),
p AS (
  SELECT *, lag(cnt) OVER (PARTITION BY id ORDER BY seq) AS pcnt,
         lag(s) OVER (PARTITION BY id ORDER BY seq) AS ps,
         lag(c) OVER (PARTITION BY id ORDER BY seq) AS pc
  FROM r)
SELECT seq, true AS is_add, id, cnt, s / nullif(c, 0) AS avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, pcnt AS cnt, ps / nullif(pc, 0) AS avg_temp
FROM p WHERE pcnt IS NOT NULL
"""

SENSOR_RUNNING_MAX_SQL = f"""
SELECT seq, id, first_value(epoch_s) OVER (PARTITION BY id ORDER BY seq) AS first_epoch_s,
       max(temperature) OVER {_W} AS max_temp
FROM {_R}
"""

SENSOR_RUNNING_MAX_BY_SQL = f"""
WITH m AS (
  SELECT seq, id, max(struct_pack(t := temperature, ns := -seq, e := epoch_s)) OVER {_W} AS b
  FROM {_V})
SELECT seq, id, -b.ns AS max_seq, b.e AS max_epoch_s, b.t AS max_temp FROM m
"""

SENSOR_RUNNING_MAX_LATEST_SQL = f"""
SELECT seq, id, epoch_s, max(temperature) OVER {_W} AS max_temp FROM {_V}
"""

SENSOR_RUNNING_COUNT_SQL = f"""
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM {_R}
"""

READING_RUNNING_TOTAL_SQL = f"SELECT seq, row_number() OVER (ORDER BY seq) AS total FROM {_R}"

SENSOR_COUNT_WINDOW_AVG_SQL = f"""
SELECT id, seq, avg_temp FROM (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS 9 PRECEDING) AS avg_temp
  FROM {_V})
WHERE rn % 2 = 0
"""

SENSOR_JUMP_ALERTS_SQL = f"""
SELECT id, seq, prev_temperature, temperature FROM (
  SELECT id, seq, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
  FROM {_V})
WHERE prev_temperature IS NOT NULL AND round(abs(temperature - prev_temperature), 6) >= 10.0
"""

SENSOR_FOLLOW_UP_TIMERS_SQL = "SELECT DISTINCT id, epoch_s + 10 AS fire_epoch_s FROM sensor_readings"

SENSOR_SPLIT_THRESHOLD_SQL = f"""
SELECT seq, id, epoch_s, temperature,
       CASE WHEN temperature > 30 THEN 'main' ELSE 'side' END AS output
FROM {_R}
"""

SENSOR_ROUTE_SQL = f"""
SELECT seq, id, temperature,
       CASE WHEN temperature IS NULL THEN 'other' WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM {_R}
"""

SENSOR_WARNING_MERGE_SQL = f"""
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high temp warning' ELSE 'normal' END AS status
FROM {_V}
"""

SENSOR_SELECT_SQL = f"SELECT seq, id, temperature FROM {_R} WHERE id = 'sensor_1'"

SENSOR_TUMBLING_SUMMARY_SQL = f"""
SELECT id, make_timestamp((epoch_s // 15 + 1) * 15 * 1000000) AS window_end, count(*) AS cnt
FROM {_R} GROUP BY ALL
"""

SENSOR_WINDOW_MIN_SQL = f"""
SELECT id, window_end, b.s AS seq, b.e AS epoch_s, b.t AS temperature, cnt FROM (
  SELECT id, make_timestamp((epoch_s // 15 + 1) * 15 * 1000000) AS window_end,
         min(struct_pack(t := temperature, s := seq, e := epoch_s)) AS b, count(*) AS cnt
  FROM {_V} GROUP BY ALL)
"""

READING_LATENESS_CLASSES_SQL = f"SELECT seq, id, epoch_s, window_end, lateness FROM ({_CLASSES})"

SENSOR_WINDOW_MIN_LATE_UPDATES_SQL = f"""
WITH k AS (SELECT *, struct_pack(t := temperature, s := seq, e := epoch_s) AS c
           FROM ({_CLASSES}) WHERE temperature IS NOT NULL AND lateness <> 'too_late'),
base AS (SELECT id, window_end, min(c) AS b FROM k WHERE lateness = 'on_time' GROUP BY ALL),
late AS (SELECT id, window_end,
                row_number() OVER (PARTITION BY id, window_end ORDER BY seq) AS emission,
                min(c) OVER (PARTITION BY id, window_end ORDER BY seq ROWS UNBOUNDED PRECEDING) AS r
         FROM k WHERE lateness = 'late'),
u AS (SELECT id, window_end, 0 AS emission, b AS best FROM base
      UNION ALL
      SELECT late.id, late.window_end, emission,
             CASE WHEN base.b IS NULL OR r < base.b THEN r ELSE base.b END AS best
      FROM late LEFT JOIN base USING (id, window_end))
SELECT id, window_end, CAST(emission AS INTEGER) AS emission, best.s AS seq, best.e AS epoch_s,
       best.t AS temperature
FROM u
"""

SENSOR_LATEST_UPSERT_SQL = f"""
SELECT id, arg_max(temperature, seq) AS temperature, max(seq) AS seq FROM {_V} GROUP BY id
"""

SENSOR_REDISTRIBUTE_SQL = "SELECT seq, id, epoch_s, temperature, extra FROM sensor_readings"

SENSOR_KEY_PROFILE_SQL = f"""
WITH d AS (SELECT id, strftime(make_timestamp(epoch_s * 1000000), '%Y-%m-%d') AS day,
                  arg_max(temperature, seq) AS t
           FROM {_V} GROUP BY ALL),
m AS (SELECT id, map_from_entries(list(struct_pack(k := day, v := t))) AS last_by_day
      FROM d GROUP BY id)
SELECT v.id, list(temperature ORDER BY seq) AS history, any_value(m.last_by_day) AS last_by_day,
       sum(temperature) AS total, count(*) AS n
FROM {_V} AS v JOIN m USING (id) GROUP BY v.id
"""
