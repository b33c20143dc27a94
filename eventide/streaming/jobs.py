"""Continuous jobs bound to a folder of feeds.

Each function replays one feed of ``base_dir`` through its streaming job
until everything available has been processed, into a fresh work folder
under the shared checkpoint root, and returns the job's final output. Run
the same job functions from :mod:`eventide.streaming.keyed` and
:mod:`eventide.streaming.windows` on a live landing folder or topic to keep
results current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.orders import decode_order_messages
from ..session import new_work_dir, use_utc
from ..sources.tables import stream_table
from . import keyed, patterns, running

#: Files of a landing folder that one micro-batch takes, in the order they landed.
FILES_PER_BATCH = 64


def _work(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return new_work_dir(spark, name)


def _landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return stream_table(spark, base_dir, name, FILES_PER_BATCH)


def ingest_order_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the order topic once per (partition, offset) into a raw table."""
    work = _work(spark, "ingest_order_topic")
    keyed.land_topic(stream_table(spark, base_dir, "order_messages"), f"{work}/raw",
                     f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/raw").select("partition", "offset", "ts", "key", "value")


def sensor_select_stream(spark: SparkSession, base_dir: str, target: str = "sensor_1") -> DataFrame:
    work = _work(spark, "sensor_select_stream")
    keyed.select_sensor(stream_table(spark, base_dir, "sensor_readings"), f"{work}/sink",
                        f"{work}/checkpoint", target)
    return spark.read.parquet(f"{work}/sink")


def sensor_route_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings of all three temperature outputs of a replayed stream, each with
    the name of the output that holds it."""
    work = _work(spark, "sensor_route_stream")
    keyed.route_stream(stream_table(spark, base_dir, "sensor_readings"), f"{work}/routes",
                       f"{work}/checkpoint")
    columns = "seq long, id string, epoch_s long, temperature double, route string"
    return spark.read.schema(columns).parquet(f"{work}/routes")


SENSOR_ROUTE_STREAM_SQL = """
SELECT DISTINCT seq, id, epoch_s, temperature,
       CASE WHEN temperature IS NULL THEN 'other' WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
"""


def sensor_count_avg_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _work(spark, "sensor_count_avg_stream")
    keyed.count_avg_stream(stream_table(spark, base_dir, "sensor_readings"), f"{work}/table",
                           f"{work}/checkpoint")
    return keyed.latest_snapshot(spark, f"{work}/table").select("id", "cnt", "avg_temp")


def sensor_latest_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _work(spark, "sensor_temp")
    keyed.latest_upsert_stream(stream_table(spark, base_dir, "sensor_readings"),
                               f"{work}/sensor_temp", f"{work}/checkpoint")
    return keyed.latest_snapshot(spark, f"{work}/sensor_temp").select("id", "temperature", "seq")


def relay_sensor_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relay landed sensor lines as record-text messages (bad lines quarantined)."""
    work = _work(spark, "relay_sensor_topic")
    keyed.relay_sensor_lines(stream_table(spark, base_dir, "sensor_lines"), f"{work}/messages",
                             f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/messages").select("seq", "key", "value")


def sensor_jump_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _work(spark, "sensor_jump_alerts_stream")
    keyed.jump_alert_stream(stream_table(spark, base_dir, "sensor_readings"), f"{work}/alerts",
                            f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts")


INGESTED_ORDER_TOPIC_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, key, value FROM order_messages
"""


def login_fail_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed-login alerts, put out while the login feed arrives."""
    job = patterns.login_alerts(spark, _work(spark, "login_alerts_stream"))
    job.run(_landed(spark, base_dir, "login_events"), ["seq"])
    job.close()
    return spark.read.parquet(f"{job.work}/alerts").drop("batch_id")


def order_pay_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched pays and timed-out orders, written to two outputs while the topic arrives.

    Undecodable messages are quarantined beside them.
    """
    job = patterns.order_payments(spark, _work(spark, "order_pay_stream"))
    decoded = decode_order_messages(_landed(spark, base_dir, "order_messages"))
    keyed.run_available(
        decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
        .writeStream.format("parquet").option("path", f"{job.work}/quarantine").outputMode("append"),
        f"{job.work}/quarantine_checkpoint")
    job.run(decoded.where(F.col("reason").isNull()), ["partition", "offset"])
    job.close()
    matched, timed_out = (spark.read.parquet(f"{job.work}/{name}").select(
        F.lit(name).alias("output"), "partition", "offset", "user_id", "order_id", "ts") for name in ("matched", "timed_out"))
    return matched.unionByName(timed_out)


def sensor_rising_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising-temperature alerts of the readings replayed as a stream; runs
    still open at the end of input alert at their deadline."""
    from . import sequences

    work = _work(spark, "rising_alerts_stream")
    sequences.rising_alert_stream(stream_table(spark, base_dir, "sensor_readings"),
                                  f"{work}/alerts", f"{work}/checkpoint", idle_batches=False)
    return sequences.rising_alerts_result(spark, f"{work}/alerts", f"{work}/checkpoint")


ORDER_PAY_STREAM_SQL = """
WITH s AS ({status})
SELECT 'matched' AS output, pay_partition AS partition, pay_offset AS "offset", p.user_id,
       p.order_id, p.ts
FROM s JOIN ({events}) AS p ON p.partition = s.pay_partition AND p."offset" = s.pay_offset
WHERE s.status = 'matched'
UNION ALL
SELECT 'timed_out' AS output, order_partition, order_offset, user_id, order_id, order_ts
FROM s WHERE status = 'timed_out'
"""


def _order_pay_stream_sql() -> str:
    from ..plans.orders import ORDER_PATTERN_STATUS_SQL, PARSED_ORDERS_SQL

    return ORDER_PAY_STREAM_SQL.format(status=ORDER_PATTERN_STATUS_SQL, events=PARSED_ORDERS_SQL)


ORDER_PAY_STREAM_SQL = _order_pay_stream_sql()


def sensor_tumbling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor per 15-second window of processing time.

    The replay stamps readings with the clock as they are processed, so the
    windows depend on when the job runs; only the total per sensor is fixed.
    """
    work = _work(spark, "tumbling_count_stream")
    keyed.tumbling_count_by_clock(stream_table(spark, base_dir, "sensor_readings"),
                                  f"{work}/counts", f"{work}/checkpoint")
    return keyed.latest_snapshot(spark, f"{work}/counts").select("id", "window_end", "cnt")


# --- jobs that carry state between micro-batches ------------------------------------

def sensor_running_max_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum per sensor: one update per reading."""
    work = _work(spark, "running_max_stream")
    running.running_max_stream(_landed(spark, base_dir, "sensor_readings"), work)
    return running.results(spark, work, running.RUNNING_MAX)


def message_count_or_time_batches_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches of 19 messages, and each 20-second window's remainder."""
    work = _work(spark, "message_batches_stream")
    running.message_batches_stream(_landed(spark, base_dir, "order_messages"), work)
    return running.message_batches(spark, work)


def sensor_window_min_late_updates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coldest reading per sensor and window, again for each accepted late reading."""
    job = running.LateUpdates(spark, _work(spark, "late_updates_stream"))
    job.run(_landed(spark, base_dir, "sensor_readings"))
    return job.result()


def sensor_count_window_avg_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second reading of a sensor, the mean of its last ten."""
    work = _work(spark, "count_windows_stream")
    running.count_window_avg_stream(_landed(spark, base_dir, "sensor_readings"), work)
    return running.results(spark, work, running.COUNT_WINDOWS)


def sensor_count_avg_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retractions and additions of each sensor's count and mean."""
    work = _work(spark, "changelog_stream")
    running.count_avg_changelog_stream(_landed(spark, base_dir, "sensor_readings"), work)
    return running.results(spark, work, running.CHANGELOG)


def bitmap_visitors_running_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new visitor count per hour whenever a view sets a new slot."""
    work = _work(spark, "running_visitors_stream")
    running.running_visitors_stream(_landed(spark, base_dir, "behavior_log"), work)
    return running.results(spark, work, running.VISITOR_COUNTS)
