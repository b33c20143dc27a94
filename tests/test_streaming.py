"""Streams replayed in several micro-batches, stopped and resumed."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventide.plans import sensors
from eventide.sources.tables import stream_folder
from eventide.streaming import jobs, keyed, sequences, traffic

from . import oracle


def land_chunks(table: str, scale: str, n_chunks: int, by: str = "seq") -> tuple[str, list[str]]:
    """Split a feed by its arrival column into ``n_chunks`` files, in arrival order."""
    src = pq.read_table(os.path.join(oracle.data_dir(scale), f"{table}.parquet"))
    if by == "progress":
        # A topic consumer moves through all partitions together: order each
        # partition by offset and cut by the largest producer time read so far.
        pdf = src.to_pandas().sort_values(["partition", "offset"])
        pdf["progress"] = pdf.groupby("partition")["ts"].cummax().astype("int64")
        src = pa.Table.from_pandas(pdf, preserve_index=False)
    src = src.sort_by(by)
    staging = tempfile.mkdtemp(prefix="eventide-staging-")
    seqs = src.column(by).to_pylist()
    bounds = [seqs[len(seqs) * i // n_chunks] for i in range(n_chunks)] + [seqs[-1] + 1]
    files = []
    for i in range(n_chunks):
        mask = pc.and_(pc.greater_equal(src.column(by), bounds[i]),
                       pc.less(src.column(by), bounds[i + 1]))
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        chunk = src.filter(mask)
        if "progress" in chunk.column_names:
            chunk = chunk.drop_columns(["progress"])
        pq.write_table(chunk, path)
        files.append(path)
    return tempfile.mkdtemp(prefix="eventide-landing-"), files


def deliver(landing: str, files: list[str], start: int, stop: int) -> None:
    for i in range(start, stop):
        target = os.path.join(landing, os.path.basename(files[i]))
        with open(files[i], "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        os.utime(target, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hot_items_stream_resumes_to_the_same_result(spark, scale):
    landing, files = land_chunks("behavior_log", scale, 4)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    job = traffic.hot_items_stream_job(spark, work)
    deliver(landing, files, 0, 2)
    job.run(stream_folder(spark, landing, "behavior_log", 1).dropDuplicates(["seq"]))
    deliver(landing, files, 2, 4)
    job = traffic.hot_items_stream_job(spark, work)
    job.run(stream_folder(spark, landing, "behavior_log", 1).dropDuplicates(["seq"]))
    job.finish()
    got = job.result(traffic.RANKED("item_id", traffic.T.LongType()))
    con = oracle.duck(oracle.data_dir(scale))
    oracle.assert_matches(got, con, traffic.HOT_ITEMS_STREAM_SQL)
    assert len(os.listdir(f"{work}/progress")) >= 4


def test_window_min_stream_across_batches(spark):
    landing, files = land_chunks("sensor_readings", "odd", 3)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    deliver(landing, files, 0, 3)
    job = traffic.window_min_stream_job(spark, work)
    job.run(stream_folder(spark, landing, "sensor_readings", 1))
    job.finish()
    got = job.result(traffic.MIN_RESULT)
    con = oracle.duck(oracle.data_dir("odd"))
    oracle.assert_matches(got, con, traffic.WINDOW_MIN_STREAM_SQL)


def test_jump_alert_state_survives_restart(spark):
    landing, files = land_chunks("sensor_readings", "odd", 3)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    deliver(landing, files, 0, 1)
    keyed.jump_alert_stream(stream_folder(spark, landing, "sensor_readings", 1),
                            f"{work}/alerts", f"{work}/ckpt")
    deliver(landing, files, 1, 3)
    keyed.jump_alert_stream(stream_folder(spark, landing, "sensor_readings", 1),
                            f"{work}/alerts", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/alerts")
    con = oracle.duck(oracle.data_dir("odd"))
    oracle.assert_matches(got, con, sensors.SENSOR_JUMP_ALERTS_SQL)


def test_upsert_and_landing_are_idempotent_across_restart(spark):
    landing, files = land_chunks("sensor_readings", "odd", 3)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    deliver(landing, files, 0, 2)
    keyed.latest_upsert_stream(stream_folder(spark, landing, "sensor_readings", 1),
                               f"{work}/sensor_temp", f"{work}/ckpt")
    deliver(landing, files, 2, 3)
    keyed.latest_upsert_stream(stream_folder(spark, landing, "sensor_readings", 1),
                               f"{work}/sensor_temp", f"{work}/ckpt")
    got = keyed.latest_snapshot(spark, f"{work}/sensor_temp").select("id", "temperature", "seq")
    con = oracle.duck(oracle.data_dir("odd"))
    oracle.assert_matches(got, con, sensors.SENSOR_LATEST_UPSERT_SQL)


def replay_twice(spark, table, scale, n_chunks, start, by="seq"):
    """Deliver the first chunks, run ``start``, deliver the rest, run it again."""
    landing, files = land_chunks(table, scale, n_chunks, by)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    deliver(landing, files, 0, n_chunks // 2)
    start(stream_folder(spark, landing, table, 1), work)
    deliver(landing, files, n_chunks // 2, n_chunks)
    start(stream_folder(spark, landing, table, 1), work)
    return work


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rising_alerts_stream_across_batches(spark, scale):
    work = replay_twice(spark, "sensor_readings", scale, 4, lambda s, w: (
        sequences.rising_alert_stream(s, f"{w}/alerts", f"{w}/ckpt")))
    got = sequences.rising_alerts_result(spark, f"{work}/alerts", f"{work}/ckpt")
    want = sensors.sensor_rising_alerts(spark, oracle.data_dir(scale))
    assert oracle.spark_rows(got) == oracle.spark_rows(want)


def test_clock_windows_count_every_reading(spark):
    from pyspark.sql import functions as F

    got = jobs.sensor_tumbling_count(spark, oracle.data_dir("odd"))
    per_sensor = dict(got.groupBy("id").agg(F.sum("cnt").alias("n")).collect())
    want = dict(sensors.readings(spark, oracle.data_dir("odd")).groupBy("id").count().collect())
    assert per_sensor == want


def test_topic_landing_is_exactly_once_across_restart(spark):
    landing, files = land_chunks("order_messages", "odd", 4, by="progress")
    work = tempfile.mkdtemp(prefix="eventide-work-")
    deliver(landing, files, 0, 2)
    keyed.land_topic(stream_folder(spark, landing, "order_messages", 1), f"{work}/raw",
                     f"{work}/ckpt")
    # Redeliver an already landed file, as a broker does after a failover.
    deliver(landing, files, 1, 4)
    with open(files[1], "rb") as src, open(os.path.join(landing, "redelivered.parquet"), "wb") as dst:
        dst.write(src.read())
    keyed.land_topic(stream_folder(spark, landing, "order_messages", 1), f"{work}/raw",
                     f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/raw").select("partition", "offset", "ts", "key", "value")
    oracle.assert_matches(got, oracle.duck(oracle.data_dir("odd")), jobs.INGESTED_ORDER_TOPIC_SQL)


def test_keyed_processor_with_event_time(spark):
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    from eventide.functions.times import with_event_time
    from eventide.operators.extend import process_keyed

    def count_rows(key, batches, state):
        n = sum(len(b) for b in batches) + (state.get[0] if state.exists else 0)
        state.update((n,))
        yield pd.DataFrame({"id": [key[0]], "n": [n]})

    landing, files = land_chunks("sensor_readings", "odd", 2)
    deliver(landing, files, 0, 2)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    stream = with_event_time(stream_folder(spark, landing, "sensor_readings", 1), "epoch_s")
    out = process_keyed(stream, ["id"], count_rows, "id string, n long", "n long",
                        GroupStateTimeout.NoTimeout)
    from eventide.streaming.common import run_available
    run_available(out.writeStream.format("parquet").option("path", f"{work}/out")
                  .outputMode("append"), f"{work}/ckpt")
    from pyspark.sql import functions as F
    got = dict(spark.read.parquet(f"{work}/out").groupBy("id").agg(F.max("n")).collect())
    raw = spark.read.parquet(os.path.join(oracle.data_dir("odd"), "sensor_readings.parquet"))
    assert got == dict(raw.groupBy("id").count().collect())
