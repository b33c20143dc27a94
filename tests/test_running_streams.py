"""Jobs that carry state between micro-batches: any cut into batches and any restart gives
the result of independent SQL over the whole feed."""

import tempfile

import duckdb
import pytest

from eventide.plans import sensors
from eventide.sources.tables import SENSOR_READINGS, stream_folder
from eventide.streaming import running

from . import oracle
from .test_streaming import replay_twice

SENSOR_JOBS = {
    "running maximum": (running.running_max_stream, running.RUNNING_MAX, running.RUNNING_MAX_SQL),
    "changelog": (running.count_avg_changelog_stream, running.CHANGELOG, sensors.SENSOR_COUNT_AVG_CHANGELOG_SQL),
    "count windows": (running.count_window_avg_stream, running.COUNT_WINDOWS, sensors.SENSOR_COUNT_WINDOW_AVG_SQL),
}


def test_changelog_adds_up_to_the_table(spark):
    work = replay_twice(spark, "sensor_readings", "odd", 2, running.count_avg_changelog_stream)
    table = running.folded_changelog(running.results(spark, work, running.CHANGELOG))
    oracle.assert_matches(table, oracle.duck(oracle.data_dir("odd")), sensors.SENSOR_COUNT_AVG_SQL)


def test_message_batches_across_a_restart(spark):
    work = replay_twice(spark, "order_messages", "sf0.001", 5, running.message_batches_stream, by="progress")
    full = running.results(spark, work, running.MESSAGE_BATCHES)
    assert {r["n_rows"] for r in full.select("n_rows").distinct().collect()} <= {19}
    check_batches(running.message_batches(spark, work).collect(), oracle.duck(oracle.data_dir("sf0.001")), 20_000_000, 19)


def check_batches(rows, con: duckdb.DuckDBPyConnection, window_us: int, n: int) -> None:
    messages = con.sql(f"""SELECT make_timestamp((epoch_us(ts) // {window_us} + 1) * {window_us}), value
                           FROM (SELECT DISTINCT ON (partition, "offset") * FROM order_messages)""").fetchall()
    want, got = {}, {}
    for end, value in messages:
        want.setdefault(end, []).append(value)
    for row in rows:
        got.setdefault(row["window_end"], []).append(row)
    assert got.keys() == want.keys()
    for end, batches in got.items():
        batches.sort(key=lambda r: r["batch_no"])
        sizes = [r["n_rows"] for r in batches]
        assert [r["batch_no"] for r in batches] == list(range(1, len(batches) + 1))
        assert all(size == n for size in sizes[:-1]) and 0 < sizes[-1] <= n and sizes == [len(r["values"]) for r in batches]
        assert sorted(v for r in batches for v in r["values"]) == sorted(want[end])


def test_full_batches_do_not_wait(spark):
    # Made-up messages of two windows, delivered in three parts.
    base, landing = tempfile.mkdtemp(prefix="eventide-feed-"), tempfile.mkdtemp(prefix="eventide-landing-")
    schema = "partition int, offset long, ts timestamp, key string, value string"
    rows = spark.range(100).selectExpr("0 AS partition", "id AS offset", "timestamp_seconds(1000000 + id DIV 4 * 20 % 40) AS ts",
                                       "CAST(null AS string) AS key", "CAST(id AS string) AS value").coalesce(1)
    rows.write.parquet(f"{base}/order_messages.parquet")
    stream = lambda: spark.readStream.schema(schema).parquet(landing)
    work = tempfile.mkdtemp(prefix="eventide-work-")
    put_out = []
    for low, high in ((0, 30), (30, 60), (60, 100)):
        rows.where(f"offset >= {low} and offset < {high}").write.mode("append").parquet(landing)
        running.message_batches_stream(stream(), work, n=5)
        put_out.append(running.results(spark, work, running.MESSAGE_BATCHES).count())
    assert put_out == [5, 11, 19]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW order_messages AS SELECT * FROM read_parquet('{base}/order_messages.parquet/*.parquet')")
    check_batches(running.message_batches(spark, work).collect(), con, 20_000_000, 5)


def test_running_maximum_of_a_hot_sensor(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 50}", i, float((i * 7919) % 1009), None) for i in range(3000)]
    landing, work = tempfile.mkdtemp(prefix="eventide-landing-"), tempfile.mkdtemp(prefix="eventide-work-")
    for start in (0, 1500):
        spark.createDataFrame(rows[start:start + 1500], SENSOR_READINGS).coalesce(1).write.mode("append").parquet(landing)
        running.running_max_stream(stream_folder(spark, landing, "sensor_readings"), work)
    best, want = {}, {}
    for seq, id_, _, temperature, _ in rows:
        want[seq] = best[id_] = max(temperature, best.get(id_, temperature))
    assert {r["seq"]: r["max_temp"] for r in running.results(spark, work, running.RUNNING_MAX).collect()} == want
