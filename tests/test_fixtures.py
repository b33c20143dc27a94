"""Hand-built inputs with known answers: ties, boundaries, overlaps, collisions."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.hashing import slot_hash, slot_hash_py
from eventide.plans import access_log, cells, logins, messages, sensor_lines, sensors

from .helpers import feeds_folder

BASE = 1547718000
# (id, seconds after BASE, temperature) of a small sensor file, in arrival order.
SENSOR_FILE = [
    ("sensor_1", 199, 35.8), ("sensor_6", 201, 15.4), ("sensor_7", 202, 6.7),
    ("sensor_10", 205, 38.1), ("sensor_1", 207, 36.3), ("sensor_1", 209, 32.8),
    ("sensor_1", 210, 30.8), ("sensor_1", 211, 29.8), ("sensor_1", 212, 37.1),
    ("sensor_1", 213, 37.1), ("sensor_1", 214, 38.1), ("sensor_1", 215, 15.1),
    ("sensor_1", 216, 16.1), ("sensor_1", 220, 37.1), ("sensor_1", 225, 38.1),
    ("sensor_1", 252, 10.1),
]


def sensor_feed(spark, extra_rows=()):
    rows = [(i + 1, sid, BASE + t, temp, 35.0) for i, (sid, t, temp) in enumerate(SENSOR_FILE)]
    rows += list(extra_rows)
    # A replayed delivery: the same seq twice.
    rows.append(rows[0])
    return feeds_folder(spark, {"sensor_readings": rows})


def by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sensor_aggregates(spark):
    base = sensor_feed(spark)
    extra = dict(by(sensors.sensor_extra_sum(spark, base), "id", "extra_sum"))
    assert extra == {"sensor_1": 455.0, "sensor_6": 35.0, "sensor_7": 35.0, "sensor_10": 35.0}
    ca = {r["id"]: (r["cnt"], round(r["avg_temp"], 6))
          for r in sensors.sensor_count_avg(spark, base).collect()}
    assert ca["sensor_1"] == (13, 30.330769)
    assert by(sensors.sensor_count_avg_sql(spark, base), "id", "cnt") == \
        by(sensors.sensor_count_avg(spark, base), "id", "cnt")


def last_of_sensor_1(df):
    return max((r for r in df.collect() if r["id"] == "sensor_1"), key=lambda r: r["seq"])


def test_sensor_running_values(spark):
    base = sensor_feed(spark)
    last = last_of_sensor_1
    assert last(sensors.sensor_running_max(spark, base))["max_temp"] == 38.1
    assert last(sensors.sensor_running_max(spark, base))["first_epoch_s"] == BASE + 199
    by_row = last(sensors.sensor_running_max_by(spark, base))
    assert (by_row["max_temp"], by_row["max_epoch_s"]) == (38.1, BASE + 214)
    latest = last(sensors.sensor_running_max_latest(spark, base))
    assert (latest["max_temp"], latest["epoch_s"]) == (38.1, BASE + 252)
    counts = by(sensors.sensor_running_count(spark, base).where("id = 'sensor_1'"), "seq", "n")
    assert [n for _, n in counts] == list(range(1, 14))
    totals = by(sensors.reading_running_total(spark, base), "seq", "total")
    assert [t for _, t in totals] == list(range(1, 17))


def test_sensor_alerts_and_windows(spark):
    base = sensor_feed(spark)
    jumps = by(sensors.sensor_jump_alerts(spark, base), "prev_temperature", "temperature")
    assert jumps == sorted([(38.1, 15.1), (16.1, 37.1), (38.1, 10.1)])
    rising = by(sensors.sensor_rising_alerts(spark, base), "id", "run_start_epoch_s",
                "alert_epoch_s")
    assert rising == [("sensor_1", BASE + 216, BASE + 226)]
    mins = {(r["window_end"].timestamp() - BASE, r["temperature"], r["cnt"])
            for r in sensors.sensor_window_min(spark, base).where("id = 'sensor_1'").collect()}
    assert mins == {(210, 32.8, 3), (225, 15.1, 8), (240, 38.1, 1), (255, 10.1, 1)}
    avgs = [round(a, 4) for _, a in by(sensors.sensor_count_window_avg(spark, base)
                                       .where("id = 'sensor_1'"), "seq", "avg_temp")]
    assert avgs == [36.05, 33.925, 33.7667, 34.725, 30.9, 31.21]
    assert sensors.sensor_count_window_avg(spark, base).where("id <> 'sensor_1'").count() == 0


def test_sensor_changelog_routes_and_upsert(spark):
    base = sensor_feed(spark)
    log = sensors.sensor_count_avg_changelog(spark, base)
    assert log.count() == 28
    assert log.where("is_add").count() == 16
    split = dict(sensors.sensor_split_threshold(spark, base).groupBy("output").count().collect())
    assert split == {"main": 10, "side": 6}
    latest = {r["id"]: r["temperature"] for r in sensors.sensor_latest_upsert(spark, base).collect()}
    assert latest["sensor_1"] == 10.1


def test_routes_with_boundary_and_null(spark):
    # Made-up readings: exactly 30 (low), a null temperature and a 10-degree jump.
    extra = [(100, "sensor_x", BASE + 300, 30.0, None), (101, "sensor_x", BASE + 301, None, None),
             (102, "sensor_x", BASE + 302, 40.0, 35.0)]
    base = sensor_feed(spark, extra)
    routes = dict(by(sensors.sensor_route(spark, base).where("id = 'sensor_x'"), "seq", "route"))
    assert routes == {100: "low", 101: "other", 102: "high"}
    jumps = by(sensors.sensor_jump_alerts(spark, base).where("id = 'sensor_x'"), "seq")
    assert jumps == [(102,)]
    merged = by(sensors.sensor_warning_merge(spark, base).where("id = 'sensor_x'"),
                "seq", "temperature", "status")
    assert merged == [(100, None, "normal"), (102, 40.0, "high temp warning")]


def test_lateness_classes(spark):
    times = [1, 16, 14, 17, 5, 76, 6, 77, 7]
    rows = [(i + 1, "s", t, 1.0, None) for i, t in enumerate(times)]
    base = feeds_folder(spark, {"sensor_readings": rows})
    classes = [c for _, c in by(sensors.reading_lateness_classes(spark, base), "seq", "lateness")]
    assert classes == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "late",
                       "on_time", "too_late"]


def test_slot_hash_examples(spark):
    ids = [1, 543462, 9223372036854775807, 1386072, 3000800]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = dict(by(df.select("user_id", slot_hash("user_id").alias("slot")), "user_id", "slot"))
    assert got == {1: 49, 543462: 398203944, 9223372036854775807: 206843804,
                   1386072: 506989027, 3000800: 506989027}
    small = df.select(slot_hash(F.col("user_id"), bits=4).alias("s")).collect()
    assert all(0 <= r["s"] < 16 for r in small)
    assert [slot_hash_py(str(u), bits=4) for u in (1, 2, 14)] == [1, 2, 1]


def test_access_log_line(spark):
    lines = [(1, "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /index.html"),
             (2, "192.0.2.1 - - 17/13/2015:10:05:03 +0000 GET /bad-month"),
             (3, ""), (4, "192.0.2.1 - - 7/05/2015:10:05:03 +0000 GET /unpadded"),
             (5, "192.0.2.1  - - 17/05/2015:10:05:03 +0000 GET /doubled-space")]
    base = feeds_folder(spark, {"access_lines": lines})
    good = access_log.parse_access_log(spark, base).collect()
    assert [(r["seq"], r["ts"], r["method"]) for r in good] == \
        [(1, dt.datetime(2015, 5, 17, 10, 5, 3), "GET")]
    assert access_log.access_quarantine(spark, base).count() == 4


def test_sensor_line_parsing(spark):
    # Made-up raw lines with the usual defects.
    lines = [(1, "sensor_1,1547718199,35.8,35"), (2, "sensor_1, 1547718199, 35.8"),
             (3, "sensor_1,1547718199,n/a,35"), (4, ""), (5, " sensor_2,10,-3.5,35 "),
             (6, "sensor_1,1547718199.5,1.0"), (7, "sensor_1,12"), (8, "SENSOR_3,5,1e3")]
    base = feeds_folder(spark, {"sensor_lines": lines})
    good = by(sensor_lines.parse_sensor_lines(spark, base), "seq", "id", "epoch_s", "temperature")
    assert good == [(1, "sensor_1", 1547718199, 35.8), (5, " sensor_2", 10, -3.5),
                    (8, "SENSOR_3", 5, 1000.0)]
    texts = dict(by(sensor_lines.sensor_relay_messages(spark, base), "seq", "value"))
    assert texts[1] == "SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}"


def test_login_failures_overlap_and_strict_limit(spark):
    # Made up for the test: seconds after the start, user, outcome.
    attempts = [(0.0, "m", "fail"), (0.2, "n", "fail"), (0.9, "m", "fail"), (1.1, "n", "fail"),
                (1.4, "m", "fail"), (1.5, "n", "FAIL"), (1.9, "n", "fail"), (2.6, "m", "fail"),
                (2.7, "m", "success"), (2.8, "m", "fail"), (3.0, "n", None), (4.0, "m", "fail"),
                (5.8, "m", "fail"), (6.9, "m", "fail")]
    start = dt.datetime(2024, 5, 6)
    rows = [(i, user, "10.1.1.1", outcome, start + dt.timedelta(seconds=after))
            for i, (after, user, outcome) in enumerate(attempts)]
    base = feeds_folder(spark, {"login_events": rows})
    # m: failures 0, 2, 4 and 2, 4, 7 overlap; 9, 11, 12 take exactly three seconds.
    assert by(logins.login_fail_alerts(spark, base), "user_id", "seq", "first_seq") == [
        ("m", 4, 0), ("m", 7, 2), ("m", 13, 11)]


def test_count_or_time_batches(spark):
    start = dt.datetime(1970, 1, 1)
    rows = [(0, i, start + dt.timedelta(seconds=i), None, f"m{i}") for i in range(101)]
    base = feeds_folder(spark, {"order_messages": rows})
    sizes = [n for _, _, n in by(messages.message_count_or_time_batches(spark, base),
                                 "window_end", "batch_no", "n_rows")]
    assert sizes == [19, 1] * 5 + [1]


def test_cells_overwrite_delete_and_put_after_delete(spark):
    store = [("r1", "info", "name", 1, "a"), ("r1", "info", "name", 2, "b"),
             ("r1", "stats", "age", 1, "3"), ("r2", "info", "name", 5, "x")]
    muts = [(1, "put", "r1", "info", "name", 2, "c"), (2, "delete", "r2", None, None, 6, None),
            (3, "put", "r2", "info", "name", 7, "y"), (4, "delete", "r9", None, None, 1, None)]
    base = feeds_folder(spark, {"cell_store": store, "cell_mutations": muts})
    scan = by(cells.cell_scan_latest(spark, base), "row_key", "qualifier", "value")
    assert scan == [("r1", "age", "3"), ("r1", "name", "b"), ("r2", "name", "x")]
    puts = by(cells.cell_apply_puts(spark, base), "row_key", "qualifier", "value")
    assert puts == [("r1", "age", "3"), ("r1", "name", "c"), ("r2", "name", "y")]
    replay = by(cells.cell_replay_mutations(spark, base), "row_key", "qualifier", "value")
    assert replay == [("r1", "age", "3"), ("r1", "name", "c"), ("r2", "name", "y")]
    assert by(cells.cell_delete_rows(spark, base), "row_key") == [("r1",)] * 3
    wide = {r["row_key"]: r["cells"] for r in cells.cell_wide_rows(spark, base).collect()}
    assert wide["r1"] == {"info:name": "b", "stats:age": "3"}


def test_csv_table_ignores_extra_fields(spark, tmp_out):
    from eventide.sources.tables import SENSOR_READINGS
    from eventide.sources.text import read_csv_table

    path = f"{tmp_out}/sensor.txt"
    with open(path, "w") as fh:
        fh.write("sensor_1,1547718199,35.8,35\nsensor_6,1547718201,15.4\n")
    schema = SENSOR_READINGS[1:4]
    df = read_csv_table(spark, path, schema, view="sensor_csv")
    assert by(spark.sql("SELECT id, temperature FROM sensor_csv"), "id", "temperature") == \
        [("sensor_1", 35.8), ("sensor_6", 15.4)]
    assert df.columns == ["id", "epoch_s", "temperature"]


def test_writers_split_outputs_and_never_overwrite(spark, tmp_out):
    import pytest
    from pyspark.errors import AnalysisException

    base = sensor_feed(spark)
    sensors.write_lateness_outputs(spark, base, f"{tmp_out}/classes", f"{tmp_out}/too_late")
    assert spark.read.parquet(f"{tmp_out}/classes").count() == 16
    routed = sensors.sensor_route(spark, base)
    sensors.write_routes(routed, "route", f"{tmp_out}/routes")
    assert {r["route"] for r in spark.read.parquet(f"{tmp_out}/routes").collect()} == {"high", "low"}
    with pytest.raises(AnalysisException):
        sensors.write_routes(routed, "route", f"{tmp_out}/routes")


def test_bucketed_cell_snapshot_skips_the_store_shuffle(spark, tmp_out):
    from . import oracle

    base = oracle.data_dir("sf0.001")
    store = cells.cell_store(spark, base)
    saved = cells.save_bucketed_snapshot(spark, store, "cell_snapshot_test", f"{tmp_out}/snap", 8)
    latest = cells.latest_versions(saved)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert by(latest, "row_key", "family", "qualifier", "version") == \
        by(cells.cell_scan_latest(spark, base), "row_key", "family", "qualifier", "version")


def test_numbers_print_as_their_shortest_text(spark):
    import random

    from eventide.functions.records import java_number_text

    draw = random.Random(5)
    values = [2e23, -2e23, 8.41e21, 0.1 + 0.2, 35.8, 35.0, -3.5, 0.0, 1e7, 9999999.5, 0.001, 9.5e-4, 1 / 3]
    values += [draw.choice((-1, 1)) * 10 ** draw.uniform(-30, 30) for _ in range(300)]
    values += [float(f"{draw.randint(1, 99999)}e{draw.randint(-30, 30)}") for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", java_number_text("v").alias("t")).collect()
    text = {row.v: row.t for row in rows}
    assert [text[v] for v in values[:12]] == [
        "2.0E23", "-2.0E23", "8.41E21", "0.30000000000000004", "35.8", "35.0", "-3.5", "0.0", "1.0E7", "9999999.5",
        "0.001", "9.5E-4"]

    def digits(number: str) -> str:
        return number.lower().split("e")[0].replace(".", "").strip("-0")

    for value, printed in text.items():
        assert float(printed) == value and len(digits(printed)) == len(digits(repr(value)))


def test_login_after_a_burst_of_failures(spark):
    # Login attempts made up for this test: (seq, user, outcome, seconds).
    attempts = [(1, "ada", "fail", 0), (2, "ada", "fail", 1), (3, "ada", "fail", 2), (4, "ada", "fail", 60),
                (5, "ada", "success", 61), (6, "ada", "success", 62),
                (7, "bob", "fail", 0), (8, "bob", "fail", 1), (9, "bob", "FAIL", 2), (10, "bob", "fail", 2),
                (11, "bob", "success", 3),
                (12, "eve", "fail", 0), (13, "eve", "fail", 1), (14, "eve", "fail", 3), (15, "eve", "success", 4)]
    table = spark.createDataFrame(attempts, "seq long, user_id string, outcome string, s long").selectExpr(
        "seq", "user_id", "'10.0.0.1' AS ip", "outcome", "timestamp_seconds(s) AS ts")
    got = [(r.user_id, r.seq, r.failures) for r in logins.breach_alerts(table).collect()]
    assert got == [("ada", 5, 4)]


def test_sessions_end_after_more_than_the_gap(spark):
    from eventide.plans.visitors import sessions

    actions = [(1, 7, "pv", 1799), (1, 7, "buy", 3599), (1, 8, None, 5400), (2, 7, "pv", 0)]
    table = spark.createDataFrame(actions, "user_id long, item_id long, behavior string, epoch_s long")
    got = sorted((r.user_id, r.start_s, r.end_s, r.actions, r.views, r.buys, r["items"]) for r in sessions(table).collect())
    assert got == [(1, 1799, 3599, 2, 1, 1, 1), (1, 5400, 5400, 1, 0, 0, 1), (2, 0, 0, 1, 1, 0, 1)]
