"""What jobs keep, sort and send stays in proportion to their input."""

from pyspark.sql import functions as F

from eventide.operators.running import running_texts
from eventide.plans import clickstream, logins, visitors
from eventide.sources.tables import stream_folder
from eventide.streaming import running, traffic
from eventide.streaming.common import once_per_arrival


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_are_expanded_last(spark, sf001):
    text = plan(clickstream.item_window_counts(spark, sf001))
    assert text.index("explode(sequence") < text.index("HashAggregate")


def test_rankings_do_not_sort_the_counts_of_all_windows(spark, sf001):
    assert "explode(sequence" not in plan(clickstream.hot_items_top5(spark, sf001))


def test_reports_do_not_sort_the_counts_of_all_windows(spark, sf001):
    assert "explode(sequence" not in plan(clickstream.hot_items_report(spark, sf001))


def test_rankings_keep_rows_only_in_small_parts(spark, sf001):
    text = plan(clickstream.hot_items_report(spark, sf001))
    dealt = [line for line in text.splitlines() if "Exchange" in line and ("(seq" in line or "item_id" in line)]
    assert len(dealt) == 3 and all("REPARTITION_BY_NUM" in line for line in dealt)
    assert "Aggregate" not in text[text.index(dealt[-1]):]


def test_first_views_of_slots_are_found_in_one_shuffle(spark, sf001, monkeypatch):
    scanned = []
    monkeypatch.setattr(clickstream, "ordered_scan", lambda df, *more: scanned.append(df) or df.withColumn("uv_so_far", F.lit(1)))
    clickstream.bitmap_visitors_running(spark, sf001)
    assert plan(scanned[0]).count("Exchange") == 1


def test_window_counts_in_sql_are_expanded_last(spark, sf001):
    text = plan(clickstream.item_window_counts_sql(spark, sf001))
    assert text.index("explode(sequence") < text.index("HashAggregate")


def test_a_view_is_kept_once_for_all_its_windows(spark):
    seen = spark.sql("select 7 as key, 1000000000L as _t, cast(null as long) as _m")
    assert traffic._counter("1 hour", "5 minutes", 0)(seen).count() == 1


def test_running_texts_over_several_chunks(spark):
    rows = spark.range(20).select((F.col("id") % 2).alias("k"), (20 - F.col("id")).alias("at"), F.col("id").cast("string").alias("t"))
    found = running_texts(rows, ["k"], ["at"], {"so_far": F.col("t")}, rows_per_chunk=3).collect()
    assert len(found) == 20
    for row in found:
        assert row["so_far"] == "".join(str(i) for i in range(19, -1, -1) if i % 2 == row["k"] and 20 - i <= row["at"])


def test_count_windows_across_stretches(spark, sf001, tmp_out, monkeypatch):
    readings = traffic.stream_table(spark, sf001, "sensor_readings")
    found = []
    for stretch in (running._STRETCH, 7):
        monkeypatch.setattr(running, "_STRETCH", stretch)
        running.count_window_avg_stream(readings, f"{tmp_out}/{stretch}")
        found.append({(r["id"], r["seq"]): round(r["avg_temp"], 6) for r in running.results(spark, f"{tmp_out}/{stretch}", running.COUNT_WINDOWS).collect()})
    assert found[0] == found[1] and len(found[0]) > 1000


def test_visitor_counts_do_not_order_the_whole_feed(spark, sf001, tmp_out, monkeypatch):
    ordered, scan = [], running.continued_scan
    monkeypatch.setattr("eventide.operators.lateness.ordered_scan", lambda *args: ordered.append(args))
    monkeypatch.setattr(running, "continued_scan", lambda df, *more: scan(df, *more))
    running.running_visitors_stream(traffic.stream_table(spark, sf001, "behavior_log"), f"{tmp_out}/job")
    assert not ordered and running.results(spark, f"{tmp_out}/job", running.VISITOR_COUNTS).count() > 1000


def test_actions_are_dealt_once_for_their_stretches(spark):
    actions = spark.range(10).selectExpr("1L as user_id", "id as item_id", "'pv' as behavior", "id * 1000 as epoch_s")
    assert plan(visitors.sessions(actions)).count("hashpartitioning(user_id") <= 6


def test_logins_are_sent_once_for_their_followers(spark, sf001):
    text = plan(logins.login_fail_alerts(spark, sf001))
    assert text.count("hashpartitioning(user_id") == 1 and "Join" not in text


def test_arrivals_of_hot_items_are_kept_once(spark, sf001, tmp_out, monkeypatch):
    written = []
    monkeypatch.setattr("eventide.operators.running.stored", lambda df, purpose: written.append(purpose) or df)
    job = traffic.hot_items_stream_job(spark, f"{tmp_out}/job")
    assert "Exchange" not in plan(job.rows(spark.read.parquet(f"{sf001}/behavior_log.parquet")))
    job.run(once_per_arrival(traffic.stream_table(spark, sf001, "behavior_log")), idle_batches=False)
    job.finish()
    assert not written and job.result(traffic.RANKED("item_id", traffic.T.LongType())).count() > 1000


def test_late_pages_are_written_though_no_line_parses(spark, tmp_out):
    # Made-up lines that are no log lines.
    spark.createDataFrame([(1, "no request"), (2, "")], "seq long, line string").write.parquet(f"{tmp_out}/lines")
    job = traffic.hot_pages_stream_job(spark, f"{tmp_out}/job")
    job.run(stream_folder(spark, f"{tmp_out}/lines", "access_lines"), idle_batches=False)
    job.finish()
    assert spark.read.parquet(f"{tmp_out}/job/late").count() == job.result(traffic.RANKED("url", traffic.T.StringType())).count() == 0


def test_arrivals_of_visitors_are_not_dealt_again(spark, sf001, tmp_out):
    job = traffic.unique_visitors_stream_job(spark, f"{tmp_out}/job")
    assert "Exchange" not in plan(job.rows(spark.read.parquet(f"{sf001}/behavior_log.parquet")))
