"""Jobs that write their outputs: the main output matches its SQL, and no row gets lost
between the outputs."""

import pytest

from eventide.plans import  outputs, sensor_lines

from . import oracle


@pytest.mark.parametrize(("job", "main", "table", "key"), [
    (outputs.validate_behavior_log, "clean", "behavior_log", ["seq"]),
    (outputs.parse_access_log, "requests", "access_lines", ["seq"]),
    (outputs.parse_sensor_lines, "readings", "sensor_lines", ["seq"]),
    (outputs.parse_order_messages, "events", "order_messages", ["partition", "offset"])])
def test_clean_rows_and_quarantine_cover_the_feed(spark, tmp_out, job, main, table, key):
    base, out = oracle.data_dir("sf0.001"), f"{tmp_out}/new"
    job(spark, base, out)
    both = spark.read.parquet(f"{out}/{main}").select(*key).unionAll(spark.read.parquet(f"{out}/quarantine").select(*key))
    feed = spark.read.parquet(f"{base}/{table}.parquet").select(*key).distinct()
    assert sorted(both.collect()) == sorted(feed.collect())
