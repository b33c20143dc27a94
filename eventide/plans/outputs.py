"""Jobs that write all their outputs and return the main one, read back.

Outputs are tables in the folder ``out``, by default a new one under the shared checkpoint
folder. An output that exists already is an error and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir
from . import access_log, cells, clickstream, orders, sensor_lines, sensors


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_behavior_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``clean`` and ``quarantine`` of the behavior feed."""
    out = out or new_work_dir(spark, "behavior")
    clickstream.write_validated_behavior(spark, base_dir, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def parse_access_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``requests`` and ``quarantine`` of the access log."""
    out = out or new_work_dir(spark, "access-log")
    access_log.write_parsed_access_log(spark, base_dir, f"{out}/requests", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/requests")


def parse_sensor_lines(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``readings`` and ``quarantine`` of the sensor lines."""
    out = out or new_work_dir(spark, "sensor-lines")
    sensor_lines.write_parsed_sensor_lines(spark, base_dir, f"{out}/readings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings")


def parse_order_messages(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``events`` and ``quarantine`` of the order topic."""
    out = out or new_work_dir(spark, "order-events")
    orders.write_decoded_orders(spark, base_dir, f"{out}/events", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


def order_pay_matches(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``matches``, and the orders that nobody paid in time in ``timeouts``."""
    out = out or new_work_dir(spark, "order-pay")
    orders.write_order_pay_outputs(spark, base_dir, f"{out}/matches", f"{out}/timeouts")
    return spark.read.parquet(f"{out}/matches")


def hot_items_top5(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``ranking`` of items, a folder for each day of window ends."""
    out = out or new_work_dir(spark, "hot-items")
    clickstream.write_hot_items(spark, base_dir, f"{out}/ranking")
    schema = clickstream.hot_items_top5(spark, base_dir).schema
    return spark.read.schema(schema).parquet(f"{out}/ranking").select(*schema.names)


def hot_pages_top5(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``ranking`` of pages, and requests too late for all their windows in ``late``. Both
    are made from the ``requests``, parsed once."""
    out = out or new_work_dir(spark, "hot-pages")
    requests = _stored(access_log.parse_access_log(spark, base_dir), f"{out}/requests")
    _stored(access_log.late_requests(requests), f"{out}/late")
    return _stored(access_log.hot_pages(requests), f"{out}/ranking")


def _routed(df: DataFrame, column: str, path: str) -> DataFrame:
    sensors.write_routes(df, column, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def sensor_split_threshold(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings above the limit in ``output=main``, the others in ``output=side``."""
    return _routed(sensors.sensor_split_threshold(spark, base_dir), "output", out or new_work_dir(spark, "split"))


def sensor_route(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Readings in a folder for each route."""
    return _routed(sensors.sensor_route(spark, base_dir), "route", out or new_work_dir(spark, "routes"))


def reading_lateness_classes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """``classes`` of all readings, and those too late again in ``too_late``."""
    out = out or new_work_dir(spark, "lateness")
    sensors.write_lateness_outputs(spark, base_dir, f"{out}/classes", f"{out}/too_late")
    return spark.read.parquet(f"{out}/classes")


def sensor_latest_upsert(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The last temperature of every sensor, merged into the table ``sensor_temp``."""
    out = out or new_work_dir(spark, "latest")
    return sensors.upsert_latest(spark, sensors.sensor_latest_upsert(spark, base_dir), None, f"{out}/sensor_temp")


def publish_behavior_lines(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The behavior topic's messages, as a table to publish with ``sources.topics.write_topic``."""
    return _stored(clickstream.behavior_messages(spark, base_dir), f"{out or new_work_dir(spark, 'topics')}/behavior")


def cell_apply_puts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """A new snapshot of the cells after all puts."""
    return _stored(cells.cell_apply_puts(spark, base_dir), f"{out or new_work_dir(spark, 'cells')}/snapshot")


def cell_delete_rows(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """A new snapshot of the cells without the deleted rows."""
    return _stored(cells.cell_delete_rows(spark, base_dir), f"{out or new_work_dir(spark, 'cells')}/snapshot")


def cell_replay_mutations(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """A new snapshot of the cells after the whole log of mutations."""
    return _stored(cells.cell_replay_mutations(spark, base_dir), f"{out or new_work_dir(spark, 'cells')}/snapshot")
