"""Streams with per-key results: landing, selection, upserts, counts, jumps.

These use Structured Streaming's own state: deduplication keeps the
delivery keys seen (see ``once_per_arrival``),
aggregations keep one row per key, and the jump detector keeps each
sensor's last reading in ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans.sensor_lines import parse_reading_lines
from ..plans.sensors import temperature_route
from ..functions.records import sensor_record_text
from .common import once_per_arrival, path_exists, run_available, write_batch


def land_topic(messages: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each (partition, offset) once to a raw parquet table.

    Redelivered copies are dropped by the stream's own state, in whatever order the
    offsets arrive; the file sink commits each micro-batch once, across restarts.
    """
    rows = messages.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "ts", "key", "value")
    run_available(rows.writeStream.format("parquet").option("path", table_path)
                  .outputMode("append"), checkpoint)


def route_stream(readings: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Send each distinct reading to one of three outputs by temperature.

    The outputs are the folders ``route=other`` (no temperature), ``route=high`` and
    ``route=low`` under ``sink_path``, written in one pass.
    """
    rows = once_per_arrival(readings.select("seq", "id", "epoch_s", "temperature"))
    run_available(temperature_route(rows).writeStream.format("parquet").option("path", sink_path)
                  .partitionBy("route").outputMode("append"), checkpoint)


def select_sensor(readings: DataFrame, sink_path: str, checkpoint: str,
                  target: str = "sensor_1") -> None:
    """Append one sensor's distinct readings to a folder sink."""
    rows = once_per_arrival(readings.where(F.col("id") == F.lit(target))) \
        .select("seq", "id", "temperature")
    run_available(rows.writeStream.format("parquet").option("path", sink_path)
                  .outputMode("append"), checkpoint)


def _merge_snapshot(spark: SparkSession, updates: DataFrame, table: str, batch_id: int,
                    keys: list[str], newer: str | None) -> None:
    """Merge one batch of per-key rows into the table's current snapshot.

    The table keeps snapshots ``v=<batch_id>``; batch b writes the full
    merged state from the newest snapshot of an earlier batch, so replaying
    batch b rewrites the same snapshot. A batch without rows writes nothing.
    ``newer`` names a column that decides between an old and a new row of a
    key (larger wins); without it the new row wins.
    """
    # The micro-batch of a stateful aggregation is not cached here: its plan
    # does not survive caching, so the emptiness check runs it once more.
    if updates.isEmpty():
        return
    _write_merged(spark, updates, table, batch_id, keys, newer)


def _write_merged(spark: SparkSession, updates: DataFrame, table: str, batch_id: int,
                  keys: list[str], newer: str | None) -> None:
    from pyspark.sql import Window

    earlier = [v for v in _snapshot_versions(spark, table) if v < batch_id]
    merged = updates.withColumn("_new", F.lit(1))
    if earlier:
        prev = spark.read.parquet(f"{table}/v={max(earlier)}").withColumn("_new", F.lit(0))
        merged = prev.unionByName(merged)
    order = [F.col(newer).desc()] if newer else []
    w = Window.partitionBy(*keys).orderBy(*order, F.col("_new").desc())
    latest = merged.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_new")
    latest.write.mode("overwrite").parquet(f"{table}/v={batch_id}")


def count_avg_stream(readings: DataFrame, table: str, checkpoint: str) -> None:
    """Keep (id, cnt, avg_temp) up to date as readings arrive.

    The aggregation state holds count, sum and count of temperatures per
    sensor; update mode hands only changed sensors to the merge.
    """
    spark = readings.sparkSession
    agg = (once_per_arrival(readings).groupBy("id")
           .agg(F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("_s"),
                F.count("temperature").alias("_c")))
    out = agg.select("id", "cnt", (F.col("_s") / F.nullif(F.col("_c"), F.lit(0))).alias("avg_temp"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_snapshot(spark, batch, table, batch_id, ["id"], "cnt")

    run_available(out.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def latest_upsert_stream(readings: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert each sensor's latest temperature (largest seq) into ``sensor_temp``.

    Applying a micro-batch twice leaves the same content: the merge keeps
    the row with the larger seq, an absolute rule rather than an increment.
    """
    spark = readings.sparkSession
    last = (once_per_arrival(readings.where(F.col("temperature").isNotNull()))
            .groupBy("id").agg(F.max(F.struct("seq", "temperature")).alias("_l"))
            .select("id", F.col("_l.temperature").alias("temperature"),
                    F.col("_l.seq").alias("seq")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_snapshot(spark, batch, table, batch_id, ["id"], "seq")

    run_available(last.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def relay_sensor_lines(lines: DataFrame, messages_root: str, quarantine_root: str,
                       checkpoint: str) -> None:
    """Parse landed sensor lines; publish record text and quarantine bad lines.

    Both outputs of a micro-batch are written under its batch id, so a
    replayed batch rewrites them instead of adding copies. With a broker,
    :func:`eventide.sources.topics.write_topic` publishes the same rows.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        checked = parse_reading_lines(batch.dropDuplicates(["seq"])).persist()
        try:
            good = checked.where(F.col("reason").isNull()).select(
                "seq", F.lit(None).cast("string").alias("key"),
                sensor_record_text("id", "epoch_s", "temperature").alias("value"))
            write_batch(good, messages_root, batch_id)
            write_batch(checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason"),
                        quarantine_root, batch_id)
        finally:
            checked.unpersist()

    run_available(once_per_arrival(lines).writeStream.foreachBatch(process), checkpoint)


JUMP_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("prev_temperature", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
])
JUMP_STATE = T.StructType([T.StructField("seq", T.LongType()),
                           T.StructField("temperature", T.DoubleType())])


def _jump_step(threshold: float):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
             ) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).drop_duplicates("seq").sort_values("seq")
        prev_seq, prev_t = state.get if state.exists else (None, None)
        if prev_seq is not None:
            rows = rows[rows["seq"] > prev_seq]
        temps = rows["temperature"].to_numpy()
        prevs = pd.Series(temps).shift(1).to_numpy()
        if len(temps):
            prevs[0] = prev_t if prev_t is not None else float("nan")
        diff = (pd.Series(temps) - pd.Series(prevs)).abs().round(6)
        hit = (diff >= threshold).to_numpy()
        if len(rows):
            state.update((int(rows["seq"].iloc[-1]), float(temps[-1])))
        yield pd.DataFrame({"id": [key[0]] * int(hit.sum()), "seq": rows["seq"].to_numpy()[hit],
                            "prev_temperature": prevs[hit], "temperature": temps[hit]})
    return step


def jump_alert_stream(readings: DataFrame, sink_path: str, checkpoint: str,
                      threshold: float = 10.0) -> None:
    """Jump alerts with each sensor's last reading kept as state.

    Within a micro-batch a sensor's readings are sorted by seq and compared
    with their predecessor (the state for the first one); the file sink and
    the checkpointed state make a restart neither lose nor repeat alerts.
    """
    rows = once_per_arrival(readings.where(F.col("temperature").isNotNull())) \
        .select("id", "seq", "temperature")
    alerts = rows.groupBy("id").applyInPandasWithState(
        _jump_step(threshold), JUMP_OUTPUT, JUMP_STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(alerts.writeStream.format("parquet").option("path", sink_path)
                  .outputMode("append"), checkpoint)


def _snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the ``v=<batch>`` snapshots of a merged table."""
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(s.getPath().getName()[2:]) for s in fs.listStatus(root)
            if s.getPath().getName().startswith("v=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete ``v=<batch>`` snapshot of a merged table."""
    return spark.read.parquet(f"{table}/v={max(_snapshot_versions(spark, table))}")



def tumbling_count_by_clock(readings: DataFrame, table: str, checkpoint: str,
                            size: str = "15 seconds") -> None:
    """Readings per sensor per window of processing time, counted incrementally.

    Each reading is stamped with the clock when its micro-batch runs; the
    aggregation state keeps one running count per (sensor, window), and
    update mode hands the changed counts to a snapshot merge, so the table
    is current after every micro-batch, including the last window.
    """
    spark = readings.sparkSession
    stamped = once_per_arrival(readings).withColumn("arrival", F.current_timestamp())
    counts = (stamped.groupBy(F.window("arrival", size).alias("w"), "id")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("id", F.col("w.end").alias("window_end"), "cnt"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_snapshot(spark, batch, table, batch_id, ["id", "window_end"], "cnt")

    run_available(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
