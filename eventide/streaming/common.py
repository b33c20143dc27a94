"""Running streams to completion and batch-id keyed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None,
                  spark: SparkSession | None = None, idle_batches: bool = True
                  ) -> StreamingQuery:
    """Process everything available now, then stop (a bounded replay).

    ``idle_batches=False`` skips the extra micro-batch Spark runs only to
    advance the watermark and fire timers; use it when the caller finishes
    the remaining state itself at the end of a replay.
    """
    conf_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = None
    if not idle_batches and spark is not None:
        previous = spark.conf.get(conf_key)
        spark.conf.set(conf_key, "false")
    try:
        query = (writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        if previous is not None:
            spark.conf.set(conf_key, previous)
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_path(root: str, batch_id: int | str) -> str:
    """Folder of one micro-batch's output; a replayed batch overwrites it."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int | str) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the cluster's file system (HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def committed_batches(spark: SparkSession, root: str, before: int) -> dict[str, list[int]]:
    """Completely written folders ``<kind>=<batch>`` under ``root`` of batches before one."""
    found: dict[str, list[int]] = {}
    if path_exists(spark, root):
        paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = paths(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in files.listStatus(paths(root)):
            kind, _, batch = status.getPath().getName().partition("=")
            if batch.isdigit() and int(batch) < before and files.exists(paths(status.getPath(), "_SUCCESS")):
                found.setdefault(kind, []).append(int(batch))
    return found


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batch folders under ``root`` (an empty frame when none exist yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def once_per_arrival(stream: DataFrame, seq: str = "seq") -> DataFrame:
    """Drop replayed deliveries: a copy repeats its seq.

    Parts of a feed may be read in any order, so no seq is ever taken for settled: the
    state store keeps each one (on disk, eight bytes and a key), and no row is lost.
    """
    return stream.dropDuplicates([seq])
