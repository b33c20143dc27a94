"""Declared schemas and readers for the event feeds.

Every reader passes an explicit schema, so nothing is inferred from the data
and column pruning and filter push-down reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

CELL_MUTATIONS = T.StructType([
    T.StructField("mutation_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "behavior_log": BEHAVIOR_LOG,
    "access_lines": TEXT_LINES,
    "sensor_lines": TEXT_LINES,
    "sensor_readings": SENSOR_READINGS,
    "login_events": LOGIN_EVENTS,
    "order_messages": TOPIC_MESSAGES,
    "cell_store": CELLS,
    "cell_mutations": CELL_MUTATIONS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a named feed inside a folder of parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one feed of ``base_dir`` as a stream of newly landed files.

    A feed stored as a folder of parts is watched itself. Otherwise the shared
    folder is, and only files named like the feed are picked up.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(base_dir, name), name, max_files_per_trigger)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base_dir)


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of parquet parts of one feed as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A bounded DataFrame from literal rows (tests and small lookups)."""
    return spark.createDataFrame(rows, schema)
