"""Topics: reading and publishing messages through Spark's Kafka source and sink.

A topic message is ``(key, value)`` text; readers also expose the message
position (``partition``, ``offset``) and producer time (``ts``), the same
columns as a landed raw topic table. The Kafka connector must be on the
class path (``spark.jars.packages``); nothing else is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               streaming: bool = True) -> DataFrame:
    """Messages of ``topic`` as ``partition, offset, ts, key, value`` text.

    ``starting`` is ``earliest`` or ``latest`` for a new query; a restarted
    stream resumes from its checkpoint instead.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("partition").cast("int"), F.col("offset"),
                      F.col("timestamp").alias("ts"), F.col("key").cast("string"),
                      F.col("value").cast("string"))


def topic_writer(messages: DataFrame, servers: str, topic: str) -> DataStreamWriter:
    """A stream writer publishing ``key``/``value`` text columns to ``topic``."""
    return (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a bounded DataFrame's ``key``/``value`` rows to ``topic``."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_lines(spark: SparkSession, path: str, servers: str, topic: str) -> None:
    """Send every line of a text file as an unkeyed message (no order across tasks)."""
    lines = spark.read.text(path).select(F.lit(None).cast("string").alias("key"),
                                         F.col("value"))
    write_topic(lines, servers, topic)
