"""Text sources: line files, landing folders and CSV tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Lines of files landing in ``folder``, as a stream."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, view: str | None = None,
                   streaming: bool = False) -> DataFrame:
    """A header-less CSV with a declared schema, optionally registered as a view.

    Extra trailing fields are ignored and short lines give nulls, so a file
    with a fourth field still loads under a three-column schema.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def print_labelled(df: DataFrame, label: str, n: int = 20) -> None:
    """Print the first ``n`` rows with a label column in front (a debug sink)."""
    from pyspark.sql import functions as F

    df.select(F.lit(label).alias("label"), *df.columns).show(n, truncate=False)
