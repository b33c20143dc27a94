"""Small tables built by the tests, written as parquet feeds in a folder."""

from __future__ import annotations

import tempfile

from eventide.sources.tables import SCHEMAS


def feeds_folder(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each named feed's rows with its declared schema; return the folder."""
    folder = tempfile.mkdtemp(prefix="eventide-feeds-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
