"""Replayed deliveries.

Feeds repeat a row verbatim when a message is delivered again, so every job
keeps one row per delivery key. Copies are few, so rows are dealt out by key before
they are compared: a comparison within each input split would keep all its rows
in memory, or on disk, to find next to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import finely_dealt


def once_per(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per value of ``keys``; copies of a delivery are identical rows."""
    return finely_dealt(df, *keys).dropDuplicates(list(keys))
