"""Groups of linked items: connected components of a table of links.

Each round points every item and its neighbours at the smallest of them, first for the
larger neighbours and then for the smaller ones, until only stars around each group's
smallest item are left. Rounds grow with the logarithm of the group size. Only two
totals per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.exchange import written


def _pointed(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _round(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = _pointed(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _pointed(smaller.unionAll(lowest.select("a", F.col("low").alias("b"))))


def connected(links: DataFrame) -> DataFrame:
    """``links`` has the number columns a and b. Returns ``item`` and ``component``, the
    smallest item it is linked with directly or through others; items without links, and
    links of an item with itself, give no row."""
    def totals(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = written(_pointed(links), "links")
    before, now = None, totals(links)
    while now != before:
        links = written(_round(links), "links")
        before, now = now, totals(links)
    return links.select(F.col("a").alias("item"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())


def partly_connected(links: DataFrame) -> DataFrame:
    """Like ``connected`` after one round only, for a quick estimate: items of equal
    ``component`` are linked, but a large group may still have several."""
    near = written(_round(written(_pointed(links), "links")), "links")
    return near.select(F.col("a").alias("item"), F.col("b").alias("component")).unionAll(
        near.select(F.col("b").alias("item"), F.col("b").alias("component"))).groupBy("item").agg(
        F.min("component").alias("component"))
