"""SQL over named views and retract changelogs of running aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .running import Scan, ordered_scan


def sql_query(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword as a view, then run ``text``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def retract_changelog(df: DataFrame, key: str, order: Sequence[str],
                      scans: Sequence[Scan]) -> DataFrame:
    """A key's running aggregates as a retract changelog.

    The key's first row emits an addition; every later row emits a
    retraction of the previous values and an addition of the new ones, both
    under the row's order columns. Each scan also runs exclusive of the
    current row to give the retracted values; a ``count`` scan named
    ``n`` decides whether a row has a predecessor.
    """
    before = [Scan(f"_prev_{s.name}", s.kind, s.expr, inclusive=False) for s in scans]
    run = ordered_scan(df, [key], order, [*scans, *before, Scan("_n", "count")])
    names = [s.name for s in scans]
    add = F.struct(F.lit(True).alias("is_add"), *[F.col(n).alias(n) for n in names])
    retract = F.struct(F.lit(False).alias("is_add"),
                       *[F.col(f"_prev_{n}").alias(n) for n in names])
    changes = F.when(F.col("_n") > 1, F.array(retract, add)).otherwise(F.array(add))
    out = run.select(*order, key, F.explode(changes).alias("_c"))
    return out.select(*order, "_c.is_add", key, *[F.col(f"_c.{n}").alias(n) for n in names])
