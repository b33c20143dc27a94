"""Routing rows to named outputs and placing rows on tasks.

A side output is a column naming the output; writers fan out with
``partitionBy`` (one folder per output) in a single pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by(df: DataFrame, predicate: Column, when_true: str, otherwise: str,
             name: str = "output") -> DataFrame:
    """Name each row's output; a null predicate goes to ``otherwise``."""
    return df.withColumn(name, F.when(predicate, F.lit(when_true)).otherwise(F.lit(otherwise)))


def route(df: DataFrame, cases: Sequence[tuple[Column, str]], default: str,
          name: str = "route") -> DataFrame:
    """The first matching case names each row's route, else ``default``."""
    expr = None
    for predicate, label in cases:
        expr = (F.when(predicate, F.lit(label)) if expr is None
                else expr.when(predicate, F.lit(label)))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def redistribute(df: DataFrame, how: str, n: int = 4, key: str | None = None) -> DataFrame:
    """Place rows on tasks without changing them.

    ``shuffle`` spreads rows round-robin over ``n`` partitions, ``hash``
    puts all rows of one ``key`` in the same partition, ``global`` puts all
    rows in one partition.
    """
    if how == "shuffle":
        return df.repartition(n)
    if how == "hash":
        if key is None:
            raise ValueError("hash placement needs a key")
        return df.repartition(n, key)
    if how == "global":
        return df.repartition(1)
    raise ValueError(f"unknown placement: {how}")


def merge_streams(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of two differently shaped inputs as one; missing columns are null."""
    return left.unionByName(right, allowMissingColumns=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Rows of inputs of one shape, duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
