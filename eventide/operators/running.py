"""Running aggregates in arrival order, split so no key lands on one task.

A running value ("so far") is a prefix aggregate over rows ordered within a
key. The plain plan -- a window partitioned by the key -- sends every row of
a key to one task, which fails when one sensor or one user holds a third of
the feed, and degenerates to a single task when there is no key at all.

:func:`ordered_scan` therefore writes its input once, splits the order column into
ranges (buckets), and then works on what it wrote:

1. aggregate each (key, bucket) -- a partial aggregate, combined map-side;
2. take the prefix of those aggregates over the buckets of each key, a
   window over at most ``#buckets`` rows per key;
3. join the prefix back and finish with a window partitioned by
   (key, bucket), whose partitions hold at most about ``rows_per_bucket``
   rows whatever the key distribution.

Rows in the order of a time and a tie breaker mostly have keys with few rows each, such
as users. Partial aggregates of those would be nearly as many as the rows, so only keys
with over ``rows_per_bucket`` rows are split, and a plain window does where there are none.

Only associative aggregates (count, sum, max, min, max/min of structs for
"the row holding the extreme", and string concatenation) can be split this
way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import floor_div
from ..session import stored

#: Ranges by distribution are cut at points that pass through Spark's driver.
MOST_RANGES = 10_000

@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``kind`` of ``expr`` over earlier rows.

    ``inclusive`` counts the current row; otherwise only rows before it.
    ``expr`` of None means count of rows.
    """

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def aggregate(kind: str, expr: Column | None) -> Column:
    """The scan's value over all rows of a group."""
    if kind == "concat":
        return F.array_join(F.collect_list(expr), "")
    if kind == "count":
        return F.count(F.lit(1)) if expr is None else F.count(expr)
    if kind == "sum":
        return F.sum(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    raise ValueError(f"not a splittable aggregate: {kind}")


def _over(kind: str, expr: Column | None, frame: Window) -> Column:
    if kind == "concat":
        return F.array_join(F.collect_list(expr).over(frame), "")
    return aggregate(kind, expr).over(frame)


def combine(kind: str, before: Column, within: Column) -> Column:
    """The value over two runs of rows, the second of which follows the first."""
    if kind == "concat":
        return F.concat(F.coalesce(before, F.lit("")), F.coalesce(within, F.lit("")))
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "sum":
        return F.when(before.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if kind == "max":
        return F.greatest(before, within)
    if kind == "min":
        return F.least(before, within)
    raise ValueError(kind)


def _bucket_source(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col))
    return F.col(col).cast("long")


def with_ranges(df: DataFrame, value: Column, ranges: int) -> DataFrame:
    """Add ``_bucket``: which of about ``ranges`` equally full ranges of ``value`` a row
    falls into. Equal values share a range, so one very frequent value may fill it."""
    cuts = []
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        cuts = df.agg(F.percentile_approx(value, shares, max(10_000, 10 * ranges))).first()[0] or []
    splits = [-math.inf, *sorted({float(cut) for cut in cuts or [0]}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="_value", outputCol="_range").transform(
        df.withColumn("_value", value.cast("double")))
    return placed.withColumn("_bucket", F.col("_range").cast("long")).drop("_value", "_range")


def numbers_rows(df: DataFrame, order: Sequence[str]) -> bool:
    """Whether ``order`` is a single number, which occurs once per key."""
    return len(order) == 1 and isinstance(df.schema[order[0]].dataType, (T.LongType, T.IntegerType))


def with_buckets(df: DataFrame, order: Sequence[str], rows: int) -> DataFrame:
    """Add ``_bucket``, rising with the first column of ``order``, so that a key has about
    ``rows`` rows in each at most."""
    if numbers_rows(df, order):
        # A number occurs once per key, so no range of that width holds more rows of it.
        return df.withColumn("_bucket", floor_div(F.col(order[0]).cast("long"), rows))
    return with_ranges(df, _bucket_source(df, order[0]), min(MOST_RANGES, math.ceil(df.count() / rows)))


def frequent_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The keys that have over ``rows`` rows, stored so that Spark knows how few they are."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return stored(counted.where(F.col("_rows") > rows).select(*keys), "frequent-keys")


def split_only(bucketed: DataFrame, keys: Sequence[str], frequent: DataFrame) -> DataFrame:
    """Keep ``_bucket`` for the rows of ``frequent`` keys; all rows of another key get null."""
    named = frequent.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.lit(True).alias("_frequent"))
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return bucketed.join(named, same, "left").withColumn("_bucket", F.when(F.col("_frequent"), F.col("_bucket"))).drop(
        "_frequent", *[f"_k_{k}" for k in keys])


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 scans: Sequence[Scan], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add one column per scan with the running aggregate of its key.

    ``order`` must order the rows of a key totally; its first column is a number or a
    timestamp. The input is stored first unless it is cached.
    """
    keys = list(keys)
    order = list(order)
    level = df.storageLevel
    rows = df if level.useMemory or level.useDisk else stored(df, "ordered-rows")

    def within(s: Scan, *partition: str) -> Column:
        w = Window.partitionBy(*partition).orderBy(*order)
        return _over(s.kind, s.expr, w.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1))

    if keys and not numbers_rows(rows, order):
        frequent = frequent_keys(rows, keys, rows_per_bucket)
        if frequent.isEmpty():
            return rows.withColumns({s.name: within(s, *keys) for s in scans})
        bucketed = split_only(with_buckets(rows, order, rows_per_bucket), keys, frequent)
        split = bucketed.where("_bucket is not null")
    else:
        bucketed = split = with_buckets(rows, order, rows_per_bucket)

    def bucket_partial(s: Scan) -> Column:
        if s.kind == "concat":
            # Concatenation is associative but not commutative: order the
            # bucket's pieces before joining them.
            pieces = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                          s.expr.alias("_piece"))))
            return F.array_join(F.transform(pieces, lambda x: x["_piece"]), "")
        return aggregate(s.kind, s.expr)

    def bucket_prefix(s: Scan, w: Window) -> Column:
        c = F.col(f"_p_{s.name}")
        if s.kind == "concat":
            return F.array_join(F.collect_list(c).over(w), "")
        if s.kind in ("count", "sum"):
            return F.sum(c).over(w)
        return getattr(F, s.kind)(c).over(w)

    partial = split.groupBy(*keys, "_bucket").agg(
        *[bucket_partial(s).alias(f"_p_{s.name}") for s in scans])
    before_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = partial.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_bucket").alias("_k_bucket"),
        *[bucket_prefix(s, before_w).alias(f"_b_{s.name}") for s in scans])
    if split is not bucketed:
        # Once stored they are known to be few, and joined without a shuffle of all rows.
        prefix = stored(prefix, "earlier-ranges")
    cond = [bucketed["_bucket"] == prefix["_k_bucket"]]
    cond += [bucketed[k].eqNullSafe(prefix[f"_k_{k}"]) for k in keys]
    joined = bucketed.join(prefix, cond, "left")

    out = joined
    for s in scans:
        out = out.withColumn(s.name, combine(s.kind, F.col(f"_b_{s.name}"), within(s, *keys, "_bucket")))
        if s.kind == "count":
            out = out.withColumn(s.name, F.col(s.name).cast("long"))
    drop = ["_bucket", "_k_bucket", *[f"_k_{k}" for k in keys],
            *[f"_b_{s.name}" for s in scans]]
    return out.drop(*drop)


def running_texts(df: DataFrame, keys: Sequence[str], order: Sequence[str], texts: dict[str, Column],
                  rows_per_chunk: int = 256) -> DataFrame:
    """Per row of a key, in ``order``, the concatenation of each of ``texts`` up to that row.

    Together these grow with the square of a key's rows, so they are only put together for
    the output. What is sorted and shuffled are the rows themselves, in chunks, and one text
    per chunk of all that comes before it. Returns ``keys``, ``order`` and the texts.
    """
    by_key = Window.partitionBy(*keys)
    numbered = df.select(*keys, *order, *[F.coalesce(text, F.lit("")).alias(name) for name, text in texts.items()]).withColumn(
        "_chunk", F.floor((F.row_number().over(by_key.orderBy(*order)) - 1) / rows_per_chunk))
    chunks = numbered.groupBy(*keys, "_chunk").agg(
        F.array_sort(F.collect_list(F.struct(*order, *texts))).alias("_rows"))
    earlier = by_key.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = {f"_all_{name}": F.array_join(F.col("_rows")[name], "") for name in texts}
    before = {f"_before_{name}": F.array_join(F.collect_list(f"_all_{name}").over(earlier), "") for name in texts}
    # Dealt anew, so that the long texts of one key are put together by many tasks.
    dealt = chunks.withColumns(whole).withColumns(before).drop(*whole).repartition(*keys, "_chunk")
    rows = dealt.select("*", F.posexplode("_rows").alias("_place", "_row"))
    return rows.select(*keys, *[F.col("_row")[name].alias(name) for name in order], *[
        F.concat(f"_before_{name}", F.array_join(F.slice(F.col("_rows")[name], F.lit(1), F.col("_place") + 1), "")).alias(name)
        for name in texts])
