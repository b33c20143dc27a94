"""Threshold and trend alerts over each key's readings in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import Scan, ordered_scan

_ALERT = "struct<run_start_seq:bigint,run_start_epoch_s:bigint,alert_epoch_s:bigint>"


def with_previous(df: DataFrame, key: str, order: str, value: str,
                  name: str = "prev") -> DataFrame:
    """Add the key's previous ``value`` in ``order`` (null on its first row).

    "Previous" is the exclusive running maximum of (order, value), which the
    bucketed scan splits across tasks.
    """
    packed = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    out = ordered_scan(df, [key], [order], [Scan("_prev", "max", packed, inclusive=False)])
    return out.withColumn(name, F.col("_prev.v")).drop("_prev")


def jump_alerts(df: DataFrame, key: str = "id", order: str = "seq",
                value: str = "temperature", threshold: float = 10.0,
                digits: int = 6) -> DataFrame:
    """Rows whose value differs from the key's previous one by >= threshold.

    The difference is rounded to ``digits`` decimals first, so a jump of
    exactly the threshold in decimal terms alerts despite binary rounding.
    """
    prev = with_previous(df, key, order, value, "prev_" + value)
    diff = F.round(F.abs(F.col(value) - F.col("prev_" + value)), digits)
    return prev.where(F.col("prev_" + value).isNotNull() & (diff >= F.lit(threshold)))


def rising_alerts(df: DataFrame, key: str = "id", order: str = "seq",
                  time_col: str = "epoch_s", value: str = "temperature",
                  duration: int = 10) -> DataFrame:
    """Alert when a key's value keeps rising for ``duration`` time units.

    A run opens at a reading strictly above its predecessor (unless one is
    open) with deadline ``time + duration``; a reading that does not rise
    cancels it; a reading at or past the deadline first fires the open run.
    A run still open after the key's last reading fires too.

    Only a non-rising reading resets the state, so the key's readings split
    into blocks: a streak of rising readings plus the reading that ends it.
    Blocks are independent and short, so each is folded with a JVM-side
    ``aggregate`` over its sorted rows, grouped by (key, block) -- a hot key
    spreads over as many groups as it has streaks.
    """
    prev = with_previous(df, key, order, value, "_prev_v")
    rise = F.coalesce(F.col(value) > F.col("_prev_v"), F.lit(False))
    marked = prev.withColumn("_rise", rise)
    segs = ordered_scan(marked, [key], [order],
                        [Scan("_seg", "count", F.when(~F.col("_rise"), F.lit(1)))])
    block = F.when(F.col("_rise"), F.col("_seg")).otherwise(F.col("_seg") - 1)
    grouped = (segs.select(key, block.alias("_block"),
                           F.struct(F.col(order).alias("o"), F.col(time_col).alias("t"),
                                    F.col("_rise").alias("r")).alias("e"))
               .groupBy(key, "_block")
               .agg(F.array_sort(F.collect_list("e")).alias("es"))
               .where(F.exists("es", lambda e: e["r"])))
    init = F.struct(F.lit(False).alias("open"), F.lit(0).cast("long").alias("s_o"),
                    F.lit(0).cast("long").alias("s_t"), F.lit(0).cast("long").alias("dl"),
                    F.array().cast(f"array<{_ALERT}>").alias("alerts"))

    def step(acc, e):
        fire = acc["open"] & (e["t"] >= acc["dl"])
        fired = F.struct(acc["s_o"].alias("run_start_seq"), acc["s_t"].alias("run_start_epoch_s"),
                         acc["dl"].alias("alert_epoch_s"))
        alerts = F.when(fire, F.array_append(acc["alerts"], fired)).otherwise(acc["alerts"])
        keep = acc["open"] & ~fire
        start = e["r"] & ~keep
        return F.struct(
            e["r"].alias("open"),
            F.when(start, e["o"]).otherwise(acc["s_o"]).alias("s_o"),
            F.when(start, e["t"]).otherwise(acc["s_t"]).alias("s_t"),
            F.when(start, e["t"] + F.lit(duration)).otherwise(acc["dl"]).alias("dl"),
            alerts.alias("alerts"))

    def finish(acc):
        last = F.struct(acc["s_o"].alias("run_start_seq"), acc["s_t"].alias("run_start_epoch_s"),
                        acc["dl"].alias("alert_epoch_s"))
        return F.when(acc["open"], F.array_append(acc["alerts"], last)).otherwise(acc["alerts"])

    folded = grouped.select(key, F.explode(F.aggregate("es", init, step, finish)).alias("a"))
    return folded.select(key, "a.run_start_seq", "a.run_start_epoch_s", "a.alert_epoch_s")
