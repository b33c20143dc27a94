"""Message batching: count-or-time batches and per-window message lists.

Every distinct (partition, offset) is one message, decodable or not; ``ts``
stands in for arrival time. Within a window, messages are ordered by ts,
then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running import Scan, ordered_scan
from ..operators.windows import window_end_of
from .orders import order_messages

MESSAGE_ORDER = ["ts", "partition", "offset"]


def count_or_time_batches(messages: DataFrame, size: str = "20 seconds", n: int = 19) -> DataFrame:
    """Cut each tumbling window into consecutive batches of ``n`` messages.

    A batch closes at its n-th message; the window's end flushes the
    remainder; no batch is empty. Messages are numbered per window with the
    bucketed running count, so a burst window is still split over tasks,
    and each batch gathers at most ``n`` values.
    """
    windowed = messages.withColumn("window_end", window_end_of("ts", size))
    numbered = ordered_scan(windowed, ["window_end"], MESSAGE_ORDER, [Scan("_rn", "count")])
    batched = numbered.withColumn(
        "batch_no", (F.call_function("div", F.col("_rn") - 1, F.lit(n)) + 1).cast("int"))
    out = batched.groupBy("window_end", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct(*MESSAGE_ORDER, "value"))).alias("_m"))
    return out.select("window_end", "batch_no", "n_rows",
                      F.transform("_m", lambda m: m["value"]).alias("values"))


def message_count_or_time_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_or_time_batches(order_messages(spark, base_dir))


def window_lists(messages: DataFrame, size: str = "20 seconds") -> DataFrame:
    """All message values of each tumbling window, in message order.

    The output row is the whole window's list by definition.
    """
    out = (messages.groupBy(window_end_of("ts", size).alias("window_end"))
           .agg(F.array_sort(F.collect_list(F.struct(*MESSAGE_ORDER, "value"))).alias("_m")))
    return out.select("window_end", F.transform("_m", lambda m: m["value"]).alias("values"))


def message_window_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return window_lists(order_messages(spark, base_dir))


# --- independent SQL of the same results (DuckDB, raw tables by name) --------

_M = """(SELECT DISTINCT ON (partition, "offset") *,
                (epoch_us(ts) // 20000000 + 1) * 20000000 AS end_us FROM order_messages)"""

MESSAGE_COUNT_OR_TIME_BATCHES_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY ts, partition, "offset") AS rn
           FROM {_M})
SELECT make_timestamp(end_us) AS window_end, CAST((rn - 1) // 19 + 1 AS INTEGER) AS batch_no,
       CAST(count(*) AS INTEGER) AS n_rows, list(value ORDER BY rn) AS "values"
FROM n GROUP BY end_us, (rn - 1) // 19
"""

MESSAGE_WINDOW_LISTS_SQL = f"""
SELECT make_timestamp(end_us) AS window_end, list(value ORDER BY ts, partition, "offset") AS "values"
FROM {_M} GROUP BY end_us
"""
