"""What single visitors do on the site: their sessions and what led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_seconds, floor_div
from ..operators.dedupe import once_per
from ..operators.running import Scan, ordered_scan
from .clickstream import behavior_rows


def sessions(actions: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Cut each user's actions where more than ``gap_s`` seconds pass without one.

    Actions in one stretch of ``gap_s`` seconds are never that far apart, so they are
    first counted per user, stretch and item. Only the stretches' first and last times
    are put in order, which keeps a very busy user's part small. Actions are dealt by user
    and stretch once, for all that is made of a stretch.
    """
    dealt = actions.withColumn("stretch", floor_div(F.col("epoch_s"), gap_s)).repartition("user_id", "stretch")
    counted = dealt.groupBy("user_id", "stretch", "item_id").agg(
        F.count("*").alias("actions"), F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    idle = F.col("first_s") - F.lag("last_s").over(by_time)
    starts = (counted.groupBy("user_id", "stretch").agg(F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"))
              .withColumn("opens", F.when(idle.isNull() | (idle > gap_s), F.col("first_s")))
              .select("user_id", "stretch", F.max("opens").over(by_time).alias("start_s")))
    return counted.join(starts, ["user_id", "stretch"]).groupBy("user_id", "start_s", "item_id").agg(
        *[F.sum(name).alias(name) for name in ("actions", "views", "buys")], F.max("last_s").alias("last_s")
    ).groupBy("user_id", "start_s").agg(
        F.max("last_s").alias("end_s"), *[F.sum(name).alias(name) for name in ("actions", "views", "buys")],
        F.count("*").alias("items"))


def visitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visitor's sessions, which end after thirty minutes without an action."""
    actions = once_per(behavior_rows(spark, base_dir).select("seq", "user_id", "item_id", "behavior", "epoch_s"), "seq")
    return sessions(actions).select("user_id", epoch_seconds("start_s").alias("session_start"),
                                    epoch_seconds("end_s").alias("session_end"), "actions", "views", "buys", "items")


def purchase_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the buyer's earlier views of the same item."""
    rows = behavior_rows(spark, base_dir).where(F.col("behavior").isin("pv", "buy"))
    actions = once_per(rows.select("seq", "user_id", "item_id", "behavior", "epoch_s"), "seq")
    viewed = F.when(F.col("behavior") == "pv", F.col("epoch_s"))
    traced = ordered_scan(actions, ["user_id", "item_id"], ["epoch_s", "seq"], [
        Scan("views_before", "count", viewed, inclusive=False),
        Scan("first_s", "min", viewed, inclusive=False), Scan("last_s", "max", viewed, inclusive=False)])
    return traced.where("behavior = 'buy'").select(
        "seq", "user_id", "item_id", epoch_seconds("epoch_s").alias("bought_at"), "views_before",
        epoch_seconds("first_s").alias("first_view_at"), epoch_seconds("last_s").alias("last_view_at"))


VISITOR_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, behavior, epoch_s FROM behavior_log),
g AS (SELECT *, coalesce(epoch_s - lag(epoch_s) OVER w > 1800, true) AS opens
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
s AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY epoch_s, seq
                                              ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, session
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, behavior, epoch_s FROM behavior_log)
SELECT b.seq, b.user_id, b.item_id, make_timestamp(b.epoch_s * 1000000) AS bought_at,
       count(v.seq) AS views_before, make_timestamp(min(v.epoch_s) * 1000000) AS first_view_at,
       make_timestamp(max(v.epoch_s) * 1000000) AS last_view_at
FROM a AS b LEFT JOIN a AS v
  ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id
 AND (v.epoch_s < b.epoch_s OR (v.epoch_s = b.epoch_s AND v.seq < b.seq))
WHERE b.behavior = 'buy'
GROUP BY b.seq, b.user_id, b.item_id, b.epoch_s
"""
