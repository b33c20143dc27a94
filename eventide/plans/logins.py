"""Failed-login alerts: n failures in a row by one user within a time limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import once_per
from ..operators.patterns import match_sequence
from ..operators.running import Scan, ordered_scan
from ..session import use_utc
from ..sources.tables import read_table

FIELDS = ["user_id", "seq", "ip", "outcome", "ts"]


def is_fail(step: Column) -> Column:
    """Only the exact outcome ``fail`` is a failure."""
    return F.coalesce(step["outcome"] == "fail", F.lit(False))


def alerts_of(tried: DataFrame, n: int) -> DataFrame:
    """Alerts of matched attempts: the last login's fields and the first one's seq."""
    last = f"step{n - 1}"
    return (tried.where(F.col("status") == "matched")
            .select(F.col(f"{last}.user_id").alias("user_id"), F.col(f"{last}.seq").alias("seq"),
                    F.col("step0.seq").alias("first_seq"), F.col(f"{last}.ip").alias("ip"),
                    F.col(f"{last}.outcome").alias("outcome"), F.col(f"{last}.ts").alias("ts")))


def failure_alerts(logins: DataFrame, n: int = 3, within: str = "3 seconds") -> DataFrame:
    """One alert per ``n`` adjacent failures of a user spanning < ``within``.

    Adjacent means among all of the user's attempts ordered by time, then
    seq. Matches overlap.
    """
    return alerts_of(match_sequence(logins, "user_id", ["ts", "seq"], "ts", [is_fail] * n, within, FIELDS), n)


def login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return once_per(read_table(spark, base_dir, "login_events"), "seq")


def login_fail_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three failed logins in a row by one user within three seconds."""
    return failure_alerts(login_events(spark, base_dir))


def breach_alerts(logins: DataFrame) -> DataFrame:
    """Successful logins right after a run of failures that held a failed-login alert.

    A run is every failure of a user since the last attempt of any other outcome. It is
    aggregated, never gathered, so a run may have any length.
    """
    failed = F.coalesce(F.col("outcome") == "fail", F.lit(False))
    alerts = failure_alerts(logins).select("seq", F.lit(True).alias("alert"))
    runs = ordered_scan(logins, ["user_id"], ["ts", "seq"], [
        Scan("last_other", "max", F.when(~failed, F.struct("ts", "seq")), inclusive=False)])
    ended = runs.join(alerts, "seq", "left").groupBy("user_id", "last_other").agg(
        F.max(F.when(F.col("outcome") == "success", F.struct("seq", "ip", "ts"))).alias("login"),
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.col("ts"))).alias("first_fail_ts"),
        F.count("alert").alias("alerts"))
    return ended.where("alerts > 0 and login is not null").select(
        "user_id", "login.seq", "login.ip", "login.ts", "failures", "first_fail_ts")


def login_breach_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins that succeeded after a burst of failures: probably broken into."""
    return breach_alerts(login_events(spark, base_dir))


LOGIN_BREACH_ALERTS_SQL = """
WITH l AS (SELECT *, row_number() OVER w AS n, outcome IS NOT DISTINCT FROM 'fail' AS failed
           FROM (SELECT DISTINCT * FROM login_events)
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT a.user_id, a.seq, a.ip, a.ts, a.n,
             coalesce((SELECT max(b.n) FROM l AS b WHERE b.user_id = a.user_id AND b.n < a.n AND NOT b.failed), 0) AS other
      FROM l AS a WHERE a.outcome = 'success')
SELECT s.user_id, s.seq, s.ip, s.ts, s.n - s.other - 1 AS failures, f.ts AS first_fail_ts
FROM s JOIN l AS f ON f.user_id = s.user_id AND f.n = s.other + 1 AND f.n < s.n
WHERE EXISTS (SELECT 1 FROM l AS x JOIN l AS y ON y.user_id = x.user_id AND y.n = x.n + 2
              WHERE x.user_id = s.user_id AND x.n > s.other AND y.n < s.n AND y.ts - x.ts < INTERVAL 3 SECOND)
"""

LOGIN_FAIL_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM login_events),
s AS (SELECT *, lead(outcome, 1) OVER w AS o1, lead(outcome, 2) OVER w AS o2,
             lead(ts, 2) OVER w AS t2, lead(seq, 2) OVER w AS s2, lead(ip, 2) OVER w AS ip2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, s2 AS seq, seq AS first_seq, ip2 AS ip, o2 AS outcome, t2 AS ts
FROM s
WHERE outcome = 'fail' AND o1 = 'fail' AND o2 = 'fail' AND t2 - ts < INTERVAL 3 SECOND
"""
