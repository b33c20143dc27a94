"""Web-server access log jobs: parsing, hot pages, late lines, client counts.

Lines look like ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL`` and are
split on single spaces, keeping empty fields. Replayed deliveries share a
``seq`` and are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import duration_us, parse_log_time
from ..operators.dedupe import once_per
from ..operators.lateness import with_max_seen
from ..operators.topk import sliding_top_n
from ..operators.windows import window_end_of
from ..session import use_utc
from ..sources.tables import read_table

PAGE_WINDOW = "10 minutes"
PAGE_SLIDE = "1 minute"
DISORDER = "1 second"
LATENESS = "60 seconds"


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Split each line into typed request fields and a rejection ``reason``.

    A line is good with at least seven fields, a non-empty address (field 0)
    and method (field 5) and a strict time in field 3, read as UTC. Fields 2,
    4 and beyond 6 are ignored; values are kept verbatim.
    """
    f = F.split(F.col("line"), " ", -1)
    ts = parse_log_time(F.get(f, 3))
    parsed = lines.select(
        "seq", "line",
        F.get(f, 0).alias("ip"), F.get(f, 1).alias("user_id"), ts.alias("ts"),
        F.get(f, 5).alias("method"), F.get(f, 6).alias("url"),
        F.size(f).alias("_n"))
    reason = (F.when(F.col("_n") < 7, F.lit("too_few_fields"))
               .when(F.col("ip") == "", F.lit("empty_address"))
               .when(F.col("method") == "", F.lit("empty_method"))
               .when(F.col("ts").isNull(), F.lit("bad_time")))
    return parsed.withColumn("reason", reason).drop("_n")


def access_lines_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_access_lines(once_per(read_table(spark, base_dir, "access_lines"), "seq"))


def parse_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests of every good line."""
    checked = access_lines_checked(spark, base_dir)
    return (checked.where(F.col("reason").isNull())
            .select("seq", "ip", "user_id", "ts", "method", "url"))


def access_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason."""
    checked = access_lines_checked(spark, base_dir)
    return checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def write_parsed_access_log(spark: SparkSession, base_dir: str, requests_path: str,
                            quarantine_path: str) -> None:
    """Write parsed requests and the quarantine from one pass."""
    checked = access_lines_checked(spark, base_dir).persist()
    try:
        (checked.where(F.col("reason").isNull())
         .select("seq", "ip", "user_id", "ts", "method", "url")
         .write.mode("errorifexists").parquet(requests_path))
        (checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
         .write.mode("errorifexists").parquet(quarantine_path))
    finally:
        checked.unpersist()


def hot_pages(requests: DataFrame, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
              n: int = 5, method: str | None = "GET") -> DataFrame:
    """The ``n`` most requested urls per sliding window (method compared exactly)."""
    if method is not None:
        requests = requests.where(F.col("method") == method)
    return sliding_top_n(requests.select("url", "ts"), "url", "ts", size, slide, n)


def hot_pages_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five GET urls per ten-minute window sliding by a minute."""
    return hot_pages(parse_access_log(spark, base_dir))


def late_requests(requests: DataFrame, size: str = PAGE_WINDOW, slide: str = PAGE_SLIDE,
                  delay: str = DISORDER, lateness: str = LATENESS) -> DataFrame:
    """Requests that arrive after every window holding them closed for good.

    The last window holding a row ends at the row's slide-aligned start plus
    the window size; it closes for good once earlier arrivals carry a time
    at or past that end plus disorder plus lateness.
    """
    slide_us = duration_us(slide)
    size_us = duration_us(size)
    limit_us = duration_us(delay) + duration_us(lateness)
    seen = with_max_seen(requests.select("seq", "ts", "url"), "ts")
    t = F.unix_micros("ts")
    last_end = t - F.pmod(t, F.lit(slide_us)) + F.lit(size_us)
    too_late = F.unix_micros("max_seen") >= last_end + F.lit(limit_us)
    return seen.where(too_late).select("seq", "ts", "url", "max_seen")


def access_late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of requests too late for all their windows."""
    return late_requests(parse_access_log(spark, base_dir))


def unique_ips_hourly(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Requests and distinct client addresses per tumbling hour."""
    req = parse_access_log(spark, base_dir)
    return (req.groupBy(window_end_of("ts", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("ip").alias("unique_ips")))


# --- independent SQL of the same results (DuckDB, raw tables by name) --------

PARSED_ACCESS_SQL = r"""
WITH l AS (SELECT DISTINCT seq, line FROM access_lines),
f AS (SELECT seq, line, string_split(line, ' ') AS p FROM l),
t AS (SELECT seq, line, p,
             CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS ts
      FROM f)
SELECT seq, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url
FROM t
WHERE len(p) >= 7 AND p[1] <> '' AND p[6] <> '' AND ts IS NOT NULL
"""

HOT_PAGES_TOP5_SQL = f"""
WITH r AS ({PARSED_ACCESS_SQL}),
c AS (SELECT epoch(ts)::BIGINT // 60 + i AS end_m, url, count(*) AS cnt
      FROM r, range(1, 11) AS w(i) WHERE method = 'GET' GROUP BY ALL)
SELECT make_timestamp(end_m * 60000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_m ORDER BY cnt DESC, url) AS INTEGER) AS rnk,
       url, cnt
FROM c QUALIFY rnk <= 5
"""

ACCESS_LATE_LINES_SQL = f"""
WITH r AS ({PARSED_ACCESS_SQL}),
m AS (SELECT seq, ts, url,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
      FROM r)
SELECT seq, ts, url, max_seen FROM m
WHERE max_seen >= date_trunc('minute', ts) + INTERVAL 10 MINUTE + INTERVAL 61 SECOND
"""

UNIQUE_IPS_HOURLY_SQL = f"""
WITH r AS ({PARSED_ACCESS_SQL})
SELECT make_timestamp((epoch(ts)::BIGINT // 3600 + 1) * 3600000000) AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS unique_ips
FROM r GROUP BY ALL
"""
