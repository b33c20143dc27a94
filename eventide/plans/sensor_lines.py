"""Raw sensor CSV lines: parsing with a quarantine, and the relay's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import sensor_record_text
from ..operators.dedupe import once_per
from ..session import use_utc
from ..sources.tables import read_table

# Field 1: optional minus and digits. Field 2: a decimal number with optional
# sign, point and exponent. No white space is allowed inside either.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Typed readings plus a rejection ``reason`` (null for good lines)."""
    f = F.split(F.col("line"), ",", -1)
    f0, f1, f2 = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    epoch = f1.try_cast("long")
    temp = f2.try_cast("double")
    parsed = lines.select("seq", "line", f0.alias("id"), epoch.alias("epoch_s"),
                          temp.alias("temperature"), F.size(f).alias("_n"),
                          f1.rlike(INTEGER_TEXT).alias("_int_ok"),
                          f2.rlike(DECIMAL_TEXT).alias("_dec_ok"))
    reason = (F.when(F.col("_n") < 3, F.lit("too_few_fields"))
               .when(F.col("id") == "", F.lit("empty_id"))
               .when(~F.col("_int_ok") | F.col("epoch_s").isNull(), F.lit("bad_time"))
               .when(~F.col("_dec_ok") | F.col("temperature").isNull(), F.lit("bad_temperature")))
    return parsed.withColumn("reason", reason).drop("_n", "_int_ok", "_dec_ok")


def sensor_lines_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_reading_lines(once_per(read_table(spark, base_dir, "sensor_lines"), "seq"))


def parse_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good readings: seq, id (verbatim), epoch_s, temperature."""
    checked = sensor_lines_checked(spark, base_dir)
    return checked.where(F.col("reason").isNull()).select("seq", "id", "epoch_s", "temperature")


def sensor_lines_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = sensor_lines_checked(spark, base_dir)
    return checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def write_parsed_sensor_lines(spark: SparkSession, base_dir: str, readings_path: str,
                              quarantine_path: str) -> None:
    """Write good readings and the quarantine from one pass."""
    checked = sensor_lines_checked(spark, base_dir).persist()
    try:
        (checked.where(F.col("reason").isNull()).select("seq", "id", "epoch_s", "temperature")
         .write.mode("errorifexists").parquet(readings_path))
        (checked.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
         .write.mode("errorifexists").parquet(quarantine_path))
    finally:
        checked.unpersist()


def sensor_relay_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good readings rendered as record text messages (unkeyed), with seq."""
    good = parse_sensor_lines(spark, base_dir)
    return good.select("seq", F.lit(None).cast("string").alias("key"),
                       sensor_record_text("id", "epoch_s", "temperature").alias("value"))


def sensor_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings and parsed sensor lines merged into one feed."""
    from .sensors import readings

    typed = readings(spark, base_dir).select(
        F.lit("readings").alias("source"), "seq", "id", "epoch_s", "temperature")
    parsed = parse_sensor_lines(spark, base_dir).select(
        F.lit("lines").alias("source"), "seq", "id", "epoch_s", "temperature")
    return typed.unionByName(parsed)


PARSED_SENSOR_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT seq, line FROM sensor_lines),
f AS (SELECT seq, string_split(line, ',') AS p FROM l)
SELECT seq, p[1] AS id, CAST(p[2] AS BIGINT) AS epoch_s, CAST(p[3] AS DOUBLE) AS temperature
FROM f
WHERE len(p) >= 3 AND p[1] <> ''
  AND regexp_full_match(p[2], '-?[0-9]+')
  AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

SENSOR_RELAY_SQL = f"""
SELECT seq, CAST(NULL AS VARCHAR) AS key,
       'SensorReading{{id=''' || id || ''', timestamp=' || epoch_s || ', temperature='
       || CAST(temperature AS VARCHAR) || '}}' AS value
FROM ({PARSED_SENSOR_LINES_SQL})
"""

SENSOR_UNION_SQL = f"""
SELECT 'readings' AS source, seq, id, epoch_s, temperature
FROM (SELECT DISTINCT * FROM sensor_readings)
UNION ALL
SELECT 'lines' AS source, seq, id, epoch_s, temperature FROM ({PARSED_SENSOR_LINES_SQL})
"""
