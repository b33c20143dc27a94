"""Rising temperatures as a keyed stream.

Each sensor's state lives in ``applyInPandasWithState``. Readings are folded in arrival
order, and an open run fires by timer once the watermark (largest event time seen minus the
allowed disorder) passes its deadline. When a bounded replay ends, :func:`flush_rising`
reads the runs still open from the state store (Spark's state data source) and finishes
them with the same fold, as the end of input would.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.times import duration_us
from .common import run_available



def _clock():
    """Watermark and timer helpers, built per job so workers need no import."""
    end = float("inf")

    def wm_us(state: GroupState) -> float:
        wm = state.getCurrentWatermarkMs()
        return wm * 1000 if wm and wm > 0 else -end

    def next_timeout(state: GroupState, at_us: float | None) -> None:
        if at_us is not None and at_us != end:
            state.setTimeoutTimestamp(int(at_us // 1000) + 1)

    return wm_us, next_timeout


# --- rising temperatures ---------------------------------------------------------------

RISING_STATE = T.StructType([
    T.StructField("prev_seq", T.LongType()), T.StructField("prev_t", T.DoubleType()),
    T.StructField("open", T.BooleanType()), T.StructField("s_seq", T.LongType()),
    T.StructField("s_ep", T.LongType()), T.StructField("dl", T.LongType())])
RISING_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("run_start_seq", T.LongType()),
    T.StructField("run_start_epoch_s", T.LongType()), T.StructField("alert_epoch_s", T.LongType())])


def _rising_step(duration: int):
    wm_us, next_timeout = _clock()
    columns = RISING_OUT.fieldNames()

    def fold(sid: str, st: list, rows) -> list:
        prev_seq, prev_t, is_open, s_seq, s_ep, dl = st
        out = []
        for seq, ep, t in rows:
            if prev_seq is not None:
                if is_open and ep >= dl:
                    out.append((sid, s_seq, s_ep, dl))
                    is_open = False
                if t > prev_t:
                    if not is_open:
                        is_open, s_seq, s_ep, dl = True, seq, ep, ep + duration
                else:
                    is_open = False
            prev_seq, prev_t = seq, t
        st[:] = [prev_seq, prev_t, is_open, s_seq, s_ep, dl]
        return out

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState):
        st = list(state.get) if state.exists else [None, None, False, None, None, None]
        out = []
        if state.hasTimedOut:
            if st[2]:
                out.append((key[0], st[3], st[4], st[5]))
                st[2] = False
        else:
            rows = []
            for pdf in batches:
                rows += zip(pdf["seq"].tolist(), pdf["epoch_s"].tolist(),
                            pdf["temperature"].tolist())
            rows.sort()
            if st[0] is not None:
                rows = [r for r in rows if r[0] > st[0]]
            out = fold(key[0], st, rows)
        if st[2] and st[5] * 1_000_000 <= wm_us(state):
            out.append((key[0], st[3], st[4], st[5]))
            st[2] = False
        state.update(tuple(st))
        if st[2]:
            next_timeout(state, st[5] * 1_000_000 - 1000)
        if out:
            yield pd.DataFrame(out, columns=columns)
    return step


def rising_alert_stream(readings: DataFrame, sink_path: str, checkpoint: str,
                        duration: int = 10, disorder: str = "10 minutes",
                        idle_batches: bool = True) -> None:
    """Rising alerts; an open run fires when a reading reaches its deadline or
    by timer once the watermark passes it."""
    rows = (readings.where(F.col("temperature").isNotNull())
            .withColumn("ts", F.timestamp_seconds("epoch_s"))
            .withWatermark("ts", disorder).dropDuplicatesWithinWatermark(["seq"])
            .select("id", "seq", "epoch_s", "temperature", "ts"))
    out = rows.groupBy("id").applyInPandasWithState(
        _rising_step(duration), RISING_OUT, RISING_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    run_available(out.writeStream.format("parquet").option("path", sink_path)
                  .outputMode("append"), checkpoint, spark=readings.sparkSession,
                  idle_batches=idle_batches)


def flush_rising(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Runs still open at the end of input alert at their deadline."""
    state = read_state(spark, checkpoint)
    return state.where("value.groupState.open").select(
        F.col("key.id").alias("id"), F.col("value.groupState.s_seq").alias("run_start_seq"),
        F.col("value.groupState.s_ep").alias("run_start_epoch_s"),
        F.col("value.groupState.dl").alias("alert_epoch_s"))


def rising_alerts_result(spark: SparkSession, sink_path: str, checkpoint: str) -> DataFrame:
    sink = spark.read.schema(RISING_OUT).parquet(sink_path)
    return sink.unionByName(flush_rising(spark, checkpoint))


# --- state access ------------------------------------------------------------------------

def read_state(spark: SparkSession, checkpoint: str,
               match: Callable[[str], bool] = lambda name: "WithState" in name
               ) -> DataFrame:
    """The latest committed state of the job's per-key stateful operator."""
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    ops = [r["operatorId"] for r in meta if match(r["operatorName"])]
    if not ops:
        raise RuntimeError(f"no keyed state operator in {checkpoint}: "
                           f"{[r['operatorName'] for r in meta]}")
    return spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
