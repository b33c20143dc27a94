"""Running values, count windows and open batches, kept current while a feed arrives.

Every job takes a stream in arrival order and a work folder, which holds its checkpoint, its
state (see :mod:`eventide.streaming.carried`) and its output, one folder per micro-batch.
Results don't depend on how the feed is cut into micro-batches. Rows that turn up in a later
micro-batch than rows with a larger seq count as arriving then; none is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import slot_hash
from ..functions.times import duration_us, epoch_seconds
from ..operators.running import Scan, ordered_scan
from ..operators.windows import window_end_of
from ..plans.messages import MESSAGE_ORDER
from ..plans.sensors import DELAY, LATENESS, WINDOW, changelog_rows, changelog_scans, classify_readings
from .carried import CarriedTable, NewestTime, continued_scan, run_batches, with_carried
from .common import once_per_arrival, read_batches, write_batch


def results(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """Everything that a job has put out so far."""
    return read_batches(spark, f"{work}/out", T.StructType.fromDDL(schema))


# --- running values ---------------------------------------------------------------

RUNNING_MAX = "seq long, id string, first_epoch_s long, max_epoch_s long, epoch_s long, max_temp double"


def running_max_stream(readings: DataFrame, work: str) -> None:
    """One update per reading: its sensor's largest temperature so far, the time of the
    reading that holds it (the earliest of equal ones), of the first and of this one."""
    best = F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq"), F.col("epoch_s").alias("e"))
    scans = [Scan("first", "min", F.struct("seq", "epoch_s")),
             Scan("best", "max", F.when(F.col("temperature").isNotNull(), best))]
    state = CarriedTable(readings.sparkSession, f"{work}/sensors", ["id"],
                         "id string, first struct<seq: long, epoch_s: long>, best struct<t: double, neg_seq: long, e: long>")

    def step(batch: DataFrame, batch_id: int) -> None:
        run = continued_scan(batch, ["id"], ["seq"], scans, state, batch_id)
        write_batch(run.select("seq", "id", F.col("first.epoch_s").alias("first_epoch_s"), F.col("best.e").alias("max_epoch_s"),
                               "epoch_s", F.col("best.t").alias("max_temp")), f"{work}/out", batch_id)

    run_batches(once_per_arrival(readings.select("seq", "id", "epoch_s", "temperature")), step, f"{work}/checkpoint")


CHANGELOG = "seq long, is_add boolean, id string, cnt long, avg_temp double"


def count_avg_changelog_stream(readings: DataFrame, work: str) -> None:
    """Append every change of a sensor's count and mean: the old result is withdrawn and the
    new one added. Adding up the changes gives the current table at any time."""
    state = CarriedTable(readings.sparkSession, f"{work}/sensors", ["id"], "id string, cnt long, _s decimal(38,18), _c long, _ps decimal(38,18), _pc long")

    def step(batch: DataFrame, batch_id: int) -> None:
        run = continued_scan(batch, ["id"], ["seq"], changelog_scans(), state, batch_id)
        write_batch(changelog_rows(run), f"{work}/out", batch_id)

    run_batches(once_per_arrival(readings.select("seq", "id", "temperature")), step, f"{work}/checkpoint")


def folded_changelog(changes: DataFrame) -> DataFrame:
    """The table that a changelog leads to: rows added more often than they were retracted."""
    weight = F.when(F.col("is_add"), 1).otherwise(-1)
    return changes.groupBy("id", "cnt", "avg_temp").agg(F.sum(weight).alias("_n")).where("_n > 0").drop("_n")


# --- count windows and batches --------------------------------------------------------

COUNT_WINDOWS = "id string, seq long, avg_temp double"
#: Readings of a sensor that one task takes in order.
_STRETCH = 100_000


def count_window_avg_stream(readings: DataFrame, work: str, size: int = 10, slide: int = 2) -> None:
    """On every ``slide``-th reading of a sensor, the mean temperature of its last ``size``.

    The state has each sensor's number of readings and its last ``size - 1``. A sensor's
    readings are cut into stretches that each get the few readings before them too, so a busy
    sensor's windows spread over tasks and hardly any reading is sent twice."""
    spark = readings.sparkSession
    counts = CarriedTable(spark, f"{work}/counts", ["id"], "id string, n long")
    last = CarriedTable(spark, f"{work}/last", ["id"], "id string, rows array<struct<n: long, temperature: double>>")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = continued_scan(batch, ["id"], ["seq"], [Scan("n", "count")], counts, batch_id).persist()
        try:
            touched = counts.before(batch_id + 1).join(rows.select("id").distinct(), "id").withColumnRenamed("n", "total")
            kept = last.before(batch_id).join(touched.select("id"), "id").select("id", F.inline("rows"))
            known = rows.select("id", "n", "temperature", "seq").unionByName(kept, allowMissingColumns=True)
            stretch, needed_until = (F.floor((F.col("n") + more) / _STRETCH) for more in (0, size - 1))
            dealt = known.withColumn("stretch", F.explode(F.sequence(stretch, needed_until)))
            in_order = Window.partitionBy("id", "stretch").orderBy("n")
            out = dealt.withColumn("avg_temp", F.avg("temperature").over(in_order.rowsBetween(1 - size, 0))).where(
                (F.col("stretch") == stretch) & (F.col("n") % slide == 0) & F.col("seq").isNotNull())
            write_batch(out.select("id", "seq", "avg_temp"), f"{work}/out", batch_id)
            recent = known.join(touched, "id").where(F.col("n") > F.col("total") - (size - 1))
            last.write(recent.groupBy("id").agg(F.collect_list(F.struct("n", "temperature")).alias("rows")), batch_id)
        finally:
            rows.unpersist()

    valued = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "temperature")
    run_batches(once_per_arrival(valued), step, f"{work}/checkpoint")


MESSAGE_BATCHES = "window_end timestamp, batch_no int, n_rows int, values array<string>"


def _open_batches(spark: SparkSession, work: str) -> CarriedTable:
    return CarriedTable(spark, f"{work}/open", ["window_end"],
                        "window_end timestamp, full long, waiting array<struct<ts: timestamp, partition: int, offset: long, value: string>>")


def message_batches_stream(messages: DataFrame, work: str, size: str = "20 seconds", n: int = 19) -> None:
    """Cut each window of ``size`` into batches of ``n`` messages, each put out once it is full.

    The state has each window's messages that still wait for a full batch, fewer than ``n``.
    A message is never late, so a window's last batch stays open for more; see
    :func:`message_batches`."""
    open_ = _open_batches(messages.sparkSession, work)

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("window_end", window_end_of("ts", size))
        totals = with_carried(fresh.groupBy("window_end").agg(F.count("*").alias("fresh")), open_.before(batch_id), ["window_end"])
        waiting = F.coalesce(F.size("_carried.waiting"), F.lit(0))
        totals = totals.select("window_end", F.coalesce("_carried.full", F.lit(0)).alias("full"), "_carried.waiting",
                               F.floor((F.col("fresh") + F.greatest(waiting, F.lit(0))) / n).alias("more")).persist()
        rows = fresh.select("window_end", *MESSAGE_ORDER, "value").unionByName(totals.select("window_end", F.inline("waiting")))
        numbered = ordered_scan(rows, ["window_end"], MESSAGE_ORDER, [Scan("rank", "count")]).join(
            totals.drop("waiting"), "window_end").withColumn("place", F.floor((F.col("rank") - 1) / n)).persist()
        try:
            message = F.struct(*MESSAGE_ORDER, "value")
            done = numbered.where("place < more").groupBy("window_end", (F.col("full") + F.col("place") + 1).cast("int").alias("batch_no")).agg(
                F.count("*").cast("int").alias("n_rows"), F.array_sort(F.collect_list(message)).alias("messages"))
            write_batch(done.select("window_end", "batch_no", "n_rows", F.col("messages.value").alias("values")), f"{work}/out", batch_id)
            left = F.collect_list(F.when(F.col("place") >= F.col("more"), message))
            open_.write(numbered.groupBy("window_end").agg(F.max(F.col("full") + F.col("more")).alias("full"), left.alias("waiting")), batch_id)
        finally:
            numbered.unpersist()
            totals.unpersist()

    run_batches(messages.dropDuplicates(["partition", "offset"]).select(*MESSAGE_ORDER, "value"), step, f"{work}/checkpoint")


def message_batches(spark: SparkSession, work: str) -> DataFrame:
    """All full batches so far, and each window's last one as it stands."""
    left = _open_batches(spark, work).before().where(F.size("waiting") > 0)
    return results(spark, work, MESSAGE_BATCHES).unionByName(left.select(
        "window_end", (F.col("full") + 1).cast("int").alias("batch_no"), F.size("waiting").alias("n_rows"),
        F.array_sort("waiting")["value"].alias("values")))


# --- windows judged by what arrived before ------------------------------------------------

WINDOW_UPDATES = "id string, window_end timestamp, emission int, seq long, epoch_s long, temperature double"


class LateUpdates:
    """The coldest reading per sensor and window, put out when the window fires and again for
    each late reading that is still accepted.

    The state has the windows' coldest readings; a window leaves it once the allowed lateness
    has passed. Readings that come too late go to the folder ``too_late``."""

    def __init__(self, spark: SparkSession, work: str, size: str = WINDOW, delay: str = DELAY, lateness: str = LATENESS):
        self.spark, self.work, self.size, self.delay, self.lateness = spark, work, size, delay, lateness
        self.newest = NewestTime(spark, work)
        coldest = "struct<temperature: double, seq: long, epoch_s: long>"
        self.windows = CarriedTable(spark, f"{work}/windows", ["id", "window_end"],
                                    f"id string, window_end timestamp, first {coldest}, best {coldest}, emission long")

    def _passed(self, time_us: int, wait: str) -> Column:
        """Whether a window's end and a wait after it have passed."""
        return F.unix_micros("window_end") + duration_us(wait) <= F.lit(time_us)

    def _first_emissions(self, windows: DataFrame) -> DataFrame:
        return windows.where("first is not null").select("id", "window_end", F.lit(0).alias("emission"), "first.seq", "first.epoch_s", "first.temperature")

    def step(self, batch: DataFrame, batch_id: int) -> None:
        before, after = self.newest.advance(batch, F.col("epoch_s") * 1_000_000, batch_id)
        seen = None if before is None else F.timestamp_micros(F.lit(before))
        classes = classify_readings(batch, self.size, self.delay, self.lateness, seen).persist()
        try:
            write_batch(classes.where("lateness = 'too_late'").select("seq", "id", "epoch_s", "temperature", "window_end"), f"{self.work}/too_late", batch_id)
            row = F.struct("temperature", "seq", "epoch_s")
            scans = [Scan("first", "min", F.when(F.col("lateness") == "on_time", row)), Scan("best", "min", row),
                     Scan("emission", "count", F.when(F.col("lateness") == "late", F.lit(1)))]
            accepted = classes.where("lateness != 'too_late' and temperature is not null")
            wait = duration_us(self.delay) + duration_us(self.lateness)
            # Windows that fire with this batch are still read below; earlier ones may go.
            needed = None if before is None else ~self._passed(before, wait)
            run = continued_scan(accepted, ["id", "window_end"], ["seq"], scans, self.windows, batch_id, needed)
            late = run.where("lateness = 'late'").select("id", "window_end", F.col("emission").cast("int"), "best.seq", "best.epoch_s", "best.temperature")
            # On-time readings of a window all come before its late ones, so its first
            # emission is known once the watermark has passed the window's end.
            fired = self.windows.before(batch_id + 1).where(self._passed(after, self.delay))
            if before is not None:
                fired = fired.where(~self._passed(before, self.delay))
            write_batch(late.unionByName(self._first_emissions(fired)), f"{self.work}/out", batch_id)
        finally:
            classes.unpersist()

    def run(self, readings: DataFrame) -> None:
        run_batches(once_per_arrival(readings.select("seq", "id", "epoch_s", "temperature")), self.step, f"{self.work}/checkpoint")

    def result(self) -> DataFrame:
        """All emissions so far, and those of windows that fire when no more input comes."""
        newest = self.newest.before()
        waiting = self.windows.before()
        if newest is not None:
            waiting = waiting.where(~self._passed(newest, self.delay))
        return results(self.spark, self.work, WINDOW_UPDATES).unionByName(self._first_emissions(waiting))


VISITOR_COUNTS = "window_end timestamp, seq long, uv_so_far long"


def running_visitors_stream(behavior: DataFrame, work: str, size: str = "1 hour", seed: int = 61, bits: int = 29) -> None:
    """A new visitor count for each page view that sets a slot its hour didn't have yet.

    Views are left out once any earlier row has reached their hour's end. The state has the
    slots and counts of open hours only."""
    spark = behavior.sparkSession
    newest = NewestTime(spark, work)
    slots = CarriedTable(spark, f"{work}/slots", ["window_end", "slot"], "window_end timestamp, slot long, seq long")
    counts = CarriedTable(spark, f"{work}/counts", ["window_end"], "window_end timestamp, uv_so_far long")

    def step(batch: DataFrame, batch_id: int) -> None:
        before, after = newest.advance(batch, F.col("epoch_s") * 1_000_000, batch_id)
        placed = batch.withColumn("window_end", window_end_of(epoch_seconds("epoch_s"), size))
        # An hour closes when the first row of any later one arrives, so it's enough to look at hours.
        later = Window.orderBy("window_end").rowsBetween(1, Window.unboundedFollowing)
        closed = placed.groupBy("window_end").agg(F.min("seq").alias("opened")).select(
            "window_end", F.min("opened").over(later).alias("closed"))
        views = placed.where("behavior = 'pv'")
        if before is not None:
            views = views.where(F.col("window_end") > F.timestamp_micros(F.lit(before)))
        first = views.groupBy("window_end", slot_hash("user_id", seed, bits).alias("slot")).agg(F.min("seq").alias("seq")).join(
            closed, "window_end").where("closed is null or seq < closed").drop("closed")
        open_ = F.col("window_end") > F.timestamp_micros(F.lit(after))
        fresh = first.join(slots.before(batch_id).select("window_end", "slot"), ["window_end", "slot"], "left_anti").persist()
        try:
            slots.write(fresh, batch_id, open_)
            run = continued_scan(fresh, ["window_end"], ["seq"], [Scan("uv_so_far", "count")], counts, batch_id, open_)
            write_batch(run.select("window_end", "seq", "uv_so_far"), f"{work}/out", batch_id)
        finally:
            fresh.unpersist()

    run_batches(once_per_arrival(behavior.select("seq", "user_id", "behavior", "epoch_s")), step, f"{work}/checkpoint")


# --- independent SQL of the same results (DuckDB, raw tables by name) --------------------

RUNNING_MAX_SQL = """
WITH r AS (SELECT DISTINCT seq, id, epoch_s, temperature FROM sensor_readings),
b AS (SELECT *, first_value(epoch_s) OVER w AS first_epoch_s, max(temperature) OVER w AS max_temp,
             max(CASE WHEN temperature IS NOT NULL THEN struct_pack(t := temperature, ns := -seq, e := epoch_s) END) OVER w AS best
      FROM r WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, first_epoch_s, best.e AS max_epoch_s, epoch_s, max_temp FROM b
"""

RUNNING_VISITORS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM behavior_log),
m AS (SELECT *, (epoch_s // 3600 + 1) * 3600 AS end_s,
             max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM r),
f AS (SELECT end_s, list_reduce(str_split(CAST(user_id AS VARCHAR), ''), lambda h, c: (h * 61 + ascii(c)) % 536870912, 0::BIGINT) AS slot,
             min(seq) AS seq
      FROM m WHERE behavior = 'pv' AND (m IS NULL OR m < end_s) GROUP BY ALL)
SELECT make_timestamp(end_s * 1000000) AS window_end, seq, row_number() OVER (PARTITION BY end_s ORDER BY seq) AS uv_so_far FROM f
"""
