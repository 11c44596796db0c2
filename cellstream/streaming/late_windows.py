"""Event-time windows on a live stream that are published on time and again for late calls.

A window is published once when the watermark passes its end, and once more for every late call that
still counts.  It stays open for late calls a while longer; calls later than that for all their windows
go to a side output.  The watermark moves with every single call, as it does in a replay, not once per
micro-batch, so results do not depend on how the calls were cut into batches.

Between batches only the open windows and the highest call time are kept, each in a folder per batch.
A batch reads the folders of the one before it, so running it again writes the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.functions.calls import success_only
from cellstream.functions.windows import floor_div
from cellstream.operators.lateness import watermark_offset
from cellstream.operators.windows import kept_in_windows
from cellstream.sources.tables import stream_table
from cellstream.streaming import sinks
from cellstream.streaming.jobs import run_available

ARRIVAL = ["arrival_time", "seq"]
KEYS = ["sid", "window_start"]


def publish_windows(spark: SparkSession, source: str, work: str, value: Column, counts: bool, wanted: Column, size: int, slide: int,
                    delay: int, allowed: int, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Publications of every station's windows and the calls too late for all of theirs.

    A publication has ``sid``, ``window_start``, ``window_end``, ``value`` and ``late_seq``, the number of the late call
    that caused it (null for the first).  ``value`` is the sum of the given column over the window's calls so far if
    ``counts`` is set, else its maximum, and a late call that does not change it publishes nothing.  Only ``wanted``
    calls enter windows; all of them move the watermark.  Windows still open when the input ends are returned as
    published.  Calls are taken in the order of arrival; a file may hold them in any order."""
    p = {k: os.path.join(work, k) for k in ("checkpoint", "published", "late", "open", "seen")}
    closes, expires = watermark_offset(size, delay), watermark_offset(size, delay, allowed)
    total = F.sum if counts else F.max

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        top = batch.agg(F.max("call_time")).first()[0]
        before = spark.read.parquet(sinks.batch_folder(p["seen"], batch_id - 1)).first()["call_time"] if batch_id else None
        now = max((t for t in (before, top) if t is not None), default=None)

        def passed(seen: int | None, offset: int) -> Column:
            return F.lit(False) if seen is None else F.lit(seen) >= F.col("window_start") + F.lit(offset)

        rows = batch.select("sid", "call_time", *ARRIVAL, wanted.alias("wanted"), value.alias("value"))
        flagged = kept_in_windows(rows, batch, "call_time", ARRIVAL, size, slide, {"late": closes, "too_late": expires})
        flagged = flagged.withColumns({"late": F.col("late") | passed(before, closes), "too_late": F.col("too_late") | passed(before, expires)}).persist()
        # A call's last window closes last, so a call too late for that one is too late for all.
        missed = flagged.where(F.col("too_late") & (F.col("k") == floor_div(F.col("call_time"), slide)))
        sinks.write_batch(missed.select("seq", "sid", "call_time", "arrival_time"), p["late"], batch_id)

        accepted = flagged.where(F.col("wanted") & ~F.col("too_late"))
        known = accepted.where(~F.col("late")).select(*KEYS, "value")
        if batch_id:
            known = known.unionByName(spark.read.parquet(sinks.batch_folder(p["open"], batch_id - 1)))
        known = known.groupBy(*KEYS).agg(total("value").alias("value"))
        first = known.where(passed(now, closes) & ~passed(before, closes)).withColumn("late_seq", F.lit(None).cast("long"))

        # What a window held when its first late call of this batch came is final but for late calls.
        so_far = total("value").over(Window.partitionBy(*KEYS).orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, 0))
        again = accepted.where("late").withColumn("so_far", so_far).join(known.withColumnRenamed("value", "base"), KEYS, "left")
        updated = F.coalesce("base", F.lit(0)) + F.col("so_far") if counts else F.greatest("base", "so_far")
        again = again.withColumn("updated", updated)
        again = (again if counts else again.where("updated = value")).select(*KEYS, F.col("updated").alias("value"), F.col("seq").alias("late_seq"))
        sinks.write_batch(first.unionByName(again).withColumn("window_end", F.col("window_start") + F.lit(size)), p["published"], batch_id)

        held = known.unionByName(accepted.where("late").select(*KEYS, "value")).groupBy(*KEYS).agg(total("value").alias("value"))
        sinks.write_batch(held.where(~passed(now, expires)), p["open"], batch_id)
        sinks.write_batch(spark.createDataFrame([(now,)], "call_time long"), p["seen"], batch_id)
        flagged.unpersist()
        batch.unpersist()

    run_available(stream_table(spark, source, "call_log", files_per_batch), p["checkpoint"], write, output_mode="append")
    columns = [*KEYS, "window_end", "value", "late_seq"]
    last = spark.read.parquet(p["seen"]).agg(F.max(sinks.BATCH), F.max("call_time")).first()
    pending = spark.read.parquet(sinks.batch_folder(p["open"], last[0])).where(F.lit(last[1]) < F.col("window_start") + F.lit(closes))
    pending = pending.withColumns({"window_end": F.col("window_start") + F.lit(size), "late_seq": F.lit(None).cast("long")})
    return sinks.all_batches(spark, p["published"]).select(columns).unionByName(pending.select(columns)), sinks.all_batches(spark, p["late"]).drop(sinks.BATCH)


def call_count_updates(spark: SparkSession, source: str, work: str, size: int = 10_000, slide: int = 5000, delay: int = 2000,
                       allowed: int = 5000, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Calls per station and sliding window, published on time and again for every late call that still
    counts; and the calls too late for all their windows."""
    found, late = publish_windows(spark, source, work, F.lit(1).cast("long"), True, F.lit(True), size, slide, delay, allowed, files_per_batch)
    return found.select(*KEYS, "window_end", F.col("value").alias("call_count"), "late_seq"), late


def longest_call_updates(spark: SparkSession, source: str, work: str, size: int = 10_000, delay: int = 5000, allowed: int = 5000,
                         files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Longest successful call per station and tumbling window (a tie goes to the later arrival), published
    again whenever a late call takes its place; and the calls that came too late."""
    call = F.struct("duration", *ARRIVAL, "call_out", "call_in", "call_time")
    wanted = F.coalesce(success_only() & F.col("duration").isNotNull(), F.lit(False))
    found, late = publish_windows(spark, source, work, call, False, wanted, size, size, delay, allowed, files_per_batch)
    return found.select(*KEYS, "window_end", *(f"value.{c}" for c in ("seq", "arrival_time", "call_out", "call_in", "call_time", "duration")), "late_seq"), late


def longest_calls(updates: DataFrame) -> DataFrame:
    """The last publication of every window."""
    winner = ["seq", "call_out", "call_in", "call_time", "duration"]
    best = updates.groupBy(*KEYS, "window_end").agg(F.max(F.struct("duration", "arrival_time", "seq", "call_out", "call_in", "call_time")).alias("best"))
    return best.select(*KEYS, "window_end", *(f"best.{c}" for c in winner))


LATE_WINDOW_UPDATES_SQL = """
WITH a AS (SELECT *, max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log),
b AS (SELECT a.*, (call_time // 5000 - i) * 5000 AS ws, coalesce(mx - 2000 >= ws + 9999, false) AS late
  FROM a, (VALUES (0), (1)) v(i) WHERE mx IS NULL OR mx - 2000 < ws + 9999 + 5000),
c AS (SELECT *, count(*) OVER (PARTITION BY sid, ws ORDER BY late, arrival_time, seq ROWS UNBOUNDED PRECEDING) AS n FROM b)
SELECT sid, ws AS window_start, ws + 10000 AS window_end, max(n) AS call_count, CASE WHEN late THEN seq END AS late_seq
FROM c GROUP BY sid, ws, late, CASE WHEN late THEN n END, CASE WHEN late THEN seq END
"""
