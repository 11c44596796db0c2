"""Windowed call statistics on event time (under a replayed watermark) and on processing time.

Event-time jobs replay the watermark over the recorded arrival order ``(arrival_time, seq)``: every
row, of any outcome, moves the watermark, and a row only counts in windows that no earlier arrival
had closed.  Processing-time jobs window on ``arrival_time``, recorded when the row arrived, so a
replay gives the same windows and nothing is late.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.calls import success_only
from cellstream.functions.windows import floor_div
from cellstream.operators import lateness
from cellstream.operators.windows import (WINDOW_COLS, arrival_window_count, event_window_agg,
                                          kept_in_windows, longest_record, unpack_longest)
from cellstream.plans.calls import ARRIVAL, calls
from cellstream.session import scratch_path

WINNER = ["seq", "call_out", "call_in", "call_time", "duration"]


def tumbling_call_count(spark: SparkSession, data_dir: str, size: int = 5000, delay: int = 3000) -> DataFrame:
    """Calls per station in tumbling event-time windows under a bounded-delay watermark."""
    df = calls(spark, data_dir).select("sid", "call_time", *ARRIVAL)
    return event_window_agg(df, df, ["sid"], "call_time", ARRIVAL, size, size,
                            lateness.watermark_offset(size, delay), [F.count(F.lit(1)).alias("call_count")])


TUMBLING_CALL_COUNT_SQL = """
WITH a AS (SELECT sid, call_time, call_time - (call_time % 5000) AS ws,
  max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log)
SELECT sid, ws AS window_start, ws + 5000 AS window_end, count(*) AS call_count
FROM a WHERE mx IS NULL OR mx - 3000 < ws + 5000 - 1 GROUP BY 1, 2, 3
"""


def tumbling_duration_sum(spark: SparkSession, data_dir: str, size: int = 5000, delay: int = 3000) -> DataFrame:
    """Successful call seconds per station in tumbling event-time windows, expressed in SQL over a
    view of the calls that the watermark kept."""
    df = calls(spark, data_dir)
    cand = df.filter(success_only()).select("sid", "call_time", "duration", *ARRIVAL)
    kept = kept_in_windows(cand, df, "call_time", ARRIVAL, size, size,
                           {"_closed": lateness.watermark_offset(size, delay)})
    view = f"kept_calls_{abs(hash((data_dir, size, delay))) % 10**8}"
    kept.filter(~F.col("_closed")).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT sid, window_start, window_end, sum(duration) AS total_duration
        FROM {view} GROUP BY sid, window_start, window_end""")


TUMBLING_DURATION_SUM_SQL = """
WITH a AS (SELECT sid, call_type, duration, call_time - (call_time % 5000) AS ws,
  max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log)
SELECT sid, ws AS window_start, ws + 5000 AS window_end, CAST(sum(duration) AS BIGINT) AS total_duration
FROM a WHERE (mx IS NULL OR mx - 3000 < ws + 5000 - 1) AND call_type = 'success' GROUP BY 1, 2, 3
"""


def sliding_duration_sum(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000,
                         delay: int = 3000) -> DataFrame:
    """Successful call seconds per station over sliding event-time windows under a watermark."""
    df = calls(spark, data_dir)
    cand = df.filter(success_only()).select("sid", "call_time", "duration", *ARRIVAL)
    return event_window_agg(cand, df, ["sid"], "call_time", ARRIVAL, size, slide,
                            lateness.watermark_offset(size, delay), [F.sum("duration").alias("total_duration")])


SLIDING_DURATION_SUM_SQL = """
WITH a AS (SELECT sid, call_type, duration, call_time,
  max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log),
b AS (SELECT a.*, (call_time // 5000 - i) * 5000 AS ws FROM a, (VALUES (0), (1)) v(i))
SELECT sid, ws AS window_start, ws + 10000 AS window_end, CAST(sum(duration) AS BIGINT) AS total_duration
FROM b WHERE (mx IS NULL OR mx - 3000 < ws + 10000 - 1) AND call_type = 'success' GROUP BY 1, 2, 3
"""


def _longest(spark: SparkSession, data_dir: str, size: int, slide: int, close_offset: int) -> DataFrame:
    df = calls(spark, data_dir)
    cand = (df.filter(success_only() & F.col("duration").isNotNull())
            .select("sid", "call_time", "duration", "call_out", "call_in", *ARRIVAL))
    agg = event_window_agg(cand, df, ["sid"], "call_time", ARRIVAL, size, slide, close_offset,
                           [longest_record("duration", ARRIVAL, WINNER)])
    return unpack_longest(agg, ["sid"], WINNER)


def longest_call_sliding(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000) -> DataFrame:
    """Longest successful call per station and sliding window with in-order event time: a window
    closes once any earlier arrival reaches its end.  Ties go to the later arrival."""
    return _longest(spark, data_dir, size, slide, close_offset=size)


LONGEST_CALL_SLIDING_SQL = """
WITH a AS (SELECT *, max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log),
b AS (SELECT a.*, (call_time // 5000 - i) * 5000 AS ws FROM a, (VALUES (0), (1)) v(i))
SELECT sid, ws AS window_start, ws + 10000 AS window_end,
  arg_max(seq, (duration, arrival_time, seq)) AS seq, arg_max(call_out, (duration, arrival_time, seq)) AS call_out,
  arg_max(call_in, (duration, arrival_time, seq)) AS call_in, arg_max(call_time, (duration, arrival_time, seq)) AS call_time,
  max(duration) AS duration
FROM b WHERE (mx IS NULL OR mx < ws + 10000) AND call_type = 'success' AND duration IS NOT NULL GROUP BY 1, 2, 3
"""


def longest_call_sliding_disorder(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000,
                                  delay: int = 3000) -> DataFrame:
    """As :func:`longest_call_sliding`, tolerating ``delay`` of disorder."""
    return _longest(spark, data_dir, size, slide, close_offset=lateness.watermark_offset(size, delay))


LONGEST_CALL_SLIDING_DISORDER_SQL = LONGEST_CALL_SLIDING_SQL.replace(
    "mx < ws + 10000)", "mx - 3000 < ws + 10000 - 1)")


def late_longest_call(spark: SparkSession, data_dir: str, size: int = 10000, delay: int = 5000,
                      allowed: int = 5000) -> DataFrame:
    """Longest successful call per station and tumbling window, accepting rows up to ``allowed``
    after the watermark closed the window (the window is then emitted again); the final state
    of every window is returned."""
    return _longest(spark, data_dir, size, size, close_offset=lateness.watermark_offset(size, delay, allowed))


LATE_LONGEST_CALL_SQL = """
WITH a AS (SELECT *, call_time - (call_time % 10000) AS ws,
  max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log)
SELECT sid, ws AS window_start, ws + 10000 AS window_end,
  arg_max(seq, (duration, arrival_time, seq)) AS seq, arg_max(call_out, (duration, arrival_time, seq)) AS call_out,
  arg_max(call_in, (duration, arrival_time, seq)) AS call_in, arg_max(call_time, (duration, arrival_time, seq)) AS call_time,
  max(duration) AS duration
FROM a WHERE (mx IS NULL OR mx - 5000 < ws + 9999 + 5000) AND call_type = 'success' AND duration IS NOT NULL
GROUP BY 1, 2, 3
"""


def write_window_emissions(df: DataFrame, target: str, side: str, size: int = 10000, slide: int = 5000,
                           delay: int = 2000, allowed: int = 5000) -> None:
    """Write every emission of the call count of each station and sliding window to ``target``, and
    the rows too late for all their windows to ``side``, from one pass over the calls.

    The first emission is the count when the watermark closed the window (0 if nothing was on time).
    Each row that comes later, but within ``allowed``, emits the window again with one call more."""
    flagged = kept_in_windows(df.select("seq", "sid", "call_time", "arrival_time"), df, "call_time", ARRIVAL, size, slide, {
        "_late": lateness.watermark_offset(size, delay),
        "_too_late": lateness.watermark_offset(size, delay, allowed),
    }).persist()
    try:
        counted = flagged.filter(~F.col("_too_late")).groupBy("sid", *WINDOW_COLS).agg(
            F.count_if(~F.col("_late")).alias("_on_time"), F.count_if("_late").alias("_again"))
        emitted = counted.withColumn("_more", F.explode(F.sequence(F.lit(0).cast("long"), "_again")))
        emitted.select("sid", *WINDOW_COLS, (F.col("_more") + 1).alias("emission"),
                       (F.col("_on_time") + F.col("_more")).alias("call_count")).write.mode("append").parquet(target)
        # A row's last window closes last, so a row too late for that one is too late for all.
        missed = flagged.filter(F.col("_too_late") & (F.col("k") == floor_div(F.col("call_time"), slide)))
        missed.select("seq", "sid", "call_time", "arrival_time").write.mode("append").parquet(side)
    finally:
        flagged.unpersist()


def late_call_count_sliding(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000,
                            delay: int = 2000, allowed: int = 5000, target: str | None = None,
                            side: str | None = None) -> DataFrame:
    """Calls per station and sliding window with allowed lateness: the last emission of every window
    and the number of its ``emissions``.

    All emissions and the rows that came too late are written first (see
    :func:`write_window_emissions`), by default to new scratch folders under the checkpoint root."""
    target = target or scratch_path(spark, "window-emissions")
    write_window_emissions(calls(spark, data_dir), target, side or scratch_path(spark, "late-calls"), size, slide, delay, allowed)
    return spark.read.parquet(target).groupBy("sid", *WINDOW_COLS).agg(
        F.max("call_count").alias("call_count"), F.count(F.lit(1)).alias("emissions"))


LATE_CALL_COUNT_SLIDING_SQL = """
WITH a AS (SELECT *, max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log),
b AS (SELECT a.*, (call_time // 5000 - i) * 5000 AS ws FROM a, (VALUES (0), (1)) v(i))
SELECT sid, ws AS window_start, ws + 10000 AS window_end, count(*) AS call_count,
  1 + count(*) FILTER (WHERE mx - 2000 >= ws + 9999) AS emissions
FROM b WHERE mx IS NULL OR mx - 2000 < ws + 9999 + 5000 GROUP BY 1, 2, 3
"""


def late_call_side_output(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000,
                          delay: int = 2000, allowed: int = 5000) -> DataFrame:
    """Rows too late for every window they belong to, set aside instead of dropped.

    Windows of one row end in increasing order and the watermark test is monotone, so a row is
    too late for all its windows exactly when it is too late for the last one."""
    df = calls(spark, data_dir).select("seq", "sid", "call_time", "arrival_time")
    last = df.withColumn("k", F.floor(F.col("call_time") / F.lit(slide)).cast("long"))
    flagged = lateness.flag_past(last, df, "call_time", ARRIVAL, slide,
                                 {"_too_late": lateness.watermark_offset(size, delay, allowed)})
    return flagged.filter(F.col("_too_late")).select("seq", "sid", "call_time", "arrival_time")


LATE_CALL_SIDE_OUTPUT_SQL = """
WITH a AS (SELECT *, max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM call_log)
SELECT seq, sid, call_time, arrival_time FROM a
WHERE mx - 2000 >= (call_time // 5000) * 5000 + 9999 + 5000
"""


def arrival_tumbling_count(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """Calls per station in tumbling processing-time windows (processing time = arrival time)."""
    df = calls(spark, data_dir)
    return arrival_window_count(df, ["sid"], "arrival_time", size, size)


ARRIVAL_TUMBLING_COUNT_SQL = """
SELECT sid, arrival_time - (arrival_time % 5000) AS window_start,
  arrival_time - (arrival_time % 5000) + 5000 AS window_end, count(*) AS call_count
FROM call_log GROUP BY 1, 2, 3
"""


def arrival_sliding_count(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000) -> DataFrame:
    """Calls per station over sliding processing-time windows, counted incrementally (partial
    counts per task, merged after the shuffle)."""
    df = calls(spark, data_dir)
    return arrival_window_count(df, ["sid"], "arrival_time", size, slide)


ARRIVAL_SLIDING_COUNT_SQL = """
SELECT sid, (arrival_time // 5000 - i) * 5000 AS window_start, (arrival_time // 5000 - i) * 5000 + 10000 AS window_end,
  count(*) AS call_count
FROM call_log, (VALUES (0), (1)) v(i) GROUP BY 1, 2, 3
"""


def arrival_window_process_count(spark: SparkSession, data_dir: str, size: int = 5000) -> DataFrame:
    """Per station and processing-time window, a function that receives all rows of the window at
    once reports how many there are."""
    from cellstream.operators.udfs import window_process

    df = calls(spark, data_dir).select("sid", "arrival_time", "seq")
    schema = "sid string, window_start bigint, window_end bigint, row_count bigint"

    def count_rows(key, rows):
        one = rows.slice(0, 1).select(["sid", "window_start", "window_end"])
        return one.append_column("row_count", pa.array([rows.num_rows], pa.int64()))

    return window_process(df, ["sid"], "arrival_time", size, size, count_rows, schema)


ARRIVAL_WINDOW_PROCESS_COUNT_SQL = ARRIVAL_TUMBLING_COUNT_SQL.replace("call_count", "row_count")
