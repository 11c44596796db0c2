"""Jobs over calls as intervals of time: station load, cloned numbers, redial sessions and watermark delays.

Replayed copies of a call have the same ``seq`` and count once, except where arrivals are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.functions.calls import is_success, success_only
from cellstream.functions.windows import floor_div
from cellstream.operators import intervals, scan
from cellstream.sources.tables import read_table

HOUR_MS = 3_600_000
STATION_BLOCK_MS = 60_000
REDIAL_GAP_MS = 5_000


def _connected(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Successful calls that take time, once each, with ``end_time``: the first ms after the call."""
    found = read_table(spark, data_dir, "call_log").filter(success_only() & (F.col("call_time") > 0) & (F.col("duration") > 0))
    found = found.select("seq", "sid", "call_time", (F.col("call_time") + F.col("duration") * 1000).alias("end_time"), *columns)
    return found.distinct()


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most calls each station carried at the same moment, per hour in which a call begins there, and when."""
    peaks = intervals.peak_overlap(_connected(spark, data_dir), ["sid"], "call_time", "end_time", HOUR_MS, STATION_BLOCK_MS)
    return peaks.withColumnRenamed("bucket_start", "hour_start")


STATION_PEAK_LOAD_SQL = """
WITH c AS (SELECT DISTINCT seq, sid, call_time AS s, call_time + duration * 1000 AS e, call_time - call_time % 3600000 AS h
  FROM call_log WHERE call_type = 'success' AND call_time > 0 AND duration > 0),
moments AS (SELECT DISTINCT sid, h, s AS t FROM c UNION SELECT DISTINCT sid, h, h FROM c),
edges AS (SELECT sid, s AS t, 1 AS d FROM c UNION ALL SELECT sid, e, -1 FROM c),
levels AS (SELECT sid, t, sum(sum(d)) OVER (PARTITION BY sid ORDER BY t) AS n FROM edges GROUP BY sid, t),
loads AS (SELECT m.sid, m.h, m.t, coalesce(l.n, 0) AS n FROM moments m ASOF LEFT JOIN levels l ON m.sid = l.sid AND m.t >= l.t)
SELECT sid, h AS hour_start, CAST(max(n) AS BIGINT) AS peak, arg_max(t, (n, -t)) AS peak_time FROM loads GROUP BY sid, h
"""


def cloned_number_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls by a number that is still on an earlier call at another station, with the latest such call."""
    calls = _connected(spark, data_dir, "call_out")
    found = intervals.overlapped_elsewhere(calls, "call_out", "sid", "call_time", "end_time", "seq", HOUR_MS)
    return found.withColumnsRenamed({"other_order": "other_seq", "other_label": "other_sid"})


CLONED_NUMBER_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT seq, call_out, sid, call_time, call_time + duration * 1000 AS e
  FROM call_log WHERE call_type = 'success' AND call_time > 0 AND duration > 0)
SELECT a.seq, a.call_out, a.sid, a.call_time, arg_max(b.seq, (b.call_time, b.seq)) AS other_seq,
       arg_max(b.sid, (b.call_time, b.seq)) AS other_sid
FROM c a JOIN c b ON a.call_out = b.call_out AND a.sid <> b.sid AND b.e > a.call_time
  AND (b.call_time < a.call_time OR b.call_time = a.call_time AND b.seq < a.seq)
GROUP BY a.seq, a.call_out, a.sid, a.call_time
"""


def _sessions(tries: DataFrame, keys: list[str]) -> DataFrame:
    """Join attempts, or parts of sessions, that follow each other within ``keys`` into sessions.

    Rows have the columns of a session.  Copies of an attempt follow each other and count once."""
    order = Window.partitionBy(*keys).orderBy("first_time", "first_seq")
    before = F.lag(F.struct("first_seq", "last_time", "reached")).over(order)
    rows = tries.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before.first_seq") != F.col("first_seq")))
    opens = F.col("before").isNull() | F.col("before.reached") | (F.col("first_time") - F.col("before.last_time") > REDIAL_GAP_MS)
    rows = rows.withColumn("opens", opens).withColumn("session", F.sum(F.col("opens").cast("int")).over(order))
    # Only the last attempt of a session can be a success.
    return rows.groupBy(*keys, "session").agg(
        F.max(F.when(F.col("opens"), F.col("first_seq"))).alias("first_seq"), F.sum("attempts").alias("attempts"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.max("reached").alias("reached"))


def redial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated attempts of a caller to reach one number, and whether they got through.

    A session ends with a success, or when no attempt follows within 5 seconds.  Sessions are found within each
    hour, so that a busy pair is spread over tasks; only those at the edge of an hour can go on in the next."""
    pair = ["call_out", "call_in"]
    columns = ["first_seq", *pair, "attempts", "first_time", "last_time", "reached"]
    tries = read_table(spark, data_dir, "call_log").filter(F.col("call_in").isNotNull() & (F.col("call_time") > 0))
    tries = tries.select(*pair, F.col("seq").alias("first_seq"), F.lit(1).alias("attempts"), F.col("call_time").alias("first_time"),
                         F.col("call_time").alias("last_time"), is_success().alias("reached"),
                         floor_div(F.col("call_time"), HOUR_MS).alias("hour"))
    parts = _sessions(tries, [*pair, "hour"])
    at_edge = (F.pmod("first_time", F.lit(HOUR_MS)) <= REDIAL_GAP_MS) | (F.pmod("last_time", F.lit(HOUR_MS)) >= HOUR_MS - REDIAL_GAP_MS)
    joined = _sessions(parts.filter(at_edge).select(columns), pair)
    return parts.filter(~at_edge).select(columns).unionAll(joined.select(columns))


REDIAL_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT seq, call_out, call_in, call_time, coalesce(call_type = 'success', false) AS ok
  FROM call_log WHERE call_in IS NOT NULL AND call_time > 0),
p AS (SELECT *, lag(call_time) OVER w AS before, lag(ok) OVER w AS done FROM c WINDOW w AS (PARTITION BY call_out, call_in ORDER BY call_time, seq)),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR done OR call_time - before > 5000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY call_out, call_in ORDER BY call_time, seq) AS n FROM p)
SELECT arg_min(seq, (call_time, seq)) AS first_seq, call_out, call_in, count(*) AS attempts, min(call_time) AS first_time,
       max(call_time) AS last_time, arg_max(ok, (call_time, seq)) AS reached
FROM s GROUP BY call_out, call_in, n
"""


def watermark_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that need a watermark delay of exactly so many seconds to be in time, and calls that need more."""
    calls = read_table(spark, data_dir, "call_log").select("arrival_time", "seq", "call_time")
    block = floor_div(F.col("arrival_time"), STATION_BLOCK_MS)
    seen = scan.running(calls, [], ["arrival_time", "seq"], block, {"highest": ("max", F.col("call_time"))}, exclusive=True)
    behind = F.greatest(F.coalesce(F.col("highest") - F.col("call_time"), F.lit(0)), F.lit(0))
    needed = seen.groupBy(floor_div(behind + 999, 1000).alias("delay_s")).agg(F.count(F.lit(1)).alias("calls"))
    longer = scan.running(needed, [], [F.col("delay_s").desc()], -floor_div(F.col("delay_s"), 4096), {"more": ("sum", F.col("calls"))})
    return longer.select("delay_s", "calls", (F.col("more") - F.col("calls")).alias("left_behind"))


WATERMARK_DELAY_PROFILE_SQL = """
WITH m AS (SELECT call_time, max(call_time) OVER (ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM call_log),
d AS (SELECT CAST(ceil(greatest(coalesce(top - call_time, 0), 0) / 1000) AS BIGINT) AS delay_s, count(*) AS calls FROM m GROUP BY 1)
SELECT delay_s, calls, CAST(sum(calls) OVER () - sum(calls) OVER (ORDER BY delay_s) AS BIGINT) AS left_behind FROM d
"""
