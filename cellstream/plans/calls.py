"""Jobs over the call log: totals, counts, running values, gaps, alarms and reports.

Arrival order is ``(arrival_time, seq)``; rows with the same ``seq`` are replayed copies of one
record and, unless a job says otherwise, each copy counts as a row.  A call is successful only when
``call_type`` is exactly ``success``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.calls import FAIL, is_success, is_type, success_only
from cellstream.functions.timefmt import format_epoch_ms, hour_start_ms
from cellstream.functions.windows import floor_div
from cellstream.operators import aggregates, alarms, joins, running, transforms
from cellstream.sources.tables import read_table

ARRIVAL = ["arrival_time", "seq"]
# Width of the time blocks that split one key's rows for balanced ordered scans.  Stations are few
# and busy, so their blocks are one second (a station carrying a third of a very large day still
# gives small blocks, and the carry table has stations x seconds rows); callers are many and
# mostly quiet, so one minute keeps their carry table far smaller than the input.
BLOCK_MS = 60_000
STATION_BLOCK_MS = 1_000


def arrival_block(block_ms: int = BLOCK_MS):
    return floor_div(F.col("arrival_time"), block_ms)


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_log")


def call_total_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seconds of successful calls per station."""
    df = calls(spark, data_dir)
    return aggregates.group_sum(df, ["sid"], "duration", where=success_only(), name="total_duration")


CALL_TOTAL_BY_STATION_SQL = """
SELECT sid, CAST(sum(duration) AS BIGINT) AS total_duration
FROM call_log WHERE call_type = 'success' GROUP BY sid
"""


def call_count_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of call records per station, of any outcome."""
    return aggregates.group_count(calls(spark, data_dir), ["sid"], name="log_count")


CALL_COUNT_BY_STATION_SQL = "SELECT sid, count(*) AS log_count FROM call_log GROUP BY sid"


def running_duration_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each successful call in arrival order, the station's successful seconds so far."""
    df = calls(spark, data_dir).filter(success_only()).select("sid", "seq", "arrival_time", "duration")
    out = running.running_total(df, ["sid"], "duration", ARRIVAL, arrival_block(STATION_BLOCK_MS))
    return out.select("sid", "seq", "running_total")


RUNNING_DURATION_BY_STATION_SQL = """
SELECT sid, seq, CAST(coalesce(sum(duration) OVER (PARTITION BY sid ORDER BY arrival_time, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_total
FROM call_log WHERE call_type = 'success'
"""


def call_total_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract/add changelog of the per-station success total in arrival order."""
    df = calls(spark, data_dir).filter(success_only()).select("sid", "seq", "arrival_time", "duration")
    out = running.changelog(df, ["sid"], "duration", ARRIVAL, arrival_block(STATION_BLOCK_MS))
    return out.select("sid", "seq", "total", "is_add")


CALL_TOTAL_CHANGELOG_SQL = """
WITH s AS (SELECT sid, seq, sum(duration) OVER w AS total, row_number() OVER w AS n
  FROM call_log WHERE call_type = 'success'
  WINDOW w AS (PARTITION BY sid ORDER BY arrival_time, seq ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, lag(total) OVER (PARTITION BY sid ORDER BY n) AS prev FROM s)
SELECT sid, seq, CAST(total AS BIGINT) AS total, true AS is_add FROM p WHERE n = 1 OR prev IS DISTINCT FROM total
UNION ALL
SELECT sid, seq, CAST(prev AS BIGINT), false FROM p WHERE n > 1 AND prev IS DISTINCT FROM total
"""


def gap_since_previous_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between a caller's call and its previous call in arrival order (no zeros)."""
    df = calls(spark, data_dir).select("call_out", "seq", "arrival_time", "call_time")
    out = running.gap_since_previous(df, ["call_out"], "call_time", ARRIVAL, arrival_block())
    return out.select("call_out", "seq", "gap_ms")


GAP_SINCE_PREVIOUS_CALL_SQL = """
SELECT call_out, seq, gap_ms FROM (
  SELECT call_out, seq, abs(call_time - lag(call_time) OVER (PARTITION BY call_out ORDER BY arrival_time, seq)) AS gap_ms
  FROM call_log) WHERE gap_ms IS NOT NULL AND gap_ms <> 0
"""


def gap_since_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds between each later call of a caller and its first call (zeros kept)."""
    df = calls(spark, data_dir).select("call_out", "seq", "arrival_time", "call_time")
    out = running.gap_since_first(df, ["call_out"], "call_time", ARRIVAL, arrival_block())
    return out.select("call_out", "seq", "gap_ms")


GAP_SINCE_FIRST_CALL_SQL = """
SELECT call_out, seq, gap_ms FROM (
  SELECT call_out, seq,
         row_number() OVER (PARTITION BY call_out ORDER BY arrival_time, seq) AS rn,
         abs(call_time - first_value(call_time) OVER (PARTITION BY call_out ORDER BY arrival_time, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS gap_ms
  FROM call_log) WHERE rn > 1
"""


def running_max_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and row, the record of the longest call so far (earlier record on ties)."""
    df = (calls(spark, data_dir).filter(F.col("duration").isNotNull())
          .select("sid", "seq", "arrival_time", "call_out", "call_time", "duration"))
    out = running.running_max_by(df, ["sid"], "duration", ARRIVAL, arrival_block(STATION_BLOCK_MS),
                                 carry=["seq", "call_out", "call_time", "duration"], prefix="held_")
    return out.select("sid", "seq", F.col("held_seq").alias("max_seq"), F.col("held_call_out").alias("call_out"),
                      F.col("held_call_time").alias("call_time"), F.col("held_duration").alias("duration"))


RUNNING_MAX_BY_DURATION_SQL = """
SELECT sid, seq,
  arg_max(seq, (duration, -arrival_time, -seq)) OVER w AS max_seq,
  arg_max(call_out, (duration, -arrival_time, -seq)) OVER w AS call_out,
  arg_max(call_time, (duration, -arrival_time, -seq)) OVER w AS call_time,
  max(duration) OVER w AS duration
FROM call_log WHERE duration IS NOT NULL
WINDOW w AS (PARTITION BY sid ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and row, the largest duration so far with the station's first caller and time."""
    df = (calls(spark, data_dir).filter(F.col("duration").isNotNull())
          .select("sid", "seq", "arrival_time", "call_out", "call_time", "duration"))
    out = running.running_max_first(df, ["sid"], "duration", ARRIVAL, arrival_block(STATION_BLOCK_MS),
                                    first=["call_out", "call_time"], max_name="max_duration")
    return out.select("sid", "seq", "max_duration", "first_call_out", "first_call_time")


RUNNING_MAX_DURATION_SQL = """
SELECT sid, seq,
  max(duration) OVER w AS max_duration,
  first_value(call_out) OVER w AS first_call_out,
  first_value(call_time) OVER w AS first_call_time
FROM call_log WHERE duration IS NOT NULL
WINDOW w AS (PARTITION BY sid ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def caller_inactivity_alert(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Alert at ``t + gap`` when a (station, caller) pair has no next call within ``gap``."""
    df = calls(spark, data_dir).select("sid", "call_out", "call_time", "seq")
    return alarms.inactivity_alert(df, ["sid", "call_out"], "call_time", ["call_time", "seq"],
                                   floor_div(F.col("call_time"), BLOCK_MS), gap_ms)


CALLER_INACTIVITY_ALERT_SQL = """
SELECT sid, call_out, call_time + 5000 AS alert_time FROM (
  SELECT sid, call_out, call_time,
         lead(call_time) OVER (PARTITION BY sid, call_out ORDER BY call_time, seq) AS nxt
  FROM call_log) WHERE nxt IS NULL OR nxt > call_time + 5000
"""


def failed_call_alarm(spark: SparkSession, data_dir: str, timeout_ms: int = 5000) -> DataFrame:
    """Alarm for a callee whose calls keep failing ``timeout`` after a first failure."""
    df = calls(spark, data_dir).filter(F.col("call_in").isNotNull()).select("call_in", "arrival_time", "seq", "call_type")
    return alarms.failure_alarm(df, "call_in", "arrival_time", ARRIVAL, arrival_block(), is_type(FAIL), timeout_ms)


def split_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call labelled ``Success`` or ``NO Success``; both labelled selections together."""
    labelled = transforms.label_outcomes(calls(spark, data_dir))
    parts = [transforms.select_label(labelled, lbl) for lbl in transforms.OUTCOME_LABELS]
    out = parts[0].unionByName(parts[1])
    return out.select("seq", "sid", "call_type", "label")


def failed_call_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call tagged ``main`` (successful) or ``side`` (anything else) in one pass."""
    tagged = transforms.side_output_branch(calls(spark, data_dir), is_success())
    return tagged.select("seq", "sid", "call_type", "branch")


def call_span_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of every successful call as ``yyyy-MM-dd HH:mm:ss`` text (UTC)."""
    df = calls(spark, data_dir).filter(success_only())
    end = F.col("call_time") + F.col("duration") * F.lit(1000)
    return df.select("seq", "sid", "call_out", "call_in",
                     format_epoch_ms(F.col("call_time")).alias("start_text"),
                     format_epoch_ms(end).alias("end_text"))


CALL_SPAN_FORMAT_SQL = """
SELECT seq, sid, call_out, call_in,
  strftime(make_timestamp(CAST(call_time AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS start_text,
  strftime(make_timestamp(CAST(call_time + duration * 1000 AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS end_text
FROM call_log WHERE call_type = 'success'
"""


def caller_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls with caller and callee numbers replaced by phone-book names."""
    df = calls(spark, data_dir).filter(success_only())
    book = read_table(spark, data_dir, "phone_book")
    out = joins.lookup_replace(df, book, ["call_out", "call_in"], "phone_number", "name")
    return out.select("seq", "sid", "call_out", "call_in", "call_type", "call_time", "duration")


CALLER_NAME_LOOKUP_SQL = """
WITH names AS (SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number)
SELECT c.seq, c.sid,
  CASE WHEN o.phone_number IS NOT NULL THEN o.name ELSE c.call_out END AS call_out,
  CASE WHEN i.phone_number IS NOT NULL THEN i.name ELSE c.call_in END AS call_in,
  c.call_type, c.call_time, c.duration
FROM call_log c
LEFT JOIN names o ON c.call_out = o.phone_number
LEFT JOIN names i ON c.call_in = i.phone_number
WHERE c.call_type = 'success'
"""


def connect_calls_and_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and logins mapped onto one ``(k, v, origin)`` stream; logins carry ``v = 0``."""
    c = calls(spark, data_dir)
    logins = read_table(spark, data_dir, "login_events")
    return transforms.co_map(
        c, [F.col("sid").alias("k"), F.col("duration").alias("v"), F.lit("call").alias("origin")],
        logins, [F.col("user_name").alias("k"), F.lit(0).cast("long").alias("v"), F.lit("login").alias("origin")])


CONNECT_CALLS_AND_LOGINS_SQL = """
SELECT sid AS k, duration AS v, 'call' AS origin FROM call_log
UNION ALL SELECT user_name AS k, CAST(0 AS BIGINT) AS v, 'login' AS origin FROM login_events
"""


def station_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour: attempts, outcomes, success seconds, longest call, callers."""
    df = calls(spark, data_dir).filter(F.col("call_time") > 0)
    ok = is_success()
    longest = F.when(ok & F.col("duration").isNotNull(),
                     F.struct(F.col("duration"), F.col("arrival_time"), F.col("seq")))
    return (df.withColumn("hour_start", hour_start_ms(F.col("call_time")))
            .groupBy("sid", "hour_start")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(ok, 1)).alias("successes"),
                 F.count(F.when(is_type(FAIL), 1)).alias("fails"),
                 F.count(F.when(~ok & ~is_type(FAIL), 1)).alias("other"),
                 F.coalesce(F.sum(F.when(ok, F.col("duration"))), F.lit(0)).alias("success_seconds"),
                 F.max(longest).alias("_longest"),
                 F.count_distinct(F.col("call_out")).alias("callers"))
            .select("sid", "hour_start", "calls", "successes", "fails", "other",
                    F.col("success_seconds").cast("long").alias("success_seconds"),
                    F.col("_longest.seq").alias("longest_seq"), "callers"))


STATION_HOURLY_REPORT_SQL = """
SELECT sid, call_time - (call_time % 3600000) AS hour_start,
  count(*) AS calls,
  count(*) FILTER (WHERE call_type = 'success') AS successes,
  count(*) FILTER (WHERE call_type = 'fail') AS fails,
  count(*) FILTER (WHERE call_type IS NULL OR call_type NOT IN ('success', 'fail')) AS other,
  CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS success_seconds,
  arg_max(seq, (duration, arrival_time, seq)) FILTER (WHERE call_type = 'success' AND duration IS NOT NULL) AS longest_seq,
  count(DISTINCT call_out) AS callers
FROM call_log WHERE call_time > 0 GROUP BY 1, 2
"""


def approx_hourly_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct callers per station and UTC hour, from mergeable sketches."""
    df = (calls(spark, data_dir).filter((F.col("call_time") > 0) & F.col("call_out").isNotNull())
          .withColumn("hour_start", hour_start_ms(F.col("call_time"))))
    return aggregates.approx_distinct(df, ["sid", "hour_start"], "call_out", "approx_callers")


def call_log_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source record: replayed copies (same ``seq``) collapse to one."""
    return transforms.dedup_by_key(calls(spark, data_dir), ["seq"])


CALL_LOG_REPLAY_DEDUP_SQL = "SELECT DISTINCT * FROM call_log"


# Lines written by the rolling file sink, with their hourly bucket of processing time.
CALL_ROLLING_LINES_SQL = """
SELECT strftime(make_timestamp(arrival_time * 1000), '%Y-%m-%d--%H') AS bucket,
  concat_ws(',', coalesce(sid, 'null'), coalesce(call_out, 'null'), coalesce(call_in, 'null'),
    coalesce(call_type, 'null'), coalesce(CAST(call_time AS VARCHAR), 'null'),
    coalesce(CAST(duration AS VARCHAR), 'null')) AS line
FROM call_log
"""


def failed_call_side_output_written(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write successful calls to the main output and all others to the side output in one pass
    (folders ``branch=main`` and ``branch=side`` under ``path``, a new scratch folder under the
    checkpoint root by default) and return what was written."""
    from cellstream.session import scratch_path

    target = path or scratch_path(spark, "side-output")
    transforms.write_with_side_output(calls(spark, data_dir).select("seq", "sid", "call_type"), is_success(), target)
    return spark.read.parquet(target).select("seq", "sid", "call_type", "branch")
