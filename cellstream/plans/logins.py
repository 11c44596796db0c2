"""Repeated login failures per user, in event-time order ``(event_time, id)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.calls import FAIL
from cellstream.functions.windows import floor_div
from cellstream.operators import patterns
from cellstream.sources.tables import read_table

ORDER = ["event_time", "id"]
# Seconds per block when splitting a busy user's events for balanced ordered scans.
BLOCK_S = 60
OUT = ["user_name", "first_id", "second_id", "third_id", "first_time", "last_time"]


def index_logins(df: DataFrame) -> patterns.Indexed:
    df = df.filter(F.col("user_name").isNotNull())
    return patterns.index_events(df, "user_name", ORDER, floor_div(F.col("event_time"), BLOCK_S), "id",
                                 {"fail": F.coalesce(F.col("event_type") == F.lit(FAIL), F.lit(False))},
                                 time_col="event_time")


def _out(df: DataFrame) -> DataFrame:
    return df.select("user_name", F.col("f_id").alias("first_id"), F.col("s_id").alias("second_id"),
                     F.col("t_id").alias("third_id"), F.col("f_time").alias("first_time"),
                     F.col("t_time").alias("last_time"))


def match_failures(events: DataFrame, within: int) -> DataFrame:
    """Three adjacent failures per user among ``events``, which all name their user."""
    return _out(patterns.adjacent_triples(events, "user_name", ORDER, floor_div(F.col("event_time"), BLOCK_S), "id",
                                          "event_time", F.col("event_type") == F.lit(FAIL), within))


def login_three_failures(spark: SparkSession, data_dir: str, within: int = 10) -> DataFrame:
    """Three adjacent failed logins of one user with last minus first time below ``within`` s."""
    return match_failures(read_table(spark, data_dir, "login_events").filter(F.col("user_name").isNotNull()), within)


LOGIN_THREE_FAILURES_SQL = """
WITH e AS (SELECT user_name, id, event_type, event_time,
  lead(id, 1) OVER w AS id2, lead(event_type, 1) OVER w AS ty2,
  lead(id, 2) OVER w AS id3, lead(event_type, 2) OVER w AS ty3, lead(event_time, 2) OVER w AS t3
  FROM login_events WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id))
SELECT user_name, id AS first_id, id2 AS second_id, id3 AS third_id, event_time AS first_time, t3 AS last_time
FROM e WHERE event_type = 'fail' AND ty2 = 'fail' AND ty3 = 'fail' AND t3 - event_time < 10
"""


def login_failures_relaxed(spark: SparkSession, data_dir: str, within: int = 10) -> DataFrame:
    """A failure, the very next login also failed, then the user's next failure, all within
    ``within`` seconds of the first."""
    ix = index_logins(read_table(spark, data_dir, "login_events"))
    return _out(patterns.login_relaxed(ix, "fail", within))


LOGIN_FAILURES_RELAXED_SQL = """
WITH e AS (SELECT user_name, id, event_type, event_time,
  row_number() OVER w AS pos,
  count(*) FILTER (WHERE event_type = 'fail') OVER (PARTITION BY user_name ORDER BY event_time, id ROWS UNBOUNDED PRECEDING) AS nf
  FROM login_events WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id)),
f AS (SELECT * FROM e WHERE event_type = 'fail')
SELECT a.user_name, a.id AS first_id, b.id AS second_id, c.id AS third_id, a.event_time AS first_time, c.event_time AS last_time
FROM f a JOIN f b ON a.user_name = b.user_name AND b.pos = a.pos + 1
JOIN f c ON c.user_name = a.user_name AND c.nf = a.nf + 2
WHERE c.event_time - a.event_time < 10
"""


# Matches on the live stream: events arriving out of event-time order (by id) are dropped first.
LOGIN_FAILURE_ALERTS_STREAM_SQL = LOGIN_THREE_FAILURES_SQL.replace(
    "FROM login_events WHERE user_name IS NOT NULL",
    "FROM (SELECT * FROM (SELECT *, max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    " AS _mx FROM login_events) WHERE _mx IS NULL OR _mx <= event_time) WHERE user_name IS NOT NULL")
