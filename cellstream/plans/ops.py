"""Event-sequence patterns over operation events, per emitting source in ``id`` order.

An a-, b- or c-event has a name starting with that lower-case letter; upper case, a leading space,
empty and null names match no class.  Each job returns one row per match with the ids of each
part; every event may start a match and overlapping matches are all returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators import patterns
from cellstream.operators.patterns import has_length, starts_with
from cellstream.sources.tables import read_table

# Ids per block when splitting a busy source's events for balanced ordered scans.
ID_BLOCK = 4096

def op_classes() -> dict:
    """Event classes of operation events: a-, b-, c-events and three-character names."""
    return {
        "a": starts_with("name", "a"),
        "b": starts_with("name", "b"),
        "c": starts_with("name", "c"),
        "t3": has_length("name", 3),
    }


def index_ops(df: DataFrame) -> patterns.Indexed:
    return patterns.index_events(df, "source_id", ["id"], floor_div(F.col("id"), ID_BLOCK), "id", op_classes(),
                                 time_col="time")


def ops(spark: SparkSession, data_dir: str) -> patterns.Indexed:
    return index_ops(read_table(spark, data_dir, "op_events"))


def op_pattern_where_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single events whose name starts with ``a`` or with ``c``."""
    df = read_table(spark, data_dir, "op_events")
    cls = op_classes()
    return df.filter(cls["a"] | cls["c"]).select("source_id", "id", "name")


OP_PATTERN_WHERE_OR_SQL = """
SELECT source_id, id, name FROM op_events WHERE starts_with(name, 'a') OR starts_with(name, 'c')
"""

_E = """
e AS (SELECT source_id, id, name,
  coalesce(starts_with(name, 'a'), false) AS is_a, coalesce(starts_with(name, 'b'), false) AS is_b,
  coalesce(starts_with(name, 'c'), false) AS is_c, coalesce(length(name) = 3, false) AS is_t3,
  row_number() OVER (PARTITION BY source_id ORDER BY id) AS pos FROM op_events),
a AS (SELECT source_id, id, pos, lag(id) OVER w AS prev_a, lag(pos) OVER w AS prev_a_pos, lag(id, 2) OVER w AS prev_a2
  FROM e WHERE is_a WINDOW w AS (PARTITION BY source_id ORDER BY id)),
c AS (SELECT source_id, id, pos, lead(id) OVER (PARTITION BY source_id ORDER BY id) AS next_c FROM e WHERE is_c),
t3 AS (SELECT source_id, id, pos, lead(id) OVER (PARTITION BY source_id ORDER BY id) AS next_t3 FROM e WHERE is_t3)
"""

_TWO_BY_TWO = """
SELECT source_id, [id] AS start_ids, [c1] AS next_ids FROM m
UNION ALL SELECT source_id, [prev_a, id], [c1] FROM m WHERE prev_a IS NOT NULL
UNION ALL SELECT source_id, [id], [c1, next_c] FROM m WHERE next_c IS NOT NULL
UNION ALL SELECT source_id, [prev_a, id], [c1, next_c] FROM m WHERE prev_a IS NOT NULL AND next_c IS NOT NULL
"""


def _out(df: DataFrame, with_next: bool = True) -> DataFrame:
    cols = [F.col("source_id"), F.col("start_ids")]
    if with_next:
        cols.append(F.col("next_ids"))
    return df.select(*cols)


def op_pattern_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two a-events, the very next event a c-event, optionally the next c-event."""
    return _out(patterns.pattern_next(ops(spark, data_dir), "a", "c"))


OP_PATTERN_NEXT_SQL = f"""
WITH {_E},
m AS (SELECT a.source_id, a.id, a.prev_a, c.id AS c1, c.next_c FROM a
  JOIN e n ON n.source_id = a.source_id AND n.pos = a.pos + 1 AND n.is_c
  JOIN c ON c.source_id = n.source_id AND c.id = n.id)
{_TWO_BY_TWO}
"""


def op_pattern_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two a-events, then the first later c-event and optionally the next c-event."""
    return _out(patterns.pattern_followed_by(ops(spark, data_dir), "a", "c"))


OP_PATTERN_FOLLOWED_BY_SQL = f"""
WITH {_E},
f AS (SELECT a.source_id, a.id, a.prev_a, min(c.pos) AS c1pos FROM a JOIN c ON c.source_id = a.source_id AND c.pos > a.pos
  GROUP BY a.source_id, a.id, a.prev_a),
m AS (SELECT f.source_id, f.id, f.prev_a, c.id AS c1, c.next_c FROM f JOIN c ON c.source_id = f.source_id AND c.pos = f.c1pos)
{_TWO_BY_TWO}
"""


def op_pattern_not_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two a-events whose next event exists and is not a c-event."""
    return _out(patterns.pattern_not_next(ops(spark, data_dir), "a", "c"), with_next=False)


OP_PATTERN_NOT_NEXT_SQL = f"""
WITH {_E},
m AS (SELECT a.* FROM a JOIN e n ON n.source_id = a.source_id AND n.pos = a.pos + 1 AND NOT n.is_c)
SELECT source_id, [id] AS start_ids FROM m
UNION ALL SELECT source_id, [prev_a, id] FROM m WHERE prev_a IS NOT NULL
"""


def op_pattern_not_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two a-events, the very next event a c-event, and no b-event from the first a-event
    to the c-event."""
    return _out(patterns.pattern_not_followed_by(ops(spark, data_dir), "a", "b", "c"))


OP_PATTERN_NOT_FOLLOWED_BY_SQL = f"""
WITH {_E},
m AS (SELECT a.*, n.id AS c1 FROM a JOIN e n ON n.source_id = a.source_id AND n.pos = a.pos + 1 AND n.is_c)
SELECT source_id, [id] AS start_ids, [c1] AS next_ids FROM m
UNION ALL SELECT source_id, [prev_a, id], [c1] FROM m WHERE prev_a IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM e b WHERE b.source_id = m.source_id AND b.is_b AND b.pos > m.prev_a_pos AND b.pos < m.pos)
"""


def op_pattern_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two or three a-events taken greedily, then at once an event with a three-character name
    that is not an a-event, optionally the next three-character event."""
    return _out(patterns.pattern_greedy(ops(spark, data_dir), "a", "t3", times=(2, 3)))


OP_PATTERN_GREEDY_SQL = f"""
WITH {_E},
m AS (SELECT a.source_id, a.id, a.prev_a, a.prev_a2, t3.id AS c1, t3.next_t3 AS next_c FROM a
  JOIN e n ON n.source_id = a.source_id AND n.pos = a.pos + 1 AND n.is_t3 AND NOT n.is_a
  JOIN t3 ON t3.source_id = n.source_id AND t3.id = n.id
  WHERE a.prev_a IS NOT NULL)
SELECT source_id, [prev_a, id] AS start_ids, [c1] AS next_ids FROM m
UNION ALL SELECT source_id, [prev_a2, prev_a, id], [c1] FROM m WHERE prev_a2 IS NOT NULL
UNION ALL SELECT source_id, [prev_a, id], [c1, next_c] FROM m WHERE next_c IS NOT NULL
UNION ALL SELECT source_id, [prev_a2, prev_a, id], [c1, next_c] FROM m WHERE prev_a2 IS NOT NULL AND next_c IS NOT NULL
"""


def op_pattern_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of one or more consecutive a-events between b-events (the b-event ends the run
    and is not part of it)."""
    return _out(patterns.pattern_until(ops(spark, data_dir), "a", "b"), with_next=False)


OP_PATTERN_UNTIL_SQL = f"""
WITH {_E},
s AS (SELECT source_id, id, is_a,
  count(*) FILTER (WHERE is_b) OVER (PARTITION BY source_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS stretch FROM e),
k AS (SELECT source_id, id, stretch, row_number() OVER (PARTITION BY source_id, stretch ORDER BY id) AS k FROM s WHERE is_a)
SELECT i.source_id, list(x.id ORDER BY x.k) AS start_ids
FROM k i JOIN k j ON i.source_id = j.source_id AND i.stretch = j.stretch AND i.k <= j.k
JOIN k x ON x.source_id = i.source_id AND x.stretch = i.stretch AND x.k BETWEEN i.k AND j.k
GROUP BY i.source_id, i.stretch, i.k, j.k
"""


def op_pattern_followed_by_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """One or two a-events, then any later c-event: per run of a-events the first and the last later
    c-event and how many there are, with no limit on the time between."""
    found = patterns.pattern_followed_by_any(ops(spark, data_dir), "a", "c")
    return found.select("source_id", "start_ids", "first_next_id", "last_next_id", "next_count")


OP_PATTERN_FOLLOWED_BY_ANY_SQL = f"""
WITH {_E},
starts AS (SELECT source_id, [id] AS start_ids, pos FROM a
  UNION ALL SELECT source_id, [prev_a, id], pos FROM a WHERE prev_a IS NOT NULL)
SELECT s.source_id, s.start_ids, min_by(c.id, c.pos) AS first_next_id, max_by(c.id, c.pos) AS last_next_id, count(*) AS next_count
FROM starts s JOIN c ON c.source_id = s.source_id AND c.pos > s.pos GROUP BY 1, 2
"""


def generic_op_steps() -> list[patterns.Step]:
    """An example user pattern over operation events: one or two a-events, at once one or two
    b-events, then the first later c-event."""
    return [patterns.Step("a", lo=1, hi=2), patterns.Step("b", "next", 1, 2), patterns.Step("c", "followed_by")]


def op_pattern_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-described step patterns run by the generic matcher on two inputs: the pattern of
    :func:`generic_op_steps` on operation events, and fail, at once fail, then the
    next fail within 10 s on logins.  One row per match: input, key and the ids of every step."""
    from cellstream.plans.logins import index_logins

    op = patterns.match_steps(ops(spark, data_dir), generic_op_steps())
    login_steps = [patterns.Step("fail"), patterns.Step("fail", "next"), patterns.Step("fail", "followed_by")]
    lg = patterns.match_steps(index_logins(read_table(spark, data_dir, "login_events")), login_steps, within=10)
    return (op.select(F.lit("op_events").alias("input"), F.col("source_id").cast("string").alias("key"),
                      F.array("step_0", "step_1", "step_2").alias("steps"))
            .unionByName(lg.select(F.lit("login_events").alias("input"), F.col("user_name").alias("key"),
                                   F.array("step_0", "step_1", "step_2").alias("steps"))))
