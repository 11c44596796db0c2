"""Event-sequence patterns per key, evaluated as joins on event positions.

Every event of a key gets its position ``_r`` in the key's order and, for every event class
(a predicate such as "name starts with a"), the number of events of that class up to and including
it.  Pattern steps then become equi-joins on ``(key, position)``:

* the event right after ``e``                -> position ``_r(e) + 1``
* the n-th event of class c after ``e``       -> c-rank ``count_c(e) + n``
* the previous event of class c before ``e``  -> c-rank ``count_c(e) - 1``

Positions are unique per key, so these joins have no hot keys even when one key holds most of the
events, and positions come from the block-balanced scans of :mod:`cellstream.operators.scan`.
Every event may start a match and overlapping matches are all returned, as for a pattern with no
skip strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellstream.operators import scan

POS = "_r"


def starts_with(col: str, prefix: str) -> Column:
    """Null-safe ``startswith`` (null or empty text never matches a non-empty prefix)."""
    return F.coalesce(F.col(col).startswith(prefix), F.lit(False))


def has_length(col: str, n: int) -> Column:
    """Null-safe test for a length of ``n`` code points."""
    return F.coalesce(F.char_length(F.col(col)) == F.lit(n), F.lit(False))


@dataclass
class Indexed:
    """Events of one input with positions and class ranks, plus lookup tables."""

    events: DataFrame
    key: str
    id_col: str
    time_col: str | None
    classes: dict[str, Column] = field(default_factory=dict)

    def at_position(self, alias: str) -> DataFrame:
        """Every event keyed by position: ``key, {alias}_pos`` and its fields."""
        cols = [F.col(self.key), F.col(POS).alias(f"{alias}_pos"), F.col(self.id_col).alias(f"{alias}_id")]
        cols += [F.col(f"is_{c}").alias(f"{alias}_is_{c}") for c in self.classes]
        cols += [F.col(f"n_{c}").alias(f"{alias}_n_{c}") for c in self.classes]
        if self.time_col:
            cols.append(F.col(self.time_col).alias(f"{alias}_time"))
        return self.events.select(*cols)

    def of_class(self, cls: str, alias: str) -> DataFrame:
        """Events of class ``cls`` keyed by their class rank ``{alias}_rank``."""
        cols = [F.col(self.key), F.col(f"n_{cls}").alias(f"{alias}_rank"), F.col(self.id_col).alias(f"{alias}_id"),
                F.col(POS).alias(f"{alias}_pos")]
        cols += [F.col(f"n_{c}").alias(f"{alias}_n_{c}") for c in self.classes]
        if self.time_col:
            cols.append(F.col(self.time_col).alias(f"{alias}_time"))
        return self.events.filter(F.col(f"is_{cls}")).select(*cols)


def index_events(df: DataFrame, key: str, order: Sequence[str], block: Column, id_col: str,
                 classes: dict[str, Column], time_col: str | None = None, materialize: bool = True) -> Indexed:
    """Positions and per-class running counts of every event of each key.

    Pattern steps join the index several times, so by default it is written once under the
    checkpoint root and every step reads that table instead of recomputing the scan."""
    base = df.select(key, *dict.fromkeys([id_col, *order, *([time_col] if time_col else [])]),
                     *[pred.alias(f"is_{c}") for c, pred in classes.items()])
    aggs = {POS: ("count", F.lit(1))}
    for c in classes:
        aggs[f"n_{c}"] = ("count", F.when(F.col(f"is_{c}"), F.lit(1)))
    ranked = scan.running(base, [key], [F.col(c) for c in order], block, aggs)
    if materialize:
        from cellstream.session import materialize as write_once

        ranked = write_once(ranked, "pattern-index")
    return Indexed(ranked, key, id_col, time_col, dict(classes))


def _starts(ix: Indexed, cls: str, lengths: Sequence[int]) -> DataFrame:
    """Runs of ``n`` consecutive events of class ``cls`` (other events skipped), for each ``n`` in
    ``lengths``: columns key, ``last_pos``, ``last_n_*`` of the run's last event, ``first_*`` of its
    first event and ``start_ids``."""
    last = ix.of_class(cls, "l")
    out = []
    for n in lengths:
        cur = last.withColumn("start_ids", F.array(F.col("l_id")))
        first_rank = "l_rank"
        for back in range(1, n):
            prev = ix.of_class(cls, f"p{back}").select(
                F.col(ix.key).alias(f"p{back}_key"), F.col(f"p{back}_rank"), F.col(f"p{back}_id"),
                *[F.col(f"p{back}_n_{c}") for c in ix.classes],
                *([F.col(f"p{back}_time")] if ix.time_col else []))
            cur = cur.join(prev, [cur[ix.key] == prev[f"p{back}_key"],
                                  cur["l_rank"] - F.lit(back) == prev[f"p{back}_rank"]])
            cur = cur.drop(f"p{back}_key").withColumn("start_ids", F.concat(F.array(F.col(f"p{back}_id")), F.col("start_ids")))
            first_rank = f"p{back}"
        cols = [ix.key, F.col("l_pos").alias("last_pos"), "start_ids"]
        cols += [F.col(f"l_n_{c}").alias(f"last_n_{c}") for c in ix.classes]
        if n == 1:
            cols += [F.col(f"l_n_{c}").alias(f"first_n_{c}") for c in ix.classes]
            if ix.time_col:
                cols += [F.col("l_time").alias("first_time"), F.col("l_time").alias("last_time")]
        else:
            cols += [F.col(f"{first_rank}_n_{c}").alias(f"first_n_{c}") for c in ix.classes]
            if ix.time_col:
                cols += [F.col(f"{first_rank}_time").alias("first_time"), F.col("l_time").alias("last_time")]
        out.append(cur.select(*cols))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def _next_event(ix: Indexed, runs: DataFrame, alias: str = "x") -> DataFrame:
    """Attach the event right after each run (inner join: the event must exist)."""
    nxt = ix.at_position(alias).withColumnRenamed(ix.key, f"{alias}_key")
    cond = [runs[ix.key] == nxt[f"{alias}_key"], runs["last_pos"] + F.lit(1) == nxt[f"{alias}_pos"]]
    return runs.join(nxt, cond).drop(f"{alias}_key")


def _nth_of_class_after(ix: Indexed, df: DataFrame, cls: str, count_col: str, n: int, alias: str,
                        how: str = "inner") -> DataFrame:
    """Attach the ``n``-th event of class ``cls`` after a point whose class count is ``count_col``."""
    tbl = ix.of_class(cls, alias).select(ix.key, F.col(f"{alias}_rank"), F.col(f"{alias}_id"),
                                          *([F.col(f"{alias}_time")] if ix.time_col else []))
    tbl = tbl.withColumnRenamed(ix.key, f"{alias}_key")
    cond = [df[ix.key] == tbl[f"{alias}_key"], df[count_col] + F.lit(n) == tbl[f"{alias}_rank"]]
    return df.join(tbl, cond, how).drop(f"{alias}_key")


def with_optional_second(ix: Indexed, first: DataFrame, cls: str, first_alias: str) -> DataFrame:
    """Matches ending at ``first_alias`` plus those extended by the next ``cls`` event after it."""
    one = first.withColumn("next_ids", F.array(F.col(f"{first_alias}_id")))
    two = _nth_of_class_after(ix, first, cls, f"{first_alias}_n_{cls}", 1, "z")
    two = two.withColumn("next_ids", F.array(F.col(f"{first_alias}_id"), F.col("z_id")))
    cols = [ix.key, "start_ids", "next_ids"]
    return one.select(*cols).unionByName(two.select(*cols))


def pattern_next(ix: Indexed, a: str, c: str, times: Sequence[int] = (1, 2)) -> DataFrame:
    """One or two ``a`` (others skipped between them), the very next event a ``c``, optionally the
    next ``c`` after it."""
    runs = _next_event(ix, _starts(ix, a, times))
    first = runs.filter(F.col(f"x_is_{c}"))
    return with_optional_second(ix, first, c, "x")


def pattern_followed_by(ix: Indexed, a: str, c: str, times: Sequence[int] = (1, 2)) -> DataFrame:
    """One or two ``a``, the first later ``c`` (anything skipped), optionally the next ``c``."""
    runs = _starts(ix, a, times)
    first = _nth_of_class_after(ix, runs, c, f"last_n_{c}", 1, "x")
    first = first.withColumn(f"x_n_{c}", F.col(f"last_n_{c}") + F.lit(1))
    return with_optional_second(ix, first, c, "x")


def pattern_not_next(ix: Indexed, a: str, c: str, times: Sequence[int] = (1, 2)) -> DataFrame:
    """One or two ``a`` whose next event exists and is not a ``c``."""
    runs = _next_event(ix, _starts(ix, a, times))
    return runs.filter(~F.col(f"x_is_{c}")).select(ix.key, "start_ids")


def pattern_not_followed_by(ix: Indexed, a: str, b: str, c: str, times: Sequence[int] = (1, 2)) -> DataFrame:
    """One or two ``a``, the very next event a ``c``, with no ``b`` from the first ``a`` on."""
    runs = _next_event(ix, _starts(ix, a, times))
    ok = runs.filter(F.col(f"x_is_{c}") & (F.col(f"last_n_{b}") == F.col(f"first_n_{b}")))
    return ok.select(ix.key, "start_ids", F.array(F.col("x_id")).alias("next_ids"))


def pattern_greedy(ix: Indexed, a: str, b: str, times: Sequence[int] = (2, 3)) -> DataFrame:
    """``times`` consecutive ``a`` taken greedily, the very next event a ``b`` that is not an
    ``a``, optionally the next ``b`` after it."""
    runs = _next_event(ix, _starts(ix, a, times))
    first = runs.filter(F.col(f"x_is_{b}") & ~F.col(f"x_is_{a}"))
    return with_optional_second(ix, first, b, "x")


def pattern_until(ix: Indexed, a: str, stop: str) -> DataFrame:
    """Every run of one or more consecutive ``a`` between two ``stop`` events (the stop event is
    not part of the match)."""
    ev = ix.of_class(a, "e")
    stretch = [F.col(ix.key), F.col(f"e_n_{stop}")]
    w = Window.partitionBy(*stretch).orderBy("e_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # For each a-event, the a-events of its stretch up to it; every suffix is a match ending here.
    upto = ev.withColumn("_ids", F.collect_list("e_id").over(w))
    n = F.size("_ids")
    suffixes = F.transform(F.sequence(F.lit(1), n), lambda i: F.slice(F.col("_ids"), i, n - i + F.lit(1)))
    return upto.select(ix.key, F.explode(suffixes).alias("start_ids"))


def adjacent_triples(df: DataFrame, key: str, order: Sequence[str], block: Column, id_col: str, time_col: str,
                     is_match: Column, within: int) -> DataFrame:
    """Three adjacent events of a key (in ``order``) all passing ``is_match``, with last time minus
    first time below ``within``.  One balanced neighbour scan finds the next two events of every
    event; columns ``f_id, s_id, t_id, f_time, t_time``."""
    base = df.select(key, *dict.fromkeys([id_col, *order, time_col]), F.coalesce(is_match, F.lit(False)).alias("_m"))
    out = scan.neighbours(base, [key], [F.col(c) for c in order], block, [id_col, time_col, "_m"], lead=2)
    hit = F.col("_m") & F.coalesce(F.col("_next1._m"), F.lit(False)) & F.coalesce(F.col("_next2._m"), F.lit(False))
    return (out.filter(hit & (F.col(f"_next2.{time_col}") - F.col(time_col) < F.lit(within)))
            .select(key, F.col(id_col).alias("f_id"), F.col(f"_next1.{id_col}").alias("s_id"),
                    F.col(f"_next2.{id_col}").alias("t_id"), F.col(time_col).alias("f_time"),
                    F.col(f"_next2.{time_col}").alias("t_time")))


def login_relaxed(ix: Indexed, fail: str, within: int) -> DataFrame:
    """A ``fail``, the very next event also ``fail``, then the first later ``fail``; all within
    ``within`` of the first."""
    first = ix.of_class(fail, "f").select(ix.key, "f_id", "f_pos", "f_time", F.col(f"f_n_{fail}").alias("f_rank"))
    nxt = ix.at_position("s").filter(F.col(f"s_is_{fail}")).select(
        F.col(ix.key).alias("s_key"), "s_pos", "s_id", "s_time")
    pair = first.join(nxt, [first[ix.key] == nxt["s_key"], first["f_pos"] + F.lit(1) == nxt["s_pos"]]).drop("s_key")
    third = ix.of_class(fail, "t").select(F.col(ix.key).alias("t_key"), "t_rank", "t_id", "t_time")
    out = pair.join(third, [pair[ix.key] == third["t_key"], pair["f_rank"] + F.lit(2) == third["t_rank"]]).drop("t_key")
    return out.filter(F.col("t_time") - F.col("f_time") < F.lit(within))


def pattern_followed_by_any(ix: Indexed, a: str, c: str, times: Sequence[int] = (1, 2)) -> DataFrame:
    """One or two ``a``, then *any* later ``c``, optionally the next ``c`` after it.

    Every later ``c`` starts a branch, so matches are not listed one by one: each run of ``a`` has one
    row with its first and last later ``c`` and the number of them.  The branches are these ``c`` in
    order, each alone and, but for the last, with the next one."""
    runs = _starts(ix, a, times)
    cs = ix.of_class(c, "x").select(F.col(ix.key).alias("x_key"), "x_rank", "x_id")
    ends = cs.groupBy("x_key").agg(F.max("x_rank").alias("total"), F.max_by("x_id", "x_rank").alias("last_next_id"))
    later = runs.join(ends, (runs[ix.key] == ends["x_key"]) & (runs[f"last_n_{c}"] < ends["total"])).drop("x_key")
    first = later.join(cs, (later[ix.key] == cs["x_key"]) & (later[f"last_n_{c}"] + F.lit(1) == cs["x_rank"]))
    return first.select(ix.key, "start_ids", F.col("x_id").alias("first_next_id"), "last_next_id",
                        (F.col("total") - F.col(f"last_n_{c}")).alias("next_count"))


@dataclass
class Step:
    """One step of a pattern: events matching ``cls`` (a class of the index), ``lo..hi`` times
    (other events skipped between repetitions), reached from the previous step by ``contiguity``:

    * ``next``: the very next event; ``followed_by``: the first later matching event;
    * ``not_next``: the next event exists and does not match (it may still belong to a later step);
    * ``not_followed_by``: no match from the start of the previous step to the next step.

    An ``optional`` step may be missing.  After a ``greedy`` step the next event must not match it."""

    cls: str
    contiguity: str = "next"
    lo: int = 1
    hi: int = 1
    optional: bool = False
    greedy: bool = False


def match_steps(ix: Indexed, steps: Sequence[Step], within: int | None = None) -> DataFrame:
    """Every match of a sequence of steps per key; one row per match with the key and one id array
    per step that takes events (``step_0``, ``step_1``, ...; empty where an optional step is missing).
    ``within`` bounds last minus first time.

    The first step may start at any event; each later step extends the partial matches by an
    equi-join on the next position or on the class rank, so the work per step is one join.  For runs
    up to a stop event and for any later event, whose matches multiply, there are
    :func:`pattern_until` and :func:`pattern_followed_by_any`."""
    ways = [list(enumerate(steps))]
    for j, step in enumerate(steps):
        if step.optional:
            ways += [[s for s in way if s[0] != j] for way in ways]
    shown = [f"step_{j}" for j, step in enumerate(steps) if not step.contiguity.startswith("not_")]
    none = F.array().cast(f"array<{ix.events.schema[ix.id_col].dataType.simpleString()}>")
    out = None
    for way in ways:
        found = _match_way(ix, way, within)
        found = found.select(ix.key, *[F.col(s) if s in found.columns else none.alias(s) for s in shown])
        out = found if out is None else out.unionByName(found)
    return out


def _match_way(ix: Indexed, way: Sequence[tuple[int, Step]], within: int | None) -> DataFrame:
    """Matches in which every given (number, step) takes part."""
    (j, step), shown = way[0], [f"step_{way[0][0]}"]
    if step.contiguity.startswith("not_") or way[-1][1].contiguity == "not_followed_by":
        raise ValueError("a pattern starts with a step that takes events and does not end with not_followed_by")
    counts = [f"{edge}_n_{c}" for edge in ("first", "last") for c in ix.classes]
    cur = _starts(ix, step.cls, range(step.lo, step.hi + 1)).withColumnRenamed("start_ids", shown[0])
    greedy, banned = step.cls if step.greedy else None, []
    for j, step in way[1:]:
        if greedy and step.contiguity != "next":
            raise ValueError("a greedy step needs a step reached by next after it")
        if step.contiguity == "not_next":
            cur = _next_event(ix, cur).filter(~F.col(f"x_is_{step.cls}")).select(cur.columns)
            continue
        if step.contiguity == "not_followed_by":
            banned.append(step.cls)
            continue
        if step.contiguity == "next":
            head = _next_event(ix, cur).filter(F.col(f"x_is_{step.cls}"))
            if greedy:
                head = head.filter(~F.col(f"x_is_{greedy}"))
        elif step.contiguity == "followed_by":
            later = ix.at_position("x").filter(F.col(f"x_is_{step.cls}")).withColumnRenamed(ix.key, "x_key")
            head = cur.join(later, [cur[ix.key] == later["x_key"],
                                    cur[f"last_n_{step.cls}"] + F.lit(1) == later[f"x_n_{step.cls}"]])
        else:
            raise ValueError(f"unknown contiguity {step.contiguity!r}")
        for cls in banned:
            head = head.filter(F.col(f"x_n_{cls}") - F.col(f"x_is_{cls}").cast("int") == F.col(f"first_n_{cls}"))
        grown = head.select(ix.key, *shown, "first_time", F.array("x_id").alias(f"step_{j}"), F.col("x_pos").alias("_pos"),
                            F.col(f"x_n_{step.cls}").alias("_rank"), *[F.col(f"x_n_{c}").alias(f"first_n_{c}") for c in ix.classes])
        sized = grown if step.lo == 1 else None
        for n in range(2, step.hi + 1):
            more = ix.of_class(step.cls, "r").select(F.col(ix.key).alias("r_key"), "r_rank", "r_id", "r_pos")
            grown = grown.join(more, [grown[ix.key] == more["r_key"], grown["_rank"] + F.lit(1) == more["r_rank"]])
            grown = (grown.withColumn(f"step_{j}", F.concat(F.col(f"step_{j}"), F.array("r_id"))).withColumn("_pos", F.col("r_pos"))
                     .withColumn("_rank", F.col("r_rank")).drop("r_key", "r_rank", "r_id", "r_pos"))
            if n >= step.lo:
                sized = grown if sized is None else sized.unionByName(grown)
        shown.append(f"step_{j}")
        # The class counts and the time at the new last event, for the step after it.
        last = ix.at_position("q").select(F.col(ix.key).alias("q_key"), F.col("q_pos").alias("last_pos"), F.col("q_time").alias("last_time"),
                                          *[F.col(f"q_n_{c}").alias(f"last_n_{c}") for c in ix.classes])
        cur = sized.join(last, [sized[ix.key] == last["q_key"], sized["_pos"] == last["last_pos"]]).select(
            ix.key, *shown, "last_pos", "first_time", "last_time", *counts)
        if within is not None:
            cur = cur.filter(F.col("last_time") - F.col("first_time") < F.lit(within))
        greedy, banned = step.cls if step.greedy else None, []
    if within is not None:
        cur = cur.filter(F.col("last_time") - F.col("first_time") < F.lit(within))
    return cur
