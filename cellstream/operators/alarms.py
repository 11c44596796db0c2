"""Per-key alarms driven by timers, replayed over recorded times.

``inactivity_alert`` fires when a key stays silent for ``gap`` after a row.  ``failure_alarm``
arms a deadline on a first failure, cancels it on any other outcome and fires when the deadline
passes.  Both work per key in order and are balanced across a busy key (block scans, and for the
alarm, independent runs of consecutive failures).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators import scan
from cellstream.session import materialize


def inactivity_alert(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], block: Column,
                     gap: int, name: str = "alert_time") -> DataFrame:
    """One alert at ``time + gap`` for every row whose key has no next row within ``gap``."""
    out = scan.neighbours(df.select(*keys, *dict.fromkeys([time, *order])), keys,
                          [F.col(c) for c in order], block, [time], lead=1)
    nxt = F.col(f"_next1.{time}")
    due = F.col(time) + F.lit(gap)
    return out.filter(nxt.isNull() | (nxt > due)).select(*keys, due.alias(name))


def inactivity_alert_of_spans(spans: DataFrame, keys: Sequence[str], first: str, last: str, block: Column,
                              gap: int, name: str = "alert_time") -> DataFrame:
    """The alerts of :func:`inactivity_alert` from spans of rows without a longer silence inside.

    Spans of a key may overlap, touch or repeat each other; those at most ``gap`` apart are one.
    ``block`` must not decrease with ``first``."""
    spans = spans.groupBy(*keys, first).agg(F.max(last).alias(last))
    ends = scan.running(spans, keys, [F.col(first)], block, {"_end": ("max", F.col(last))})
    out = scan.neighbours(ends, keys, [F.col(first)], block, [first], lead=1)
    nxt, due = F.col(f"_next1.{first}"), F.col("_end") + F.lit(gap)
    return out.filter(nxt.isNull() | (nxt > due)).select(*keys, due.alias(name))


def _after_each(times: np.ndarray, gap: int) -> np.ndarray:
    """Deadline pending after the last of ``times`` if each of them in turn is the first to arm one."""
    again = np.searchsorted(times, times + gap)
    last = np.where(again < len(times), again, np.arange(len(times)))
    while (last[last] != last).any():
        last = last[last]
    return times[last] + gap


def _armed(times: np.ndarray, gap: int, due: int | None) -> list[int]:
    """Deadlines armed by failures at ``times`` (sorted) while ``due`` may be pending from before."""
    out: list[int] = []
    at = 0 if due is None else int(np.searchsorted(times, due))
    while at < len(times):
        out.append(int(times[at]) + gap)
        at = int(np.searchsorted(times, out[-1]))
    return out


def _long_run_deadlines(fails: DataFrame, key: str, time: str, gap: int, stretch: int) -> DataFrame:
    """Deadlines armed in runs of failures that outlast one, as ``(key, _run, _due)``.

    A run is cut into stretches of time.  For each, a short table tells which deadline it leaves
    pending for every one it may be entered with; the tables of a run are linked in order, and then the
    stretches are resolved apart.  A task holds one stretch, whose distinct times are bounded."""
    names = [key, "_run", "_stretch"]
    parts = fails.groupBy(key, "_run", floor_div(F.col(time), stretch).alias("_stretch")).agg(F.sort_array(F.collect_set(time)).alias("_times"))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.select(names).schema)

    def outcomes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, leaves = [], []
            for number, times in zip(batch["_stretch"], batch["_times"]):
                after = _after_each(times, gap)
                # Deadlines from before the stretch end at most one gap into it.
                near = int(np.searchsorted(times, number * stretch + gap)) + 1
                kept = np.flatnonzero(np.diff(after[:near], append=-1))
                first.append(times[kept])
                leaves.append(after[kept])
            yield batch[names].assign(_first=first, _leaves=leaves)

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for owner, run, found in zip(batch[key], batch["_run"], batch["_found"]):
                due = None
                for part in found:
                    out.append((owner, run, part["_stretch"], due))
                    at = 0 if due is None else int(np.searchsorted(part["_first"], due))
                    if at < len(part["_first"]):
                        due = int(part["_leaves"][at])
            yield pd.DataFrame(out, columns=[*names, "_pending"]).astype({"_pending": "Int64"})

    def resolve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            due = [_armed(times, gap, None if pd.isna(p) else int(p)) for times, p in zip(batch["_times"], batch["_pending"])]
            yield batch[[key, "_run"]].assign(_due=due).explode("_due").dropna(subset="_due").astype({"_due": "int64"})

    found = parts.mapInPandas(outcomes, kind + ", _first array<long>, _leaves array<long>")
    found = found.groupBy(key, "_run").agg(F.sort_array(F.collect_list(F.struct("_stretch", "_first", "_leaves"))).alias("_found"))
    entered = found.mapInPandas(link, kind + ", _pending long")
    return parts.join(entered, names).mapInPandas(resolve, kind.rsplit(", ", 1)[0] + ", _due long")


def failure_alarm(df: DataFrame, key: str, time: str, order: Sequence[str], block: Column, is_failure: Column, gap: int,
                  name: str = "alarm_time", pending: str | None = None, stretch: int = 600_000) -> DataFrame:
    """Alarm per key when failures continue for ``gap`` after a first failure.

    A failure with no pending deadline arms ``time + gap``; later failures do not move it; any other row
    cancels it.  The deadline fires when the key's next row arrives at or after it (that row is then handled
    with nothing pending) or at end of input.  ``pending`` names a column that tells the latter apart.

    Each run of consecutive failures is independent.  Most are shorter than ``gap`` and arm one deadline;
    longer ones are cut into pieces of ``stretch``, so one key that always fails is spread over tasks."""
    base = df.select(key, *dict.fromkeys([time, *order]), F.coalesce(is_failure, F.lit(False)).alias("_fail"))
    ranked = scan.running(base, [key], [F.col(c) for c in order], block, {"_run": ("count", F.when(~F.col("_fail"), F.lit(1)))})
    # The row of another kind that ends a run goes with it.
    rows = ranked.select(key, F.when(F.col("_fail"), F.col(time)).alias(time), F.when(~F.col("_fail"), F.col(time)).alias("_end"),
                         (F.col("_run") - F.when(F.col("_fail"), 0).otherwise(1)).alias("_run"))
    spans = rows.groupBy(key, "_run").agg(F.min(time).alias("_start"), F.max(time).alias("_last"), F.max("_end").alias("_end"))
    spans = materialize(spans.where("_start IS NOT NULL"), "failure-runs")
    short = F.col("_last") < F.col("_start") + F.lit(gap)
    long_runs = spans.where(~short).drop("_start")
    fails = rows.where(F.col(time).isNotNull()).select(key, time, "_run").join(long_runs.select(key, "_run"), [key, "_run"])
    out = spans.where(short).select(key, "_last", "_end", (F.col("_start") + F.lit(gap)).alias("_due")).unionByName(
        _long_run_deadlines(fails, key, time, gap, stretch).join(long_runs, [key, "_run"]).drop("_run"))
    # A later failure fires a deadline too; only a run's last one can be cancelled or wait.
    waits = (F.col("_last") < F.col("_due")) & F.col("_end").isNull()
    kept = out.where((F.col("_last") >= F.col("_due")) | F.col("_end").isNull() | (F.col("_end") >= F.col("_due")))
    return kept.select(key, F.col("_due").alias(name), *([waits.alias(pending)] if pending else []))
