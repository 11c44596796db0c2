"""Keyed state processors for streams: partial pattern matches kept per key in Spark's state
store between micro-batches.

Each processor receives a key's new rows of one micro-batch, orders them, continues from the saved
state, emits the matches completed by these rows and saves the (bounded) state it needs next.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

GREEDY_OUT = "source_id long, start_ids array<long>, next_ids array<long>"
GREEDY_STATE = "last_a array<long>, prev_is_a boolean, pending array<array<long>>, pending_b long"


def greedy_pattern(lo: int = 2, hi: int = 3):
    """Processor for ``lo..hi`` a-events taken greedily, then at once a three-character event that
    is not an a-event, optionally the next three-character event.

    State: the last ``hi`` a-event ids, whether the latest event was an a-event, and the starts
    waiting for the next three-character event after their second part (at most ``hi - lo + 1``).
    """

    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_a, prev_is_a, pending, pending_b = [], False, [], None
        if state.exists:
            s = state.get
            last_a, prev_is_a = list(s[0]), bool(s[1])
            pending, pending_b = [list(p) for p in s[2]], s[3]
        new = pd.concat(list(batches)).sort_values("id")
        out = []
        for i, is_a, is_t3 in zip(new["id"], new["is_a"], new["is_t3"]):
            i = int(i)
            if is_t3 and pending:
                out.extend((key[0], p, [int(pending_b), i]) for p in pending)
                pending, pending_b = [], None
            if prev_is_a and is_t3 and not is_a:
                starts = [last_a[-n:] for n in range(lo, hi + 1) if len(last_a) >= n]
                out.extend((key[0], st, [i]) for st in starts)
                pending, pending_b = starts, i
            if is_a:
                last_a = (last_a + [i])[-hi:]
            prev_is_a = bool(is_a)
        state.update((last_a, prev_is_a, pending, pending_b))
        yield pd.DataFrame(out, columns=["source_id", "start_ids", "next_ids"])

    return process


INACTIVITY_OUT = "sid string, call_out string, first_time long, last_time long, silent boolean"
INACTIVITY_STATE = "stations array<string>, callers array<string>, first_times array<long>, last_times array<long>"


def inactivity_timers(gap: int):
    """Processor with one event-time timer per caller: every call re-arms its caller's timer at the
    last call time plus ``gap``.

    It returns spans of calls that follow each other within ``gap``.  A span is ``silent`` once its
    timer has passed (the watermark goes beyond it, or a later call of the caller comes after it),
    which is the alert.  Spans changed by the batch whose timers are still pending are returned too,
    and a call too old for its caller's pending span makes a span of its own, so together the spans
    cover every call, in whatever order they came.

    A group is a hash bucket of stations' callers, so a busy station spreads over many groups, and their
    number does not grow with that of the stations.  A group holds the timers of its callers, and its
    event-time timeout is set to the earliest of them."""

    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spans: dict = {}  # by station and caller
        if state.exists:
            spans = {(s, c): (int(first), int(last)) for s, c, first, last in zip(*state.get)}
        out, changed = [], {}
        if not state.hasTimedOut:
            rows = pd.concat(list(batches)).sort_values(["call_time", "seq"])
            for caller, t in zip(zip(rows["sid"], rows["call_out"]), rows["call_time"].tolist()):
                first, last = spans.get(caller, (t, t))
                if t < first - gap:
                    out.append((*caller, t, t, True))
                    continue
                if t > last + gap:
                    out.append((*caller, first, last, True))
                    first = last = t
                spans[caller] = changed[caller] = (min(first, t), max(last, t))
        wm = state.getCurrentWatermarkMs()
        for caller in [c for c, (_, last) in spans.items() if last + gap <= wm]:
            out.append((*caller, *spans.pop(caller), True))
            changed.pop(caller, None)
        out.extend((*caller, *span, False) for caller, span in changed.items())
        if spans:
            state.update((*map(list, zip(*spans)), *map(list, zip(*spans.values()))))
            state.setTimeoutTimestamp(min(last for _, last in spans.values()) + gap)
        else:
            state.remove()
        yield pd.DataFrame(out, columns=["sid", "call_out", "first_time", "last_time", "silent"])

    return process
