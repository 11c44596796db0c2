"""Least-cost repair of conversations whose turns are missing, repeated, blank, cut off or misattributed.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  Four states say what has been written so far: nothing, the system turn, a user turn, an assistant
turn.  Every turn is kept (K), given the role that is due (R) or deleted (D), and turns can be inserted (I).

The cheapest edits are found by divide and conquer: a forward and a backward pass give the cost of each
state in the middle, the best crossing is fixed, and each half is solved on its own, so that only
vectors of four states are held.  Long conversations are cut into blocks of turns.  A block acts like one
turn with its own table of costs, so the same search first fixes the states between the blocks, and the
blocks are then solved by different tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import inf

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellstream.session import materialize

START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Insertions that end a conversation soundly from each state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
BLOCK_BITS = 12
SPACES = r"\x20\x09-\x0D"

# For each state before a turn or block and each state after it: the least cost, and the place of its
# edits in the alphabetical order of all edits from that first state.
Table = Sequence[Sequence[tuple[float, int]]]


@lru_cache(maxsize=64)
def turn_edits(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest insertions and edit that lead over one turn, by the states before and after it.

    ``code`` is the initial of the turn's role (``x`` if it has no place in a conversation), upper case
    if the turn is truncated; a turn that must go is ``-``."""
    extra = TRUNCATED if code.isupper() else 0
    keeps = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}.get(code.lower(), {})
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserts in range(3):
            options = [(state, DELETE, "D")]
            if code != "-":
                options.append((DUE[state], REROLE + extra, "R"))
                if state in keeps:
                    options.append((keeps[state], extra, "K"))
            for after, cost, edit in options:
                found = (cost + INSERT * inserts, "I" * inserts + edit)
                best[before, after] = min(found, best.get((before, after), found))
            state = DUE[state]
    return best


@lru_cache(maxsize=64)
def turn_table(code: str) -> Table:
    edits = turn_edits(code)
    order = {edit: k for k, edit in enumerate(sorted({e for _, e in edits.values()}))}
    return [[(edits[a, b][0], order[edits[a, b][1]]) if (a, b) in edits else (inf, 0) for b in range(4)] for a in range(4)]


def forward(steps: Sequence[Table], start: int) -> list[tuple[float, int]]:
    """Least cost of each state after all steps, and the alphabetical place of its least edits.

    Edits that lead to different states differ before either ends, so their order never changes later."""
    costs = [(0, 0) if s == start else (inf, 0) for s in range(4)]
    for table in steps:
        found = []
        for after in range(4):
            found.append(min((costs[b][0] + table[b][after][0], costs[b][1], table[b][after][1]) for b in range(4)))
        order = {key: k for k, key in enumerate(sorted({f[1:] for f in found if f[0] < inf}))}
        costs = [(f[0], order.get(f[1:], 0)) for f in found]
    return costs


def backward(steps: Sequence[Table], end: int) -> list[float]:
    """Least cost from each state before the steps to ``end``."""
    costs = [0 if s == end else inf for s in range(4)]
    for table in reversed(steps):
        costs = [min(table[b][a][0] + costs[a] for a in range(4)) for b in range(4)]
    return costs


def crossings(steps: Sequence[Table], start: int, end: int) -> list[int]:
    """States before each step and after the last one, on the alphabetically least of the cheapest ways."""
    found, parts = [start], [(0, len(steps), start, end)]
    while parts:
        low, high, first, last = parts.pop()
        if high - low == 1:
            found.append(last)
        elif high > low:
            middle = (low + high) // 2
            ahead, behind = forward(steps[low:middle], first), backward(steps[middle:high], last)
            state = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
            parts += [(middle, high, state, last), (low, middle, first, state)]
    return found


def final_state(steps: Sequence[Table], start: int = START) -> int:
    """The state after the last turn from which the conversation is closed."""
    ends = forward(steps, start)
    return min(range(4), key=lambda s: (ends[s][0] + INSERT * len(CLOSING[s]), ends[s][1]))


@lru_cache(maxsize=1 << 16)
def block_table(codes: str) -> Table:
    steps = [turn_table(c) for c in codes]
    return [forward(steps, s) for s in range(4)]


@lru_cache(maxsize=1 << 16)
def block_edits(codes: str, start: int, end: int) -> tuple[list[str], list[int]]:
    """Edits of every turn of a block (insertions before it first), and the state before each turn."""
    states = crossings([turn_table(c) for c in codes], start, end)
    return [turn_edits(c)[a, b][1] for c, a, b in zip(codes, states, states[1:])], states


def judged_turns(turns: DataFrame) -> DataFrame:
    """``place`` of every turn in the order of all conversations, and its ``fault``.

    ``place`` comes from a sort by ranges, which spreads a long conversation over tasks."""
    ordered = turns.withColumn("digest", F.md5(F.col("text").cast("binary")))
    ordered = ordered.repartitionByRange("conv", "turn", "role", "digest").sortWithinPartitions("conv", "turn", "role", "digest")
    placed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))
    return placed.join(firsts, "place", "left").select("conv", "turn", "role", "text", "place", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound; among equal ones the alphabetically least.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (not ended by ``.``, ``!`` or ``?``).  Blank and repeated turns must go.

    One row per edit, in the order of ``place`` and ``step``: the conversation, ``turn``, ``fault``, ``edit`` (K, R, D or
    I), the role before (``old_role``, null if inserted) and after it (``role``, null if deleted), ``text`` and
    ``cost``.  Turns are taken in their order, null first, and by role and text where they tie.  Null roles and texts
    count as one space.  An empty table gives no rows; other columns are left out."""
    kind = turns.schema[conversation].dataType
    turns = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    judged = materialize(judged_turns(turns), "judged-turns")
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    listed = F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = judged.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(listed.alias("turns"))
    blocks = blocks.select("conv", "block", F.col("turns.place").alias("places"), F.concat_ws("", "turns.code").alias("codes"))
    # One entry for thousands of turns; short conversations, nearly all, have one or two.
    whole = materialize(blocks, "turn-blocks")

    def summarize(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tables = [[x for row in block_table(c) for cost, rank in row for x in (-1 if cost == inf else cost, rank)] for c in batch["codes"]]
            yield batch[["conv", "block"]].assign(table=tables)

    def connect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv, found in zip(batch["conv"], batch["blocks"]):
                tables = [[[(inf if t[8 * a + 2 * b] < 0 else t[8 * a + 2 * b], t[8 * a + 2 * b + 1]) for b in range(4)] for a in range(4)] for t in (f["table"].tolist() for f in found)]
                states = crossings(tables, START, final_state(tables))
                out += [(conv, f["block"], a, b, k == len(found)) for k, (f, a, b) in enumerate(zip(found, states, states[1:]), 1)]
            yield pd.DataFrame(out, columns=["conv", "block", "start", "end", "last"])

    def edit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for places, codes, start, end, last in zip(batch["places"], batch["codes"], batch["start"], batch["end"], batch["last"]):
                edits, states = block_edits(codes, start, end)
                out += zip(places.tolist(), edits, states)
                if last and CLOSING[end]:
                    out.append((int(places[-1]), "+" + CLOSING[end], end))
            yield pd.DataFrame(out, columns=["place", "edits", "state"])

    name = kind.simpleString()
    tables = whole.select("conv", "block", "codes").mapInPandas(summarize, f"conv {name}, block long, table array<long>")
    lists = tables.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", "table"))).alias("blocks"))
    states = lists.mapInPandas(connect, f"conv {name}, block long, start int, end int, last boolean")
    edits = whole.join(states, ["conv", "block"]).select("places", "codes", "start", "end", "last").mapInPandas(edit, "place long, edits string, state int")
    closing = F.col("edits").startswith("+")
    single = F.posexplode(F.split(F.ltrim("edits", F.lit("+")), "(?!^)(?!$)")).alias("step", "edit")
    steps = edits.select("place", "state", closing.alias("closing"), single)
    # Roles alternate from the state before the turn on; only a kept turn can be the system's.
    due = F.when((F.col("state") == USER) == (F.col("step") % 2 == 0), "assistant").otherwise("user")
    inserted = F.col("edit") == "I"
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") != "D", due)
    cost = (F.when(F.col("edit") == "R", REROLE).when(F.col("edit") == "D", DELETE).when(inserted, INSERT).otherwise(0)
            + F.when((F.col("fault") == "truncated") & F.col("edit").isin("K", "R"), TRUNCATED).otherwise(0))
    return judged.join(steps, "place").select(
        F.col("conv").alias(conversation), "place", (F.col("step") + F.when(F.col("closing"), 8).otherwise(0)).alias("step"), F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(~inserted, F.col("fault")).alias("fault"), "edit", F.when(~inserted, F.col("role")).alias("old_role"), new_role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.alias("cost"))


def repair_reports(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation from the edits of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the first and the last), turns per first fault, ``illegal`` (neighbouring
    turns whose roles cannot follow each other), ``cost``, ``audit`` (the edits in order) and ``repaired_sha256`` (of the
    repaired ``role:text`` lines).  The turns of a conversation are read in order and not held; a digest of
    the whole text needs one task for each conversation."""
    faults = ["blank", "duplicate", "truncated"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def closed() -> dict:
            turns = now["turns"]
            return {conversation: now["conv"], "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0, **{f: now[f] for f in faults},
                    "illegal": now["illegal"], "cost": now["cost"], "audit": "".join(now["audit"]), "repaired_sha256": now["sha"].hexdigest()}

        for batch in batches:
            out = []
            for conv, turn, fault, edit, old, role, text, cost in zip(*(batch.column(c).to_pylist() for c in names)):
                if now is None or now["conv"] != conv:
                    if now:
                        out.append(closed())
                    now = {"conv": conv, "turns": None, **dict.fromkeys(faults, 0), "illegal": 0, "cost": 0, "audit": [], "sha": hashlib.sha256(), "last": None, "lines": 0}
                now["audit"].append(edit)
                now["cost"] += cost
                if edit != "I":
                    if fault:
                        now[fault] += 1
                    now["illegal"] += now["last"] is not None and now["last"] + old[:1] not in ("su", "ua", "au")
                    now["last"] = old[:1]
                    if turn is not None:
                        seen = now["turns"] or (turn, turn, 1)
                        now["turns"] = (seen[0], turn, seen[2] + (turn != seen[1]))
                if edit != "D":
                    now["sha"].update(("\n" * (now["lines"] > 0) + role + ":" + text).encode())
                    now["lines"] += 1
            yield pa.RecordBatch.from_pylist(out, schema)
        if now:
            yield pa.RecordBatch.from_pylist([closed()], schema)

    names = [conversation, "turn", "fault", "edit", "old_role", "role", "text", "cost"]
    kind = repaired.schema[conversation].dataType
    counts = ["gaps", *faults, "illegal", "cost"]
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    schema = pa.schema([(conversation, arrow), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    ordered = repaired.repartition(conversation).sortWithinPartitions(conversation, "place", "step")
    return ordered.select(names).mapInArrow(run, f"`{conversation}` {kind.simpleString()}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
