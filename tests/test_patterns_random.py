"""Pattern operators against direct sequential versions on many random event sequences.

Names include upper case, a leading space, empty and null names; blocks are tiny so positions
carry across block boundaries."""

import random

import pytest
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators import patterns
from cellstream.plans.ops import op_classes

NAMES = ["a1", "a12", "a2", "b1", "b12", "c1", "c12", "c3", "A1", " a1", "", None, "d12"]


def _cls(name):
    n = name or ""
    return {"a": n.startswith("a"), "b": n.startswith("b"), "c": n.startswith("c"), "t3": len(n) == 3}


def _seqs(seed, sources=40, max_len=30):
    rnd = random.Random(seed)
    rows, seqs, nid = [], {}, 1
    for s in range(sources):
        seq = []
        for _ in range(rnd.randrange(0, max_len)):
            name = rnd.choice(NAMES)
            rows.append((nid, s, name, "add", nid))
            seq.append((nid, _cls(name)))
            nid += 1
        seqs[s] = seq
    return rows, seqs


def _starts(seq, i, lengths, cls="a"):
    """Runs of n class events (others skipped) ending at position i."""
    prev = [j for j in range(i) if seq[j][1][cls]]
    return [prev[len(prev) - (n - 1):] + [i] if n > 1 else [i] for n in lengths if len(prev) >= n - 1]


def _next_of(seq, j, cls):
    return next((k for k in range(j + 1, len(seq)) if seq[k][1][cls]), None)


def brute(seqs, kind):
    out = set()
    for s, seq in seqs.items():
        ids = [e[0] for e in seq]
        for i, (_, c) in enumerate(seq):
            if kind == "until":
                continue
            if not c["a"]:
                continue
            lengths = (2, 3) if kind == "greedy" else (1, 2)
            starts = _starts(seq, i, lengths)
            nxt = i + 1 if i + 1 < len(seq) else None
            firsts = []
            if kind in ("next", "not_followed_by"):
                if nxt is not None and seq[nxt][1]["c"]:
                    firsts = [nxt]
            elif kind == "followed_by":
                f = _next_of(seq, i, "c")
                firsts = [f] if f is not None else []
            elif kind == "greedy":
                if nxt is not None and seq[nxt][1]["t3"] and not seq[nxt][1]["a"]:
                    firsts = [nxt]
            elif kind == "not_next":
                if nxt is not None and not seq[nxt][1]["c"]:
                    for st in starts:
                        out.add((s, tuple(ids[k] for k in st), ()))
                continue
            for st in starts:
                if kind == "not_followed_by" and any(seq[k][1]["b"] for k in range(st[0], i)):
                    continue
                for f in firsts:
                    out.add((s, tuple(ids[k] for k in st), (ids[f],)))
                    if kind != "not_followed_by":
                        cls = "t3" if kind == "greedy" else "c"
                        z = _next_of(seq, f, cls)
                        if z is not None:
                            out.add((s, tuple(ids[k] for k in st), (ids[f], ids[z])))
        if kind == "until":
            stretch = []
            for i, (_, c) in enumerate(seq + [(None, {"a": False, "b": True, "c": False, "t3": False})]):
                if c["b"]:
                    for a in range(len(stretch)):
                        for z in range(a, len(stretch)):
                            out.add((s, tuple(stretch[a:z + 1]), ()))
                    stretch = []
                elif c["a"]:
                    stretch.append(seq[i][0])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_patterns_match_sequential_versions(spark, seed):
    rows, seqs = _seqs(seed)
    df = spark.createDataFrame(rows, "id long, source_id long, name string, operate_type string, time long")
    ix = patterns.index_events(df, "source_id", ["id"], floor_div(F.col("id"), 3), "id", op_classes(),
                               time_col="time")
    runs = {
        "next": patterns.pattern_next(ix, "a", "c"),
        "followed_by": patterns.pattern_followed_by(ix, "a", "c"),
        "not_next": patterns.pattern_not_next(ix, "a", "c"),
        "not_followed_by": patterns.pattern_not_followed_by(ix, "a", "b", "c"),
        "greedy": patterns.pattern_greedy(ix, "a", "t3", (2, 3)),
        "until": patterns.pattern_until(ix, "a", "b"),
    }
    for kind, df_out in runs.items():
        got = {(r.source_id, tuple(r.start_ids), tuple(r.next_ids) if "next_ids" in df_out.columns else ())
               for r in df_out.collect()}
        assert got == brute(seqs, kind), kind
