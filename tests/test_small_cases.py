"""Small hand-built inputs with known answers: token edge cases, pattern rules, alarm timers,
lateness and ties.  Rows include nulls and repeated records."""

from pyspark.sql import functions as F

from cellstream.functions.tokens import split_tokens, split_tokens_py
from cellstream.functions.windows import floor_div
from cellstream.operators import alarms, patterns, running, transforms
from cellstream.operators.lateness import watermark_offset
from cellstream.operators.windows import event_window_agg, longest_record, unpack_longest
from cellstream.plans.ops import index_ops

CALLS = [  # seq, sid, call_out, call_in, call_type, call_time, duration
    (1, "s1", "A", "X", "success", 1000, 10),
    (2, "s1", "B", "X", "success", 4000, 10),
    (3, "s2", "A", "Y", "fail", 6000, 0),
    (4, "s1", "A", "Y", "success", 7000, 3),
    (5, "s2", "B", "Y", "busy", 15000, 0),
    (6, "s1", "B", "X", "success", 9000, 20),
    (7, "s2", "A", "X", "success", 20000, 5),
    (8, "s1", "A", "Y", "success", 2000, 30),
    (9, "s1", "A", "Y", "fail", 2000, 0),
]
CALL_SCHEMA = "seq long, sid string, call_out string, call_in string, call_type string, call_time long, duration long"


def call_df(spark):
    # arrival order is seq; arrival_time rises with it
    return spark.createDataFrame(CALLS, CALL_SCHEMA).withColumn("arrival_time", F.col("seq") * 1000)


def test_tokens_edge_cases(spark):
    lines = ["a  b ", " a", "", "  ", "x\ty,", None]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.t for r in df.select(split_tokens("line").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty,"], None]
    assert [split_tokens_py(s) for s in lines[:5]] == got[:5]
    assert split_tokens_py(" \t a b \n", trim=True) == ["a", "b"]
    assert split_tokens_py("\t ", trim=True) == [""]


def test_running_total_and_changelog(spark):
    df = call_df(spark).filter(F.col("call_type") == "success")
    order = ["arrival_time", "seq"]
    blk = floor_div(F.col("arrival_time"), 2000)  # small blocks force carries across blocks
    tot = running.running_total(df, ["sid"], "duration", order, blk)
    s1 = [r.running_total for r in tot.filter("sid = 's1'").orderBy("seq").collect()]
    assert s1 == [10, 20, 23, 43, 73]
    log = running.changelog(df, ["sid"], "duration", order, blk)
    rows = sorted((r.sid, r.seq, r.total, r.is_add) for r in log.collect())
    assert ("s1", 1, 10, True) in rows and ("s1", 2, 10, False) in rows and ("s1", 2, 20, True) in rows
    adds = sum(1 for r in rows if r[3]) - sum(1 for r in rows if not r[3])
    assert adds == 2  # one live row per station


def test_gaps(spark):
    df = call_df(spark)
    order = ["arrival_time", "seq"]
    blk = floor_div(F.col("arrival_time"), 3000)
    prev = running.gap_since_previous(df, ["call_out"], "call_time", order, blk)
    got = {k: [r.gap_ms for r in prev.filter(F.col("call_out") == k).orderBy("seq").collect()] for k in "AB"}
    assert got == {"A": [5000, 1000, 13000, 18000], "B": [11000, 6000]}
    first = running.gap_since_first(df, ["call_out"], "call_time", order, blk)
    got = {k: [r.gap_ms for r in first.filter(F.col("call_out") == k).orderBy("seq").collect()] for k in "AB"}
    assert got == {"A": [5000, 6000, 19000, 1000, 1000], "B": [11000, 5000]}


def test_running_max_by_keeps_earlier_on_tie(spark):
    rows = [(1, 1, 2, 1), (1, 2, 4, 2), (1, 1, 6, 3), (1, 2, 6, 4), (2, 9, 1, 5)]
    df = spark.createDataFrame(rows, "k int, tag int, v int, seq long")
    out = running.running_max_by(df, ["k"], "v", ["seq"], floor_div(F.col("seq"), 2), carry=["tag", "v"])
    got = [(r.max_tag, r.max_v) for r in out.filter("k = 1").orderBy("seq").collect()]
    assert got == [(1, 2), (2, 4), (1, 6), (1, 6)]


def test_sliding_windows_and_longest_with_ties(spark):
    df = call_df(spark)
    cand = df.filter(F.col("call_type") == "success")
    sums = event_window_agg(cand, df, ["sid"], "call_time", ["arrival_time", "seq"], 10000, 5000, 10 ** 9,
                            [F.sum("duration").alias("s")])
    got = sorted((r.sid, r.window_start, r.s) for r in sums.collect())
    assert got == [("s1", -5000, 50), ("s1", 0, 73), ("s1", 5000, 23), ("s2", 15000, 5), ("s2", 20000, 5)]
    best = unpack_longest(event_window_agg(cand, df, ["sid"], "call_time", ["arrival_time", "seq"], 10000, 5000,
                                           10 ** 9, [longest_record("duration", ["arrival_time", "seq"], ["seq"])]),
                          ["sid"], ["seq"])
    got = sorted((r.sid, r.window_start, r.seq) for r in best.collect())
    assert [s for _, _, s in got] == [8, 8, 6, 7, 7]


def test_late_longest_call_final_state(spark):
    df = call_df(spark)
    cand = df.filter(F.col("call_type") == "success")
    off = watermark_offset(10000, 5000, 5000)
    best = unpack_longest(event_window_agg(cand, df, ["sid"], "call_time", ["arrival_time", "seq"], 10000, 10000,
                                           off, [longest_record("duration", ["arrival_time", "seq"], ["seq"])]),
                          ["sid"], ["seq"])
    got = sorted((r.sid, r.window_start, r.seq) for r in best.collect())
    # row 6 re-emits s1 [0, 10000) and wins; row 8 arrives too late and is left out
    assert got == [("s1", 0, 6), ("s2", 20000, 7)]


def test_failure_alarm_deadline_rules(spark):
    df = call_df(spark).filter(F.col("call_in").isNotNull()).withColumn("t", F.col("call_time"))
    out = alarms.failure_alarm(df, "call_in", "t", ["t", "seq"], floor_div(F.col("t"), 4000),
                               F.col("call_type") == "fail", 5000)
    assert sorted((r.call_in, r.alarm_time) for r in out.collect()) == [("Y", 7000)]


def test_failure_alarm_long_run_fires_repeatedly(spark):
    # one callee failing every second for 12 s, then a success: deadlines at 5000, 10000 fire
    rows = [("N", t * 1000, t, "fail") for t in range(0, 12)] + [("N", 12000, 12, "success")]
    df = spark.createDataFrame(rows, "call_in string, t long, seq long, call_type string")
    out = alarms.failure_alarm(df, "call_in", "t", ["t", "seq"], floor_div(F.col("t"), 3000),
                               F.col("call_type") == "fail", 5000)
    assert sorted(r.alarm_time for r in out.collect()) == [5000, 10000]


def test_inactivity_alerts(spark):
    df = call_df(spark)
    out = alarms.inactivity_alert(df, ["sid", "call_out"], "call_time", ["call_time", "seq"],
                                  floor_div(F.col("call_time"), 5000), 5000)
    got = sorted((r.sid, r.call_out, r.alert_time) for r in out.collect())
    assert got == [("s1", "A", 12000), ("s1", "B", 14000), ("s2", "A", 11000), ("s2", "A", 25000),
                   ("s2", "B", 20000)]


def _ops(spark, names, source=1):
    rows = [(i + 1, source, n, "add", i) for i, n in enumerate(names)]
    return index_ops(spark.createDataFrame(rows, "id long, source_id long, name string, operate_type string, time long"))


def _ids(df, names, cols=("start_ids", "next_ids")):
    out = []
    for r in df.collect():
        out.append(" / ".join(" ".join(names[i - 1] for i in r[c]) for c in cols if c in df.columns))
    return sorted(out)


SEQ = ["a1", "a2", "a12", "b11", "b12", "c3", "b13"]


def test_pattern_rules_on_mixed_sequence(spark):
    ix = _ops(spark, SEQ)
    assert _ids(patterns.pattern_next(ix, "a", "c"), SEQ) == []
    assert _ids(patterns.pattern_followed_by(ix, "a", "c"), SEQ) == sorted(
        ["a1 / c3", "a1 a2 / c3", "a2 / c3", "a2 a12 / c3", "a12 / c3"])
    assert _ids(patterns.pattern_until(ix, "a", "b"), SEQ) == sorted(
        ["a1", "a1 a2", "a1 a2 a12", "a2", "a2 a12", "a12"])
    assert _ids(patterns.pattern_greedy(ix, "a", "t3", (2, 3)), SEQ) == sorted(
        ["a1 a2 a12 / b11", "a1 a2 a12 / b11 b12", "a2 a12 / b11", "a2 a12 / b11 b12"])
    assert _ids(patterns.pattern_not_next(ix, "a", "c"), SEQ) == sorted(["a1", "a1 a2", "a2", "a2 a12", "a12"])
    assert _ids(patterns.pattern_not_followed_by(ix, "a", "b", "c"), SEQ) == []


def test_pattern_rules_on_short_sequences(spark):
    s = ["a1", "c3"]
    ix = _ops(spark, s)
    assert _ids(patterns.pattern_next(ix, "a", "c"), s) == ["a1 / c3"]
    assert _ids(patterns.pattern_not_followed_by(ix, "a", "b", "c"), s) == ["a1 / c3"]
    s = ["a1", "c1", "c2"]
    assert _ids(patterns.pattern_followed_by(_ops(spark, s), "a", "c"), s) == ["a1 / c1", "a1 / c1 c2"]


def test_step_matcher_reproduces_the_patterns(spark):
    step = patterns.Step
    names = ["a1", "c3", "a2", "b1", "a12", "c4", "c5", "a3", "a4", "b11", "b12", "a5", "x", "a6"]
    ix, starts = _ops(spark, names), step("a", lo=1, hi=2)
    cases = [
        (patterns.pattern_next(ix, "a", "c"), [starts, step("c", hi=2)]),
        (patterns.pattern_followed_by(ix, "a", "c"), [starts, step("c", "followed_by", hi=2)]),
        (patterns.pattern_not_next(ix, "a", "c"), [starts, step("c", "not_next")]),
        (patterns.pattern_not_followed_by(ix, "a", "b", "c"), [starts, step("b", "not_followed_by"), step("c")]),
        (patterns.pattern_greedy(ix, "a", "t3", (2, 3)), [step("a", lo=2, hi=3, greedy=True), step("t3", hi=2)]),
    ]
    for expected, steps in cases:
        cols = [f"step_{j}" for j, s in enumerate(steps) if not s.contiguity.startswith("not_")]
        got = _ids(patterns.match_steps(ix, steps), names, cols)
        assert got and got == _ids(expected, names)
    found = patterns.match_steps(ix, [step("b"), step("c", "followed_by", optional=True)])
    assert _ids(found, names, ("step_0", "step_1")) == ["b1 / ", "b1 / c4", "b11 / ", "b12 / "]


def test_window_emissions_and_late_rows(spark, tmp_path):
    from cellstream.plans.windows import write_window_emissions

    target, side = str(tmp_path / "emissions"), str(tmp_path / "late")
    rows = [(1, 1000), (2, 13000), (3, 2000), (4, 3000), (5, 40000), (6, 4000)]
    df = spark.createDataFrame([(s, "s1", t, s) for s, t in rows], "seq long, sid string, call_time long, arrival_time long")
    write_window_emissions(df, target, side, size=10000, slide=10000)
    got = sorted((r.window_start, r.emission, r.call_count) for r in spark.read.parquet(target).collect())
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (10000, 1, 1), (40000, 1, 1)]
    assert [r.seq for r in spark.read.parquet(side).collect()] == [6]


def test_rows_with_several_labels(spark):
    df = transforms.route_labels(call_df(spark), {"long": F.col("duration") >= 10, "failed": F.col("call_type") == "fail",
                                                  "s1": F.col("sid") == "s1"})
    known = ["long", "failed", "s1"]
    got = {label: sorted(r.seq for r in transforms.select_label(df, label, known, "labels").collect()) for label in known}
    assert got == {"long": [1, 2, 6, 8], "failed": [3, 9], "s1": [1, 2, 4, 6, 8, 9]}


def test_patterns_ignore_odd_names(spark):
    s = ["A1", " a2", "", None, "a3", "c4"]
    assert _ids(patterns.pattern_next(_ops(spark, s), "a", "c"), s) == ["a3 / c4"]


def test_login_patterns(spark):
    base = 1577080400
    rows = [(1, "u1", "fail", 57), (2, "u1", "fail", 58), (3, "u1", "fail", 60), (4, "u2", "fail", 58),
            (5, "u2", "success", 62), (6, "u1", "fail", 62)]
    from cellstream.plans.logins import index_logins

    def run(rs):
        df = spark.createDataFrame([(i, u, t, base + s) for i, u, t, s in rs],
                                   "id long, user_name string, event_type string, event_time long")
        ix = index_logins(df)
        blk = floor_div(F.col("event_time"), 2)
        trip = patterns.adjacent_triples(df.filter(F.col("user_name").isNotNull()), "user_name",
                                         ["event_time", "id"], blk, "id", "event_time",
                                         F.col("event_type") == "fail", 10)
        strict = sorted((r.f_id, r.s_id, r.t_id) for r in trip.collect())
        relaxed = sorted((r.f_id, r.s_id, r.t_id) for r in patterns.login_relaxed(ix, "fail", 10).collect())
        return strict, relaxed

    assert run(rows) == ([(1, 2, 3), (2, 3, 6)], [(1, 2, 3), (2, 3, 6)])
    assert run(rows + [(7, "u1", "logging", 59)]) == ([], [(1, 2, 3)])


def test_split_select_rejects_unknown_label(spark):
    import pytest

    df = transforms.label_outcomes(call_df(spark))
    assert transforms.select_label(df, "Success").count() == 6
    with pytest.raises(ValueError):
        transforms.select_label(df, "No Success")


def test_csv_scan_and_report_lines(spark, tmp_path):
    from cellstream.operators.transforms import format_records, project_rename, sql_over
    from cellstream.sources.files import csv_scan
    from cellstream.sources.schemas import CALL_RECORD

    path = tmp_path / "calls.csv"
    path.write_text("s1,A,X,success,1000,10\ns2,B,\"Y\",fail,2000,0\n")
    df = csv_scan(spark, str(path), CALL_RECORD)
    assert sorted(r.call_in for r in df.collect()) == sorted(["X", '"Y"'])  # no quoting
    lines = format_records(df.orderBy("sid"), "%s called %s for %d s", ["call_out", "call_in", "duration"])
    assert [r.line for r in lines.collect()] == ["A called X for 10 s", 'B called "Y" for 0 s']
    proj = project_rename(df, {"station": "sid", "kind": F.lit("call")})
    assert proj.columns == ["station", "kind"]
    out = sql_over(spark, "SELECT sid, sum(duration) AS s FROM c GROUP BY sid", c=df)
    assert sorted((r.sid, r.s) for r in out.collect()) == [("s1", 10), ("s2", 0)]
