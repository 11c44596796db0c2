"""Jobs without reference SQL, checked against direct Python versions over the same tables."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators import scan
from cellstream.plans import broker, calls, words


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _alarms_by_hand(rows, gap=5000):
    per = defaultdict(list)
    for r in rows:
        if r["call_in"] is not None:
            per[r["call_in"]].append((r["arrival_time"], r["seq"], r["call_type"]))
    out = []
    for k, evs in per.items():
        deadline = None
        for t, _, typ in sorted(evs):
            if deadline is not None and t >= deadline:
                out.append((k, deadline))
                deadline = None
            if typ == "fail":
                if deadline is None:
                    deadline = t + gap
            else:
                deadline = None
        if deadline is not None:
            out.append((k, deadline))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_failed_call_alarm_matches_sequential_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = Counter((r.call_in, r.alarm_time) for r in calls.failed_call_alarm(spark, d).collect())
    assert got == _alarms_by_hand(_rows(d, "call_log"))


def test_approx_hourly_callers_accuracy(spark, sf_dir):
    approx = {(r.sid, r.hour_start): r.approx_callers for r in calls.approx_hourly_callers(spark, sf_dir).collect()}
    exact = defaultdict(set)
    for r in _rows(sf_dir, "call_log"):
        if r["call_time"] > 0 and r["call_out"] is not None:
            exact[(r["sid"], r["call_time"] - r["call_time"] % 3600000)].add(r["call_out"])
    assert set(approx) == set(exact)
    within5 = 0
    for k, s in exact.items():
        n, est = len(s), approx[k]
        if n < 100:
            assert est == n, (k, n, est)
        assert abs(est - n) <= 0.15 * n
        within5 += abs(est - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_broker_decoding(spark, odd_dir):
    raw = {(r["partition"], r["offset"]): r for r in _rows(odd_dir, "kv_records")}

    def dec(b):
        return None if b is None else b.decode("utf-8", errors="replace")

    kv = broker.broker_key_value_consume(spark, odd_dir).collect()
    assert len(kv) == len(raw)
    for r in kv:
        src = raw[(r.partition, r.offset)]
        assert r.key == (dec(src["key"]) if src["key"] is not None else "null")
        assert r.value == (dec(src["value"]) if src["value"] is not None else "null")
    vs = broker.broker_string_consume(spark, odd_dir).collect()
    assert all(r.value == dec(raw[(r.partition, r.offset)]["value"]) for r in vs)


def test_split_and_side_output_partition_the_input(spark, odd_dir):
    n = len(_rows(odd_dir, "call_log"))
    split = calls.split_call_outcomes(spark, odd_dir)
    side = calls.failed_call_side_output(spark, odd_dir)
    assert split.count() == n and side.count() == n
    ok = split.filter("label = 'Success'").count()
    assert ok == split.filter("call_type = 'success'").count()
    assert side.filter("branch = 'main'").count() == ok


def test_replay_dedup_keeps_one_row_per_seq(spark, odd_dir):
    rows = _rows(odd_dir, "call_log")
    out = calls.call_log_replay_dedup(spark, odd_dir)
    assert out.count() == len({r["seq"] for r in rows})


def test_udtf_without_trim_equals_batch_count(spark, odd_dir):
    plain = {(r.word, r.cnt) for r in words.udtf_word_count(spark, odd_dir, trim=False).collect()}
    batch = {(r.word, r.cnt) for r in words.batch_word_count(spark, odd_dir).collect()}
    assert plain == batch


def test_block_scans_equal_plain_windows(spark):
    import random

    from pyspark.sql import Window

    rnd = random.Random(7)
    # one hot key with most rows, a few cold keys, null keys and repeated order values
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randrange(0, 200), i, rnd.choice([None, 1, 2, 3]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    order = [F.col("t"), F.col("i")]
    got = scan.running(df, ["k"], order, floor_div(F.col("t"), 16),
                       {"s": ("sum", F.col("v")), "n": ("count", F.lit(1)), "m": ("max", F.col("v"))}, null_keys=True)
    got = scan.neighbours(got, ["k"], order, floor_div(F.col("t"), 16), ["i"], lag=2, lead=2, null_keys=True)
    w = Window.partitionBy("k").orderBy(*order)
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("k", "i", F.sum("v").over(wr).alias("s"), F.count(F.lit(1)).over(wr).alias("n"),
                    F.max("v").over(wr).alias("m"),
                    F.lag("i", 1).over(w).alias("p1"), F.lag("i", 2).over(w).alias("p2"),
                    F.lead("i", 1).over(w).alias("n1"), F.lead("i", 2).over(w).alias("n2"))
    g = {(r.k, r.i, r.s, r.n, r.m, r["_prev1"]["i"] if r["_prev1"] else None,
          r["_prev2"]["i"] if r["_prev2"] else None, r["_next1"]["i"] if r["_next1"] else None,
          r["_next2"]["i"] if r["_next2"] else None) for r in got.collect()}
    e = {tuple(r) for r in exp.collect()}
    assert g == e


def test_written_side_output_and_parsed_feed(spark, odd_dir, duck_odd, tmp_path):
    from cellstream.plans import feed
    from tests.compare import assert_same_rows

    written = calls.failed_call_side_output_written(spark, odd_dir, str(tmp_path / "branches"))
    tagged = calls.failed_call_side_output(spark, odd_dir)
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in tagged.collect())
    parsed = feed.call_feed_parse_written(spark, odd_dir, str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert_same_rows(parsed, duck_odd, feed.CALL_FEED_PARSE_SQL)
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert parsed.count() + bad.count() == len(_rows(odd_dir, "call_feed"))
