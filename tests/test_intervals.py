"""Interval sweeps against direct Python versions, on dense random intervals cut into small blocks."""

import random

import pytest

from cellstream.operators.intervals import overlapped_elsewhere, peak_overlap
from cellstream.plans import load


def _random_rows(seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(600):
        start = rng.randrange(400)
        length = rng.choice([1, 2, 5, 20, 150])
        rows.append((seq, rng.choice("xxy"), rng.choice("abc"), start, start + rng.randint(1, length)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_overlap_with_another_label(spark, seed):
    rows = _random_rows(seed)
    want = set()
    for seq, key, label, start, _ in rows:
        open_then = [(s, q, other) for q, k, other, s, e in rows
                     if k == key and other != label and (s, q) < (start, seq) and e > start]
        if open_then:
            _, other_seq, other = max(open_then)
            want.add((seq, key, label, start, other_seq, other))
    df = spark.createDataFrame(rows, "seq long, key string, label string, s long, e long")
    for block in (10, 1000):
        got = [tuple(r) for r in overlapped_elsewhere(df, "key", "label", "s", "e", "seq", block).collect()]
        assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_peak_overlap(spark, seed):
    rows = random.Random(seed).sample(_random_rows(seed), 60)
    want = set()
    for key in "xy":
        mine = [(s, e) for _, k, _, s, e in rows if k == key]
        for bucket in {s // 40 * 40 for s, _ in mine}:
            levels = [(sum(s <= t < e for s, e in mine), -t) for t in range(bucket, bucket + 40)]
            want.add((key, bucket, max(levels)[0], -max(levels)[1]))
    df = spark.createDataFrame(rows, "seq long, key string, label string, s long, e long")
    for block in (8, 40):
        assert {tuple(r) for r in peak_overlap(df, ["key"], "s", "e", 40, block).collect()} == want


def test_empty_tables(spark):
    df = spark.createDataFrame([], "seq long, key string, label string, s long, e long")
    assert peak_overlap(df, ["key"], "s", "e", 40, 40).count() == 0
    assert overlapped_elsewhere(df, "key", "label", "s", "e", "seq", 10).count() == 0


def test_redial_session_across_hours(spark, tmp_path):
    """Made-up calls: one session runs over a whole hour, another ends with a success on the hour."""
    hour = 3_600_000
    times = [hour - 2000, *range(hour, 2 * hour + 4000, 4000)]
    rows = [("s", "a", "b", "busy", t, 0, n, t) for n, t in enumerate(times)]
    rows += [("s", "a", "c", kind, t, 5, 10_000 + n, t) for n, (kind, t) in enumerate(
        [("fail", hour - 1), ("success", hour), ("success", hour), ("fail", hour + 1)])]
    columns = "sid string, call_out string, call_in string, call_type string, call_time long, duration long, seq long, arrival_time long"
    spark.createDataFrame(rows + rows[:3], columns).write.parquet(str(tmp_path / "call_log.parquet"))
    got = {(r.first_seq, r.call_in, r.attempts, r.last_time, r.reached) for r in load.redial_sessions(spark, str(tmp_path)).collect()}
    assert got == {(0, "b", len(times), times[-1], False), (10_000, "c", 2, hour, True), (10_002, "c", 1, hour, True),
                   (10_003, "c", 1, hour + 1, False)}
