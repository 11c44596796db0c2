"""Watermark replay against a literal sequential replay: rows arrive one by one, each sees the
highest event time among earlier arrivals, on random data with disorder and repeated records."""

import random

from pyspark.sql import functions as F

from cellstream.operators.lateness import assign_windows, flag_past


def test_flags_match_sequential_replay(spark):
    rnd = random.Random(3)
    rows, seq, t = [], 0, 0
    for _ in range(700):
        t += rnd.randrange(0, 900)
        seq += 1
        ev = t - rnd.choice([0, 0, 0, 200, 1500, 4000, 15000])  # some rows arrive late
        row = (seq, max(ev, 0), t)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)  # a replayed copy, identical in every column
    df = spark.createDataFrame(rows, "seq long, call_time long, arrival_time long")
    size, slide, offset = 4000, 2000, 4000 - 1 + 1000
    w = assign_windows(df, "call_time", size, slide)
    got = flag_past(w, df, "call_time", ["arrival_time", "seq"], slide, {"late": offset}, slots_per_block=3)
    flags = sorted((r.seq, r.window_start, r.late) for r in got.collect())

    expected = []
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    top = None
    for s, ct, _ in ordered:
        for k in range((ct - size) // slide + 1, ct // slide + 1):
            start = k * slide
            expected.append((s, start, top is not None and top >= start + offset))
        top = ct if top is None else max(top, ct)
    assert flags == sorted(expected)
