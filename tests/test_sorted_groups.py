"""Group processing over sorted partitions when groups run across Arrow batch boundaries (the
batch size is forced down to a few rows)."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators import alarms
from cellstream.operators.udfs import window_process


def _alarms_by_hand(rows, gap):
    per = {}
    for k, t, seq, typ in rows:
        per.setdefault(k, []).append((t, seq, typ))
    out = []
    for k, evs in per.items():
        due = None
        for t, _, typ in sorted(evs):
            if due is not None and t >= due:
                out.append((k, due))
                due = None
            if typ == "fail":
                due = due if due is not None else t + gap
            else:
                due = None
        if due is not None:
            out.append((k, due))
    return Counter(out)


def test_groups_across_small_arrow_batches(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["n1", "n2", "n3", "hot"] + ["hot"] * 6), rnd.randrange(0, 60000), i,
             rnd.choice(["fail"] * 4 + ["busy", "success", None])) for i in range(1500)]
    df = spark.createDataFrame(rows, "call_in string, t long, seq long, call_type string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = Counter(tuple(r) for r in alarms.failure_alarm(
            df, "call_in", "t", ["t", "seq"], floor_div(F.col("t"), 5000), F.col("call_type") == "fail", 3000).collect())

        def count(key, tbl):
            return pa.table({"call_in": [key[0].as_py()], "window_start": [key[1].as_py()],
                             "n": [tbl.num_rows]})

        per_window = window_process(df, ["call_in"], "t", 10000, 10000, count,
                                    "call_in string, window_start long, n long")
        windows = {(r.call_in, r.window_start): r.n for r in per_window.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == _alarms_by_hand(rows, 3000)
    assert windows == dict(Counter((k, t - t % 10000) for k, t, _, _ in rows))
