"""The failure alarm on runs of any length, and on a stream whose calls land in any order."""

import random

import pytest
from pyspark.sql import functions as F

from cellstream.operators.alarms import failure_alarm
from cellstream.sources.schemas import CALL_LOG
from cellstream.streaming.alarms import failure_alarm_stream
from tests.test_bruteforce import _alarms_by_hand


def made_up_calls(seed, n=1500):
    """Calls invented for the test; one callee always fails."""
    r = random.Random(seed)
    rows = []
    for seq in range(n):
        callee = r.choice(["always", "always", "b", "c", "d", None])
        kind = "fail" if callee == "always" else r.choice(["fail", "fail", "fail", "success", None])
        rows.append({"sid": "s", "call_out": "x", "call_in": callee, "call_type": kind, "call_time": 0, "duration": 0, "seq": seq, "arrival_time": r.randrange(0, 400_000, 50)})
    return sorted(rows, key=lambda c: (c["arrival_time"], c["seq"]))


@pytest.mark.parametrize("stretch", [7000, 60_000, 10**9])
def test_long_runs_are_cut_without_changing_alarms(spark, stretch):
    rows = made_up_calls(1)
    df = spark.createDataFrame(rows, CALL_LOG).where("call_in IS NOT NULL")
    found = failure_alarm(df, "call_in", "arrival_time", ["arrival_time", "seq"], F.lit(0), F.col("call_type") == "fail", 5000, stretch=stretch)
    assert sorted(map(tuple, found.collect())) == sorted(_alarms_by_hand(rows).elements())


@pytest.mark.parametrize("order", ["by arrival", "shuffled"])
def test_stream_equals_the_batch_in_any_order_of_landing(spark, tmp_path, order):
    rows = made_up_calls(2)
    landing = rows if order == "by arrival" else random.Random(3).sample(rows, len(rows))
    source = str(tmp_path / "in")
    for k, size in ((0, 500), (500, 300), (800, 700)):
        spark.createDataFrame(landing[k:k + size], CALL_LOG).coalesce(1).write.mode("append").parquet(source)
        if k != 500:  # two landings are read by one run
            found = failure_alarm_stream(spark, source, str(tmp_path / "checkpoint"), str(tmp_path / "out"))
            assert sorted(map(tuple, found.collect())) == sorted(_alarms_by_hand(landing[:k + size]).elements())
