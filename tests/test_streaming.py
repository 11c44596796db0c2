"""Streaming jobs on small inputs built here: files land in a watched folder in two steps with a
restart in between, and the final results must equal the batch results."""

import os
import time

from pyspark.sql import functions as F

from cellstream.operators.aggregates import word_count
from cellstream.sources.schemas import CALL_LOG, TEXT_LINES
from cellstream.streaming import jobs, running

LINES = [(1, "f", "a b  a"), (2, "f", ""), (3, "f", "  "), (4, "f", "b a, a"), (5, "f", " x"), (6, "f", "a")]
CALLS = [("s1", "A", "X", "success", 1000, 10, 1, 1000), ("s1", "A", "X", "success", 1000, 10, 1, 1000),
         ("s2", "B", None, None, 2000, None, 2, 2500), ("s1", "B", "Y", "success", 3000, None, 3, 3100),
         ("s2", "A", "Y", "success", 4000, 5, 4, 4200), ("s1", "A", "Y", "fail", 5000, 0, 5, 5300)]


def _land(spark, rows, schema, folder, name, stamp):
    """Write rows as one Parquet file into the watched folder with a given modification time."""
    staging = folder + "-staging-" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (stamp, stamp))


def test_word_count_stream_survives_restart(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    now = time.time()
    _land(spark, LINES[:3], TEXT_LINES, src, "part1", now)
    jobs.stream_word_count(spark, src, ck, out)
    _land(spark, LINES[3:], TEXT_LINES, src, "part2", now + 1)
    got = {(r.word, r.cnt) for r in jobs.stream_word_count(spark, src, ck, out).collect()}
    batch = word_count(spark.createDataFrame(LINES, TEXT_LINES), "line")
    assert got == {(r.word, r.cnt) for r in batch.collect()}


def test_station_totals_and_dedup_streams(spark, tmp_path):
    now = time.time()
    src = str(tmp_path / "src")
    _land(spark, CALLS[:3], CALL_LOG, src, "part1", now)
    jobs.resumable_station_totals(spark, src, str(tmp_path / "ck1"), str(tmp_path / "t1"))
    jobs.dedup_stream(spark, src, str(tmp_path / "ck2"), str(tmp_path / "t2"))
    _land(spark, CALLS[3:], CALL_LOG, src, "part2", now + 1)
    totals = {(r.sid, r.total_duration) for r in
              jobs.resumable_station_totals(spark, src, str(tmp_path / "ck1"), str(tmp_path / "t1")).collect()}
    assert totals == {("s1", 20), ("s2", 5)}  # the repeated record counts twice; a null duration adds nothing
    dedup = jobs.dedup_stream(spark, src, str(tmp_path / "ck2"), str(tmp_path / "t2"))
    assert sorted(r.seq for r in dedup.collect()) == [1, 2, 3, 4, 5]


def test_keyed_state_stream_equals_batch_running_total(spark, tmp_path):
    from cellstream.functions.windows import floor_div
    from cellstream.operators.running import running_total

    now = time.time()
    src = str(tmp_path / "src")
    _land(spark, CALLS[:2], CALL_LOG, src, "part1", now)
    running.running_duration_stream(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"))
    _land(spark, CALLS[2:], CALL_LOG, src, "part2", now + 1)
    live = running.running_duration_stream(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"))
    df = spark.createDataFrame(CALLS, CALL_LOG).filter(F.col("call_type") == "success")
    batch = running_total(df, ["sid"], "duration", ["arrival_time", "seq"], floor_div(F.col("arrival_time"), 1000))
    assert sorted(tuple(r) for r in live.collect()) == sorted(
        tuple(r) for r in batch.select("sid", "seq", "running_total").collect())


def test_inactivity_alerts_count_calls_behind_the_watermark(spark, tmp_path):
    from cellstream.operators.alarms import inactivity_alert

    src, now = str(tmp_path / "src"), time.time()
    # Made-up calls: after a minute, late ones fall before, between, next to and inside older spans.
    times = [[10_000, 14_000, 30_000], [100_000], [200_000], [300_000, 1_000, 12_000, 18_000, 24_000], [301_000, 35_000, 35_001, 104_999, 205_001]]
    rows = [[("s1", "A", None, None, t, None, 10 * i + k, 0) for k, t in enumerate(part)] for i, part in enumerate(times)]
    for i, part in enumerate(rows):
        _land(spark, part, CALL_LOG, src, f"part{i}", now + i)
        if i in (2, 4):
            found = jobs.inactivity_alert_stream(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"))
            calls = spark.createDataFrame(sum(rows[:i + 1], []), CALL_LOG)
            expected = inactivity_alert(calls, ["sid", "call_out"], "call_time", ["call_time", "seq"], F.lit(0), 5000)
            assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_consumer_without_a_position_starts_at_the_latest_record(spark, sf_dir, tmp_path):
    from cellstream.sources.tables import read_table

    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    records = read_table(spark, sf_dir, "kv_records")
    old, new = records.filter("offset % 2 = 0"), records.filter("offset % 2 = 1")
    old.write.parquet(src)
    assert jobs.consume_values(spark, src, ck, out).count() == 0
    new.write.mode("append").parquet(src)
    assert jobs.consume_values(spark, src, ck, out).count() == new.count() > 0


def test_lines_of_landing_text_files_are_counted_once(spark, tmp_path):
    from cellstream.sources.text import line_stream
    from cellstream.streaming.keyed_table import current_rows, table_writer

    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for k, text in enumerate(["a b\n\na", "b c\n"]):
        (source / f"{k}.txt").write_text(text)
        jobs.run_available(jobs.word_counts(line_stream(spark, str(source)), "value"), str(tmp_path / "checkpoint"), table_writer(out, ["word"]))
    assert {r.word: r.cnt for r in current_rows(spark, out, ["word"]).collect()} == {"a": 2, "b": 2, "c": 1, "": 1}


def test_timers_of_one_group_keep_stations_apart():
    import pandas as pd

    from cellstream.streaming.state import inactivity_timers

    class State:
        exists = hasTimedOut = False

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, value):
            self.get, self.exists = value, True

        def setTimeoutTimestamp(self, time):
            self.timeout = time

    calls = pd.DataFrame({"sid": ["a", "b", "a"], "call_out": "1", "call_time": [1000, 2000, 9000], "seq": [1, 2, 3]})
    state = State()
    found = pd.concat(inactivity_timers(5000)((0,), iter([calls]), state))
    assert sorted(found.itertuples(index=False, name=None)) == [
        ("a", "1", 1000, 1000, True), ("a", "1", 9000, 9000, False), ("b", "1", 2000, 2000, False)]
    assert state.timeout == 7000


def test_files_that_landed_together_are_one_batch(spark, tmp_path):
    import os

    from cellstream.sources.schemas import SCHEMAS
    from cellstream.streaming import jobs

    source, checkpoint, target = (str(tmp_path / n) for n in ("source", "checkpoint", "target"))
    rows = [("s", "1", "2", "success", 1000 + k, 1, k % 30, 1000 + k) for k in range(60)]
    for part in (rows[:40], rows[40:]):
        spark.createDataFrame(part, SCHEMAS["call_log"]).repartition(4).write.mode("append").parquet(source)
        found = jobs.dedup_stream(spark, source, checkpoint, target)
    assert found.count() == 30
    assert len([n for n in os.listdir(target) if n.startswith("batch_id=")]) == 2
