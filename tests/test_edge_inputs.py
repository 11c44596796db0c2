"""Inputs at the edges of what the jobs accept, as small tables built here."""

import os

from pyspark.sql import functions as F

from cellstream.functions.timefmt import format_epoch_ms
from cellstream.operators import patterns
from cellstream.plans.logins import login_three_failures
from cellstream.plans.ops import index_ops
from cellstream.session import scratch_path
from cellstream.sources.text import numbered_lines
from cellstream.streaming import jobs


def test_any_later_event_counts_however_late_and_whatever_its_time(spark):
    rows = [(1, 1, "a1", "add", 61), (2, 1, "c1", "add", 59), (3, 1, "c2", "add", 62), (4, 1, "c3", "add", 90_000), (5, 1, "a2", "add", 90_001)]
    events = spark.createDataFrame(rows, "id long, source_id long, name string, operate_type string, time long")
    found = patterns.pattern_followed_by_any(index_ops(events), "a", "c").collect()
    assert [tuple(r) for r in found] == [(1, [1], 2, 4, 3)]


def test_login_alerts_do_not_depend_on_the_files_of_a_batch(spark, sf_dir):
    events = spark.read.parquet(os.path.join(sf_dir, "login_events.parquet")).orderBy("id").limit(3000)
    folder = scratch_path(spark, "login-files")
    table = os.path.join(folder, "tables", "login_events.parquet")
    # in rising ids, so that no event is late but those whose time steps back
    events.repartition(8).write.parquet(table)
    seen = spark.read.parquet(table)
    middle = 1 + seen.agg(F.percentile_approx("id", 0.5)).first()[0]
    for part in (F.col("id") < middle, F.col("id") >= middle):
        seen.filter(part).repartition(8).write.mode("append").parquet(os.path.join(folder, "source"))
        matches, late = jobs.login_failure_alerts(spark, os.path.join(folder, "source"), os.path.join(folder, "work"), files_per_batch=8)
    kept = seen.join(late.select("id"), "id", "left_anti").select(seen.columns)
    kept.write.parquet(os.path.join(folder, "kept", "login_events.parquet"))
    expected = login_three_failures(spark, os.path.join(folder, "kept"))
    assert late.count() > 0
    assert sorted(map(tuple, matches.collect())) == sorted(map(tuple, expected.collect())) != []


def test_last_empty_line_is_a_line(spark):
    files = spark.createDataFrame([("f", "a\nb\n\n"), ("g", "a"), ("h", "")], "file_name string, value string")
    found = [tuple(r) for r in numbered_lines(files).orderBy("file_name", "line_no").collect()]
    assert found == [("f", 1, "a"), ("f", 2, "b"), ("f", 3, ""), ("g", 1, "a")]


def test_time_beyond_the_calendar_is_null(spark):
    times = spark.createDataFrame([(0,), (2 ** 62,), (-(2 ** 62),)], "t long")
    assert [r[0] for r in times.select(format_epoch_ms(F.col("t"))).collect()] == ["1970-01-01 00:00:00", None, None]
