"""User-function hooks and the generic pattern matcher, checked against built-in aggregation,
direct Python and the specific pattern jobs (which have reference SQL)."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cellstream.operators import patterns
from cellstream.plans import logins, ops, udf_jobs
from cellstream.sources.tables import read_table
from tests.compare import assert_same_rows


def test_window_udaf_equals_builtin_aggregates(spark, odd_dir, duck_odd):
    got = {(r.sid, r.window_start): (r.calls, r.total_duration, r.max_duration)
           for r in udf_jobs.window_udaf_job(spark, odd_dir).collect()}
    exp = duck_odd.execute("""
        SELECT sid, (call_time // 5000 - i) * 5000, count(*), coalesce(sum(duration), 0), max(duration)
        FROM call_log, (VALUES (0), (1)) v(i) WHERE call_type = 'success' GROUP BY 1, 2""").fetchall()
    assert got == {(a, b): (c, int(s), m) for a, b, c, s, m in exp}


def test_map_rows_flat_map_and_resource_per_task(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "call_log.parquet")).to_pylist()
    out = udf_jobs.map_rows_udf(spark, odd_dir)
    assert out.count() == 2 * len(rows)
    plan = udf_jobs.NumberPlan()
    import pandas as pd

    kinds = plan.kind(pd.Series(["01234", "13000000000", "110", None]))
    assert list(kinds) == ["landline", "mobile", "service", None]

    opens = spark.sparkContext.accumulator(0)

    def counting():
        from contextlib import contextmanager

        @contextmanager
        def cm():
            opens.add(1)
            yield udf_jobs.NumberPlan()
        return cm()

    from cellstream.operators.udfs import map_rows

    df = read_table(spark, odd_dir, "call_log").select("seq", "sid", "call_out", "call_in").repartition(4)
    map_rows(df, udf_jobs.call_legs, udf_jobs.LEGS_SCHEMA, resource=counting).write.format("noop").mode(
        "overwrite").save()
    assert opens.value == 4


def test_generic_matcher_reproduces_specific_patterns(spark, sf_dir, duck):
    ix = ops.ops(spark, sf_dir)
    nxt = patterns.match_steps(ix, [patterns.Step("a", lo=1, hi=2), patterns.Step("c", "next", 1, 2)])
    assert_same_rows(nxt.select("source_id", F.col("step_0").alias("start_ids"), F.col("step_1").alias("next_ids")),
                     duck, ops.OP_PATTERN_NEXT_SQL)
    fol = patterns.match_steps(ix, [patterns.Step("a", lo=1, hi=2), patterns.Step("c", "followed_by", 1, 2)])
    assert_same_rows(fol.select("source_id", F.col("step_0").alias("start_ids"), F.col("step_1").alias("next_ids")),
                     duck, ops.OP_PATTERN_FOLLOWED_BY_SQL)
    lg = patterns.match_steps(logins.index_logins(read_table(spark, sf_dir, "login_events")),
                              [patterns.Step("fail"), patterns.Step("fail", "next"), patterns.Step("fail", "followed_by")],
                              within=10)
    assert_same_rows(lg.select("user_name", F.col("step_0")[0].alias("first_id"), F.col("step_1")[0].alias("second_id"),
                               F.col("step_2")[0].alias("third_id")), duck, logins.LOGIN_FAILURES_RELAXED_SQL)


def test_generic_job_covers_both_inputs(spark, sf_dir):
    out = ops.op_pattern_generic(spark, sf_dir)
    inputs = {r.input for r in out.select("input").distinct().collect()}
    assert inputs <= {"op_events", "login_events"} and "login_events" in inputs
    assert out.filter(F.size("steps") != 3).count() == 0
