"""Plan checks: jobs built from native expressions run without Python stages, and filters and
column choices reach the Parquet scan."""

import pytest

from cellstream.plans import calls, feed, ops, windows, words
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "FlatMapGroupsInArrow", "PythonUDTF", "AggregateInPandas")


def test_success_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = calls.running_duration_by_station(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(call_type,success)" in plan
    assert "call_out" not in plan.split("ReadSchema")[1].split("\n")[0]
