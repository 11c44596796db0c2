"""Jobs that run user-written logic inside Spark: a per-row flat map with a resource opened once
per task, a mergeable window aggregate and whole-window functions."""

from __future__ import annotations

from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstream.operators.udfs import map_rows, window_udaf
from cellstream.plans.calls import calls


class NumberPlan:
    """Classifies phone numbers by their leading digits: ``landline`` (a leading 0), ``mobile``
    (11 digits starting with 1) or ``service`` (anything else).  Stands for an external lookup
    service that is costly to open, so it is opened once per task."""

    opened = 0

    def __init__(self):
        NumberPlan.opened += 1

    def kind(self, numbers: pd.Series) -> pd.Series:
        s = numbers.fillna("")
        mobile = s.str.fullmatch(r"1\d{10}")
        landline = s.str.startswith("0")
        out = pd.Series("service", index=s.index)
        out[mobile] = "mobile"
        out[landline] = "landline"
        out[numbers.isna()] = None
        return out

    def close(self):
        pass


@contextmanager
def number_plan():
    plan = NumberPlan()
    try:
        yield plan
    finally:
        plan.close()


LEGS_SCHEMA = "seq long, sid string, role string, number string, number_kind string"


def call_legs(batch: pd.DataFrame, plan: NumberPlan) -> pd.DataFrame:
    """Flat map: each call becomes a caller leg and a callee leg, each number classified."""
    out = pd.concat([
        pd.DataFrame({"seq": batch["seq"], "sid": batch["sid"], "role": "caller", "number": batch["call_out"]}),
        pd.DataFrame({"seq": batch["seq"], "sid": batch["sid"], "role": "callee", "number": batch["call_in"]}),
    ], ignore_index=True)
    out["number_kind"] = plan.kind(out["number"])
    return out


def map_rows_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call split into its two legs with the kind of each number, by a user flat-map
    function that opens the number plan once per task."""
    df = calls(spark, data_dir).select("seq", "sid", "call_out", "call_in")
    return map_rows(df, call_legs, LEGS_SCHEMA, resource=number_plan)


# A user aggregate of successful calls: how many, total seconds and the longest.  The partial
# state is (calls, total, top); merging sums counts and totals and keeps the larger top.
UDAF_STATE = [T.StructField("calls", T.LongType()), T.StructField("total", T.LongType()),
              T.StructField("top", T.LongType())]


def _add(groups):
    return groups.agg(calls=("duration", "size"), total=("duration", "sum"), top=("duration", "max"))


def _merge(groups):
    return groups.agg(calls=("calls", "sum"), total=("total", "sum"), top=("top", "max"))


def _finish(states: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"sid": states["sid"], "window_start": states["window_start"],
                         "window_end": states["window_end"], "calls": states["calls"],
                         "total_duration": states["total"], "max_duration": states["top"]})


def window_udaf_job(spark: SparkSession, data_dir: str, size: int = 10000, slide: int = 5000) -> DataFrame:
    """Per station and sliding 10 s event-time window, a user aggregate of successful calls:
    how many, their total seconds and the longest one."""
    df = calls(spark, data_dir).filter(F.col("call_type") == "success").select("sid", "call_time", "duration")
    schema = ("sid string, window_start long, window_end long, calls long, total_duration long, "
              "max_duration long")
    return window_udaf(df, ["sid"], "call_time", size, slide, _add, _merge, _finish, UDAF_STATE, schema)
