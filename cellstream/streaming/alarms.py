"""The repeated-failure alarm on a live stream of calls.

Each micro-batch goes through the batch operator.  A deadline that is pending from before takes part as the
failure that armed it.  The clock is the latest arrival so far: deadlines that it has passed fire at once,
so only those of the last seconds are kept between batches.

A call can land after later ones were processed.  The alarms of its callee are then found again from all
calls of that callee and replace the earlier ones, so the result does not depend on the order of landing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.calls import FAIL, is_type
from cellstream.functions.windows import floor_div
from cellstream.operators.alarms import failure_alarm
from cellstream.sources.tables import stream_table
from cellstream.streaming import sinks
from cellstream.streaming.jobs import run_available

CALL = ["call_in", "arrival_time", "seq", "fail"]


def failure_alarm_stream(spark: SparkSession, source: str, checkpoint: str, target: str, gap: int = 5000, files_per_batch: int | None = None) -> DataFrame:
    """Alarms ``(call_in, alarm_time)`` for callees whose calls keep failing for ``gap`` after a first failure.

    Alarms are appended to ``target`` as the clock passes them.  The result leaves out those that late calls have
    replaced, and includes deadlines still pending when the input ends.  Calls without a callee are left out."""
    p = {k: os.path.join(checkpoint, k) for k in ("calls", "pending", "clock", "replaced")}

    def previous(name: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(sinks.batch_folder(p[name], batch_id - 1))

    def alarms_of(calls: DataFrame) -> DataFrame:
        return failure_alarm(calls, "call_in", "arrival_time", ["arrival_time", "seq"], floor_div(F.col("arrival_time"), 60_000), F.col("fail"), gap, pending="waits")

    def write(batch: DataFrame, batch_id: int) -> None:
        calls = batch.where("call_in IS NOT NULL").select(*CALL[:3], F.coalesce(is_type(FAIL), F.lit(False)).alias("fail"))
        sinks.write_batch(calls.sortWithinPartitions("call_in"), p["calls"], batch_id)
        calls = spark.read.parquet(sinks.batch_folder(p["calls"], batch_id))
        clock = calls.agg(F.max("arrival_time")).first()[0]
        found, late = None, None
        if batch_id:
            before = previous("clock", batch_id).first()["arrival_time"]
            clock = max((t for t in (clock, before) if t is not None), default=None)
            if before is not None:
                # A tie with the last call processed may belong before it.
                late = calls.where(F.col("arrival_time") <= before).select("call_in").distinct().persist()
                late = None if late.isEmpty() else late
            armed = previous("pending", batch_id).select("call_in", (F.col("alarm_time") - gap).alias("arrival_time"), F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("fail"))
            calls = calls.unionByName(armed)
            if late is not None:
                history = spark.read.parquet(p["calls"]).where(F.col(sinks.BATCH) <= batch_id).select(*CALL)
                found = alarms_of(history.join(late, "call_in", "left_semi"))
                calls = calls.join(late, "call_in", "left_anti")
        found = alarms_of(calls) if found is None else alarms_of(calls).unionByName(found)
        found = found.withColumn("waits", F.col("waits") & (F.col("alarm_time") > F.lit(clock))).persist()
        sinks.write_batch(found.where("NOT waits").drop("waits"), target, batch_id)
        sinks.write_batch(found.where("waits").drop("waits"), p["pending"], batch_id)
        sinks.write_batch(late if late is not None else calls.select("call_in").limit(0), p["replaced"], batch_id)
        sinks.write_batch(spark.createDataFrame([(clock,)], "arrival_time long"), p["clock"], batch_id)
        found.unpersist()

    run_available(stream_table(spark, source, "call_log", files_per_batch), checkpoint, write, output_mode="append")
    last = spark.read.parquet(p["clock"]).agg(F.max(sinks.BATCH)).first()[0]
    replaced = spark.read.parquet(p["replaced"]).groupBy("call_in").agg(F.max(sinks.BATCH).alias("since"))
    fired = spark.read.parquet(target).join(replaced, "call_in", "left").where(F.col("since").isNull() | (F.col(sinks.BATCH) >= F.col("since")))
    return fired.select("call_in", "alarm_time").unionByName(previous("pending", last + 1).select("call_in", "alarm_time"))
