"""Joins of two live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstream.sources.tables import stream_table
from cellstream.streaming import sinks
from cellstream.streaming.jobs import run_available

PAIRS = "base_read_id long, level_read_id long, window_start long, mrid string, substation string, n int"


def window_join(left: DataFrame, right: DataFrame, on: list[str], time: str, size: str, delay: str) -> DataFrame:
    """Pairs of rows of two streams that are equal in ``on`` and whose ``time`` (a timestamp) falls in the same
    window of ``size``, given as ``window``.

    Only the window is kept as event time, so a row is late when its whole window is past.  Rows wait in
    state until the slower stream's watermark, its latest time less ``delay``, has passed their window."""
    sides = [df.withWatermark(time, delay).withColumn("window", F.window(time, size)).drop(time) for df in (left, right)]
    return sides[0].join(sides[1], ["window", *on])


def level_window_join_stream(spark: SparkSession, base_source: str, level_source: str, checkpoint: str, target: str,
                             size: str = "10 seconds", delay: str = "10 seconds", files_per_batch: int | None = None) -> DataFrame:
    """Pairs of a base voltage and a voltage level that refers to it, received by a polling job in the same
    window of processing time (the recorded ``arrival_time``).

    Rows landing in both folders are read as streams; pairs are appended to ``target`` as soon as both sides are there.
    A row received again pairs again, and rows without a partner in their window are dropped with it."""
    arrived = F.timestamp_millis("arrival_time").alias("arrived")
    base = stream_table(spark, base_source, "base_voltage_reads", files_per_batch).select(F.col("read_id").alias("base_read_id"), "mrid", arrived)
    level = stream_table(spark, level_source, "voltage_level_reads", files_per_batch).select(
        F.col("read_id").alias("level_read_id"), F.col("base_voltage").alias("mrid"), "substation", arrived)
    pairs = window_join(base, level, ["mrid"], "arrived", size, delay).select(
        "base_read_id", "level_read_id", F.unix_millis("window.start").alias("window_start"), "mrid", "substation", F.lit(1).alias("n"))
    run_available(pairs, checkpoint, sinks.batch_writer(target), output_mode="append")
    return sinks.all_batches(spark, target, T.StructType.fromDDL(PAIRS)).drop(sinks.BATCH)
