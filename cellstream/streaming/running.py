"""Per-row running values on live streams: totals, changelogs, maxima, counts and gaps per key.

Each micro-batch is scanned by the batch operators of :mod:`cellstream.operators.running`, which split
a busy key over many tasks.  What a key's earlier rows mean for later ones fits in one row of the same
shape, such as a row worth the total so far.  These rows are kept in a table, and those of a batch's keys
are put in front of it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstream.functions.calls import success_only
from cellstream.functions.windows import floor_div
from cellstream.operators import running
from cellstream.operators.aggregates import tokenize_with_position
from cellstream.sources.tables import stream_table
from cellstream.streaming import sinks
from cellstream.streaming.jobs import run_available, text_line_stream
from cellstream.streaming.keyed_table import current_rows, write_changes

NEW = "is_new"
ARRIVAL = ["arrival_time", "seq"]


def running_stream(spark: SparkSession, rows: DataFrame, checkpoint: str, target: str, key: str, order: Sequence[str], block: Column,
                   scan: Callable[[DataFrame, list[str], Column], DataFrame], past: dict[str, Column], out: Sequence[str], schema: str) -> DataFrame:
    """Apply ``scan(rows, order, block)`` to a stream and append its ``out`` columns to ``target``.

    ``past`` gives the aggregates that make up the row standing for all rows of a key so far; columns that it
    leaves out are null there.  ``block`` never decreases along ``order`` and is what a busy key is split by.
    Rows are taken batch by batch and within a batch in ``order``; rows without a key are left out."""
    kept = os.path.join(checkpoint, "past")

    def write(batch: DataFrame, batch_id: int) -> None:
        now = batch.where(F.col(key).isNotNull()).withColumn(NEW, F.lit(1))
        before = current_rows(spark, kept, [key], batch_id - 1)
        if before is not None:
            now = now.unionByName(before.join(now.select(key).distinct(), key, "left_semi").withColumn(NEW, F.lit(0)), allowMissingColumns=True)
        now = now.persist()
        found = scan(now, [NEW, *order], F.when(F.col(NEW) == 1, block).otherwise(-(1 << 62)))
        sinks.write_batch(found.where(F.col(NEW) == 1).select(*out), target, batch_id)
        write_changes(now.groupBy(key).agg(*(value.alias(name) for name, value in past.items())), kept, [key], batch_id)
        now.unpersist()

    run_available(rows, checkpoint, write, output_mode="append")
    return sinks.all_batches(spark, target, T.StructType.fromDDL(schema)).drop(sinks.BATCH)


def _row(choose: Callable[[Column, Column], Column], columns: Sequence[str], by: Sequence[Column | str]) -> dict[str, Column]:
    """All ``columns`` of the row that comes first or last."""
    return {c: choose(F.struct(F.col(c)), F.struct(*by))[c] for c in columns}


def _calls(spark: SparkSession, source: str, files_per_batch: int | None, *columns: str) -> DataFrame:
    return stream_table(spark, source, "call_log", files_per_batch).select(*columns)


def running_duration_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """For every successful call arriving in ``source``, its station's successful seconds so far."""
    rows = stream_table(spark, source, "call_log", files_per_batch).where(success_only()).select("sid", "duration", *ARRIVAL)
    return running_stream(spark, rows, checkpoint, target, "sid", ARRIVAL, floor_div(F.col("arrival_time"), 1000),
                          lambda df, order, block: running.running_total(df, ["sid"], "duration", order, block),
                          {"duration": F.sum("duration")}, ["sid", "seq", "running_total"], "sid string, seq long, running_total long")


def changelog_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Changelog of the per-station success total on a call stream (retractions and adds)."""
    rows = stream_table(spark, source, "call_log", files_per_batch).where(success_only()).select("sid", "duration", *ARRIVAL)
    return running_stream(spark, rows, checkpoint, target, "sid", ARRIVAL, floor_div(F.col("arrival_time"), 1000),
                          lambda df, order, block: running.changelog(df, ["sid"], "duration", order, block),
                          {"duration": F.sum("duration")}, ["sid", "seq", "total", "is_add"], "sid string, seq long, total long, is_add boolean")


def gap_since_previous_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """For every call arriving in ``source``, milliseconds since its caller's previous call (zero gaps dropped)."""
    rows = _calls(spark, source, files_per_batch, "call_out", "call_time", *ARRIVAL)
    return running_stream(spark, rows, checkpoint, target, "call_out", ARRIVAL, floor_div(F.col("arrival_time"), 60_000),
                          lambda df, order, block: running.gap_since_previous(df, ["call_out"], "call_time", order, block),
                          _row(F.max_by, ["call_time"], [NEW, *ARRIVAL]), ["call_out", "seq", "gap_ms"], "call_out string, seq long, gap_ms long")


def gap_since_first_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """For every call after a caller's first, milliseconds since that first call (zeros kept)."""
    rows = _calls(spark, source, files_per_batch, "call_out", "call_time", *ARRIVAL)
    return running_stream(spark, rows, checkpoint, target, "call_out", ARRIVAL, floor_div(F.col("arrival_time"), 60_000),
                          lambda df, order, block: running.gap_since_first(df, ["call_out"], "call_time", order, block),
                          _row(F.min_by, ["call_time"], [NEW, *ARRIVAL]), ["call_out", "seq", "gap_ms"], "call_out string, seq long, gap_ms long")


def running_max_by_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """For every call with a duration, the record of its station's longest call so far (the earlier on a tie)."""
    held = ["call_out", "call_time", "duration"]
    rows = stream_table(spark, source, "call_log", files_per_batch).where("duration IS NOT NULL").select("sid", *held, *ARRIVAL)
    first = ["duration", *(-F.col(c) for c in (NEW, *ARRIVAL))]
    found = [F.col("max_seq"), *(F.col(f"max_{c}").alias(c) for c in held)]
    return running_stream(spark, rows, checkpoint, target, "sid", ARRIVAL, floor_div(F.col("arrival_time"), 1000),
                          lambda df, order, block: running.running_max_by(df, ["sid"], "duration", order, block, ["seq", *held]),
                          _row(F.max_by, [*held, *ARRIVAL], first), ["sid", "seq", *found],
                          "sid string, seq long, max_seq long, call_out string, call_time long, duration long")


def running_word_count_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """For every token occurrence of lines landing in ``source``, the count of that token so far."""
    tokens = tokenize_with_position(text_line_stream(spark, source, files_per_batch), "line", keep=["line_id"]).withColumn("n", F.lit(1).cast("long"))
    return running_stream(spark, tokens, checkpoint, target, "word", ["line_id", "pos"], floor_div(F.col("line_id"), 4096),
                          lambda df, order, block: running.running_total(df, ["word"], "n", order, block, "cnt"),
                          {"n": F.sum("n")}, ["line_id", "pos", "word", "cnt"], "line_id long, pos int, word string, cnt long")
