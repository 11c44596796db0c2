"""Hooks for user logic: row and flat-map functions, whole-window functions, mergeable window
aggregates and keyed processors with state and timers.

User code runs in Python workers over Arrow batches; the grouping, ordering and shuffles around it
stay in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstream.operators.lateness import assign_windows


def sorted_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn: Callable, schema,
                  partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per group of ``keys`` with all of the group's rows in ``order``.

    Rows are hash-partitioned by ``keys`` and sorted inside each partition, and one Python task per
    partition walks the Arrow batches, cutting them where the key changes; a group running across
    a batch boundary is carried into the next batch.  ``rows`` is a ``pyarrow.Table`` and ``fn``
    returns a ``pyarrow.Table`` (or ``None``) of ``schema``.  Only one group's rows are held at a
    time, and there is no per-group round trip between the JVM and Python.
    """
    import pyarrow as pa

    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n, *keys).sortWithinPartitions(*keys, *order)

    def boundaries(tbl):
        import numpy as np

        if tbl.num_rows == 0:
            return np.zeros(0, dtype=bool)
        change = np.zeros(tbl.num_rows, dtype=bool)
        change[0] = True
        for k in keys:
            col = tbl.column(k).to_pandas()
            prev = col.shift()
            diff = (col != prev) & ~(col.isna() & prev.isna())
            change |= diff.to_numpy(dtype=bool)
        change[0] = True
        return change

    def run(batches):
        carry = None
        for b in batches:
            tbl = pa.Table.from_batches([b])
            if carry is not None:
                tbl = pa.concat_tables([carry, tbl])
            starts = boundaries(tbl).nonzero()[0].tolist()
            if not starts:
                continue
            # Results go back to Spark together: a batch for each group would cost more than most groups do.
            found = []
            for a, z in zip(starts, starts[1:]):
                part = tbl.slice(a, z - a)
                out = fn(tuple(part.column(k)[0] for k in keys), part)
                if out is not None and out.num_rows:
                    found.append(out)
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
            carry = tbl.slice(starts[-1])
        if carry is not None and carry.num_rows:
            out = fn(tuple(carry.column(k)[0] for k in keys), carry)
            if out is not None and out.num_rows:
                yield from out.to_batches()

    return ordered.mapInArrow(run, schema)


def window_process(df: DataFrame, keys: Sequence[str], time: str, size: int, slide: int,
                   fn: Callable, schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, rows)`` once per key and window with every row of that window.

    ``key`` is a tuple of Arrow scalars ``(*keys, window_start, window_end)`` and ``rows`` a
    ``pyarrow.Table`` in time order; ``fn`` returns a ``pyarrow.Table`` of ``schema``.  A window
    holds a bounded stretch of time, which bounds what one call receives for a steady input rate.
    """
    w = assign_windows(df, time, size, slide).drop("k")
    return sorted_groups(w, [*keys, "window_start", "window_end"], [time], fn, schema)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: T.StructType | str,
             resource: Callable[[], AbstractContextManager] | None = None) -> DataFrame:
    """Apply ``fn(batch, handle)`` to every Arrow batch of every partition.

    ``resource`` (a context-manager factory such as a connection pool) is opened once per task and
    closed when the task's input is exhausted, so expensive set-up is not repeated per row.  ``fn``
    may return fewer or more rows than it receives (a flat map).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if resource is None:
            for b in batches:
                yield fn(b, None)
            return
        with resource() as handle:
            for b in batches:
                yield fn(b, handle)

    return df.mapInPandas(run, schema)


def window_udaf(df: DataFrame, keys: Sequence[str], time: str, size: int, slide: int,
                add: Callable[[pd.core.groupby.DataFrameGroupBy], pd.DataFrame],
                merge: Callable[[pd.core.groupby.DataFrameGroupBy], pd.DataFrame],
                finish: Callable[[pd.DataFrame], pd.DataFrame],
                state_schema: Sequence[T.StructField], out_schema: T.StructType | str) -> DataFrame:
    """A user-defined mergeable aggregate per key and time window, vectorised with pandas.

    ``add(groups)`` turns a pandas group-by over raw rows into one partial state row per group
    (columns of ``state_schema``); ``merge(groups)`` combines a group-by over partial states in
    the same way; ``finish(states)`` maps merged states to the output columns.  Each task reduces
    its rows to one partial per group and Arrow batch (so a busy key and window costs a few
    partials per task), the partials are shuffled by group and merged in one vectorised pass per
    task.  The zero of the aggregate is the empty group-by; ``out_schema`` lists the keys,
    ``window_start``, ``window_end`` and the finished fields.
    """
    group = [*keys, "window_start", "window_end"]
    w = assign_windows(df, time, size, slide).drop("k")
    key_fields = [f for f in w.schema.fields if f.name in group]
    partial_schema = T.StructType([*key_fields, *state_schema])
    state_cols = [f.name for f in state_schema]

    def partials(batches):
        for pdf in batches:
            if len(pdf):
                st = add(pdf.groupby(group, sort=False, dropna=False)).reset_index()
                yield st[[*group, *state_cols]]

    def combine(batches):
        # Merge batch by batch: memory holds one merged row per group of the partition.
        acc = None
        for b in batches:
            if len(b):
                both = b if acc is None else pd.concat([acc, b], ignore_index=True)
                acc = merge(both.groupby(group, sort=False, dropna=False)).reset_index()[[*group, *state_cols]]
        if acc is not None:
            yield finish(acc)

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = w.mapInPandas(partials, partial_schema)
    return parts.repartition(n, *group).mapInPandas(combine, out_schema)


def keyed_process(df: DataFrame, keys: Sequence[str], processor: Callable, out_schema: str, state_schema: str,
                  event_time: str | None = None, delay: str = "0 seconds", keep_late: bool = False) -> DataFrame:
    """Run ``processor(key, batches, state)`` per key over a stream with Spark's keyed state.

    With ``event_time`` set, the stream is watermarked on that timestamp column and the processor
    may register an event-time timer with ``state.setTimeoutTimestamp(ms)``; when the watermark
    passes it the processor is called again with ``state.hasTimedOut`` true and no rows.  Spark drops
    rows behind the watermark, unless ``keep_late`` is set: the processor then gets every row, with
    a null in ``event_time``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    src = df
    timeout = GroupStateTimeout.NoTimeout
    if event_time:
        if keep_late:
            # One copy of each row moves the watermark and ends there; the other has no time to be late by.
            src = src.withColumn(event_time, F.explode(F.array(F.col(event_time), F.lit(None).cast("timestamp"))))
        src = src.withWatermark(event_time, delay)
        if keep_late:
            src = src.where(F.col(event_time).isNull())
        timeout = GroupStateTimeout.EventTimeTimeout
    return src.groupBy(*keys).applyInPandasWithState(processor, out_schema, state_schema, "append", timeout)
