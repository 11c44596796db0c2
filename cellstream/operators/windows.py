"""Window aggregates on epoch-millisecond columns.

``arrival_*`` operators window on processing time recorded at arrival, where nothing is late.
``event_*`` operators window on event time and replay a bounded-delay watermark over the recorded
arrival order (see :mod:`cellstream.operators.lateness`): a row only counts in a window that no
earlier arrival had already closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.operators.lateness import assign_windows, flag_past

WINDOW_COLS = ["window_start", "window_end"]


def arrival_window_count(df: DataFrame, keys: Sequence[str], time: str, size: int, slide: int,
                         name: str = "call_count") -> DataFrame:
    """Rows per key and processing-time window ``[start, start + size)`` every ``slide``."""
    w = assign_windows(df.select(*keys, time), time, size, slide)
    return w.groupBy(*keys, *WINDOW_COLS).agg(F.count(F.lit(1)).alias(name))


def kept_in_windows(candidates: DataFrame, all_rows: DataFrame, time: str, arrival: Sequence[str],
                    size: int, slide: int, offsets: dict[str, int]) -> DataFrame:
    """``candidates`` assigned to their windows with one boolean per threshold in ``offsets``
    (true: an earlier arrival in ``all_rows`` reached ``window_start + offset``)."""
    w = assign_windows(candidates, time, size, slide)
    return flag_past(w, all_rows.select(time, *arrival), time, arrival, slide, offsets)


def event_window_agg(candidates: DataFrame, all_rows: DataFrame, keys: Sequence[str], time: str,
                     arrival: Sequence[str], size: int, slide: int, close_offset: int,
                     aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``candidates`` per key and event-time window, leaving out rows whose window an
    earlier arrival (any row of ``all_rows``) had already closed: closed means some earlier row
    had ``time >= window_start + close_offset``."""
    flagged = kept_in_windows(candidates, all_rows, time, arrival, size, slide, {"_closed": close_offset})
    return flagged.filter(~F.col("_closed")).groupBy(*keys, *WINDOW_COLS).agg(*aggs)


def longest_record(value: str, tie: Sequence[str], fields: Sequence[str]) -> Column:
    """Aggregate picking the record with the largest ``value``; ties go to the largest ``tie``."""
    key = F.struct(F.col(value).alias("_v"), *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tie)],
                   *[F.col(c).alias(c) for c in fields])
    return F.max(key).alias("_best")


def unpack_longest(df: DataFrame, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    return df.select(*keys, *WINDOW_COLS, *[F.col(f"_best.{c}").alias(c) for c in fields])
