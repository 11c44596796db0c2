"""Event-time windows under a watermark, replayed exactly over a recorded arrival order.

The watermark seen by a row is the highest event time among all rows that arrived before it (any
key), minus a delay.  Whether a row still counts in a window therefore depends only on whether
some earlier arrival already reached a threshold tied to that window's end.  For a family of
thresholds ``T(k) = k * slide + offset`` (one per window index ``k``) define

    first_reach(k) = earliest arrival key among rows with event_time >= T(k).

A row in window ``k`` is past the threshold exactly when ``first_reach(k) < its arrival key``.
``first_reach`` is a suffix minimum over window indexes.  It is computed from a table with one row
per time slot (partial aggregation of the input, so its size follows the time span, not the row
count), scanned in slot order and joined back on ``k``.  No global sort of the input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div, last_window_index, window_indexes
from cellstream.operators import scan

ARRIVAL = "_arrival"


def arrival_key(cols: Sequence[str]) -> Column:
    """Struct that orders rows by arrival (compared field by field)."""
    return F.struct(*[F.col(c) for c in cols])


def first_reach_table(df: DataFrame, time: str, arrival: Sequence[str], slide: int, offset: int,
                      needed: DataFrame, name: str, slots_per_block: int = 4096) -> DataFrame:
    """``(k, name)``: earliest arrival key of a row with ``time >= k * slide + offset``.

    ``needed`` holds a column ``k`` with the window indexes to answer; the table has one row per
    index in ``needed``.  The suffix minimum runs as a balanced scan over blocks of
    ``slots_per_block`` indexes, so even a slot table spanning years is split across tasks.
    """
    slot = floor_div(F.col(time) - F.lit(offset), slide)
    marks = (df.select(slot.alias("k"), arrival_key(arrival).alias("_m"))
             .groupBy("k").agg(F.min("_m").alias("_m")))
    asks = needed.select("k").distinct().withColumn("_ask", F.lit(True))
    both = marks.join(asks, "k", "full_outer")
    # Scanning from the latest index down, the running minimum is the suffix minimum.
    desc_block = -floor_div(F.col("k"), slots_per_block)
    out = scan.running(both, [], [F.col("k").desc()], desc_block, {name: ("min", F.col("_m"))})
    return out.filter(F.col("_ask").isNotNull()).select("k", name)


def assign_windows(df: DataFrame, time: str, size: int, slide: int) -> DataFrame:
    """One row per (row, window) with ``k``, ``window_start`` and ``window_end`` in epoch units."""
    if size == slide:
        out = df.withColumn("k", last_window_index(F.col(time), slide))
    else:
        out = df.withColumn("k", F.explode(window_indexes(F.col(time), size, slide)))
    return (out.withColumn("window_start", F.col("k") * F.lit(slide))
            .withColumn("window_end", F.col("k") * F.lit(slide) + F.lit(size)))


def flag_past(df_windows: DataFrame, df_all: DataFrame, time: str, arrival: Sequence[str],
              slide: int, offsets: dict[str, int], slots_per_block: int = 4096) -> DataFrame:
    """For each threshold offset add a boolean column: an earlier arrival (any key) reached
    ``window_start + offset``.  ``df_windows`` must carry ``k`` and the arrival columns;
    ``df_all`` is every row that moves the watermark."""
    out = df_windows.withColumn(ARRIVAL, arrival_key(arrival))
    needed = df_windows.select("k")
    for flag, offset in offsets.items():
        table = first_reach_table(df_all, time, arrival, slide, offset, needed, f"_reach_{flag}", slots_per_block)
        out = out.join(table, "k", "left")
        out = (out.withColumn(flag, F.coalesce(F.col(f"_reach_{flag}") < F.col(ARRIVAL), F.lit(False)))
               .drop(f"_reach_{flag}"))
    return out.drop(ARRIVAL)


def watermark_offset(size: int, delay: int, lateness: int = 0) -> int:
    """Threshold offset (from window start) at which a bounded-delay watermark closes a window.

    With watermark ``W = max_time - delay`` a window ``[s, s + size)`` is closed for a row once
    ``W >= s + size - 1 + lateness``, i.e. once some earlier row has time ``>= s + size - 1 +
    lateness + delay``.
    """
    return size - 1 + lateness + delay
