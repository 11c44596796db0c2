"""Event-time window aggregates on live streams with Spark's own watermark.

Spark advances the watermark once per micro-batch (highest event time seen so far minus the
delay) and drops rows older than it; windows keep their state until the watermark passes their
end plus any allowed lateness, so late rows inside that bound update the window again (update
output mode re-emits it).  Final values equal the batch replay in
:mod:`cellstream.operators.windows` when no row is later than the delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_window_stream(df: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str | None, delay: str,
                        aggs: Sequence[Column]) -> DataFrame:
    """Aggregate a stream per key and event-time window under a watermark of ``delay``.

    ``size``, ``slide`` and ``delay`` are durations such as ``"10 seconds"``; ``ts`` is a timestamp
    column.  Window bounds come out as epoch milliseconds."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.withWatermark(ts, delay).groupBy(w.alias("w"), *keys).agg(*aggs)
    values = [c for c in out.columns if c not in ("w", *keys)]
    return out.select(*keys, F.unix_millis(F.col("w.start")).alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end"), *values)
