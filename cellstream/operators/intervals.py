"""Sweeps over intervals ``[start, end)`` per key that are split by time as well as by key.

A busy key's intervals are cut into blocks of time that are swept side by side.  Only a small table with
one row per key and block is scanned in order to carry what is still open into the next block.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellstream.functions.windows import floor_div
from cellstream.operators.udfs import sorted_groups


def peak_overlap(df: DataFrame, keys: Sequence[str], start: str, end: str, bucket: int, block: int) -> DataFrame:
    """Most intervals open at one moment, per key and bucket of time in which at least one starts.

    Returns the keys, ``bucket_start``, ``peak`` and ``peak_time``, the first moment of the bucket at which
    so many are open.  Intervals from earlier buckets count as long as they last.  An interval that ends
    just when another starts does not overlap it; intervals must end after they start.  ``bucket`` is a
    multiple of ``block``."""
    if bucket % block:
        raise ValueError("bucket must be a multiple of block")
    edge = F.explode(F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("step")),
                             F.struct(F.col(end).alias("t"), F.lit(-1).alias("step"))))
    edges = df.select(*keys, edge.alias("_edge")).select(*keys, "_edge.t", "_edge.step")
    edges = edges.withColumn("_block", floor_div(F.col("t"), block))
    # Ends come first, so after the last start of a moment the level is that of the moment.
    swept = Window.partitionBy(*keys, "_block").orderBy("t", "step").rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.withColumn("_level", F.sum("step").over(swept))
    blocks = edges.groupBy(*keys, "_block").agg(
        F.sum("step").alias("_net"),
        F.max(F.when(F.col("step") > 0, F.struct("_level", -F.col("t")))).alias("_top"),
        F.sum(F.when(F.pmod("t", F.lit(bucket)) == 0, F.col("step")).otherwise(0)).alias("_at_start"))

    before = F.sum("_net").over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(before, F.lit(0)))
    blocks = blocks.withColumn("bucket_start", floor_div(F.col("_block") * block, bucket) * bucket)
    top = F.when(F.col("_top").isNotNull(), F.struct((F.col("_before") + F.col("_top._level")).alias("level"),
                                                     F.col("_top.col2").alias("earliest")))
    # Nothing changes between the start of a bucket and its first block, so that block knows the first level.
    found = blocks.groupBy(*keys, "bucket_start").agg(
        F.max(top).alias("_top"), F.min(F.struct("_block", (F.col("_before") + F.col("_at_start")).alias("level"))).alias("_first"))
    opening = F.struct(F.col("_first.level").alias("level"), (-F.col("bucket_start")).alias("earliest"))
    found = found.filter(F.col("_top").isNotNull()).withColumn("_top", F.greatest("_top", opening))
    return found.select(*keys, "bucket_start", F.col("_top.level").alias("peak"), (-F.col("_top.earliest")).alias("peak_time"))


class OpenIntervals:
    """Intervals that may still be open, in runs of equal label, for questions at times that never fall.

    Within a run the ends fall, since an interval hides every earlier one of its label that ends no later.  So the
    last entry of a run is both the latest and the first to end, and a question looks at two runs at most."""

    def __init__(self) -> None:
        self.runs: list[tuple[object, list[tuple[int, int]]]] = []

    def _settle(self, at: int, time: int) -> None:
        """Drop what has ended from run ``at``; if nothing is left of it, join its neighbours if they are alike."""
        entries = self.runs[at][1]
        while entries and entries[-1][0] <= time:
            entries.pop()
        if entries:
            return
        del self.runs[at]
        if 0 < at < len(self.runs) and self.runs[at - 1][0] == self.runs[at][0]:
            _, later = self.runs.pop(at)
            self._extend(self.runs[at - 1][1], later)

    @staticmethod
    def _extend(entries: list[tuple[int, int]], later: list[tuple[int, int]]) -> None:
        while entries and entries[-1][0] <= later[0][0]:
            entries.pop()
        entries.extend(later)

    def latest_other(self, label: object, time: int) -> int | None:
        """Row of the latest interval with another label that is open at ``time``."""
        while self.runs:
            count, at = len(self.runs), len(self.runs) - 1
            self._settle(at, time)
            if len(self.runs) < count:
                continue
            if self.runs[at][0] != label:
                return self.runs[at][1][-1][1]
            if at == 0:
                return None
            self._settle(at - 1, time)
            if len(self.runs) == count:
                return self.runs[at - 1][1][-1][1]
        return None

    def add(self, label: object, end: int, row: int) -> None:
        if self.runs and self.runs[-1][0] == label:
            self._extend(self.runs[-1][1], [(end, row)])
        else:
            self.runs.append((label, [(end, row)]))


def overlapped_elsewhere(df: DataFrame, key: str, label: str, start: str, end: str, order: str, block: int) -> DataFrame:
    """Intervals that start while an earlier one of the same key but with another label is open.

    Intervals of a key follow each other by ``start``, then ``order``.  Returns ``order``, the key, the label and
    ``start`` of each such interval, with ``other_order`` and ``other_label`` of the latest one it conflicts with.
    An interval is also sent to each later block of time that it reaches into, so that a busy key's blocks are swept
    side by side; ``block`` should be longer than most intervals."""
    names = [order, key, label, start]
    reach = F.explode(F.sequence(floor_div(F.col(start), block), floor_div(F.col(end) - 1, block)))
    rows = df.select(*names, end, reach.alias("_block"))

    def sweep(group: tuple, table: pa.Table) -> pa.Table | None:
        if table.num_rows < 2:
            return None
        begins = group[1].as_py() * block
        labels, times, ends = (table.column(c).to_pylist() for c in (label, start, end))
        still_open = OpenIntervals()
        found, others = [], []
        for row, (own, time, stop) in enumerate(zip(labels, times, ends)):
            # Those from earlier blocks were judged there.
            other = still_open.latest_other(own, time) if time >= begins else None
            if other is not None:
                found.append(row)
                others.append(other)
            still_open.add(own, stop, row)
        if not found:
            return None
        hit, conflict = table.select(names).take(found), table.select([order, label]).take(others)
        return pa.table([*hit.columns, *conflict.columns], [*names, "other_order", "other_label"])

    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in names) + f", other_order {kinds[order]}, other_label {kinds[label]}"
    return sorted_groups(rows, [key, "_block"], [start, order], sweep, schema)
