"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a busy
station or a frequent word would serialise the whole job.  These helpers cut each key's rows into
*blocks* (a caller-supplied column that never decreases along the order, such as the minute of the
arrival time) and run the window per ``(key, block)``.  A small table with one row per
``(key, block)`` then carries totals, heads and tails across block boundaries: it is built with
partial aggregation, scanned per key (a key has at most one row per block) and joined back on
``(key, block)``.  The result equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLK = "_blk"
_RN = "_rn_in"
_CNT = "_cnt_in"

def _agg(kind: str, col: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](col)


def _join_on_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left",
                  null_keys: bool = False) -> DataFrame:
    """Join on ``cols``; keeps the left side's key columns.

    Plain equality lets the join reuse the hash partitioning the window already gave the left
    side, so the large side is not shuffled again.  ``null_keys=True`` matches null keys too, at
    the price of that second shuffle."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r{c}")
    if null_keys:
        cond = [left[c].eqNullSafe(renamed[f"_r{c}"]) for c in cols]
    else:
        cond = [left[c] == renamed[f"_r{c}"] for c in cols]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r{c}" for c in cols])


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
            aggs: dict[str, tuple[str, Column]], exclusive: bool = False, null_keys: bool = False) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs`` (name -> (kind, expression)).

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``; the frame is every earlier row of the key in
    ``order`` plus the current row (``exclusive=True`` leaves the current row out).  Nulls are
    ignored as in SQL; a running sum over only nulls is null.  Keys must not be null unless
    ``null_keys`` is set (null keys then form one group).
    """
    keys = list(keys)
    d = df.withColumn(BLK, block)
    frame_end = -1 if exclusive else Window.currentRow
    w_in = (Window.partitionBy(*keys, BLK).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    for name, (kind, expr) in aggs.items():
        d = d.withColumn(f"_in_{name}", _agg(kind, expr).over(w_in))

    totals = df.withColumn(BLK, block).groupBy(*keys, BLK).agg(*[
        _agg(kind, expr).alias(f"_tot_{name}") for name, (kind, expr) in aggs.items()
    ])
    w_blk = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BLK, *[
        _agg("sum" if kind in ("sum", "count") else kind, F.col(f"_tot_{name}")).over(w_blk).alias(f"_pre_{name}")
        for name, (kind, _) in aggs.items()
    ])
    out = _join_on_keys(d, carry, keys + [BLK], null_keys=null_keys)
    for name, (kind, _) in aggs.items():
        inner, pre = F.col(f"_in_{name}"), F.col(f"_pre_{name}")
        if kind == "count":
            val = F.coalesce(inner, F.lit(0)) + F.coalesce(pre, F.lit(0))
        elif kind == "sum":
            val = F.when(inner.isNull() & pre.isNull(), F.lit(None)).otherwise(
                F.coalesce(inner, F.lit(0)) + F.coalesce(pre, F.lit(0)))
        elif kind == "max":
            val = F.greatest(inner, pre)
        else:
            val = F.least(inner, pre)
        out = out.withColumn(name, val).drop(f"_in_{name}", f"_pre_{name}")
    return out.drop(BLK)


def rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
         name: str = "rank", null_keys: bool = False) -> DataFrame:
    """1-based position of each row within its key in ``order`` (ties broken arbitrarily)."""
    return running(df, keys, order, block, {name: ("count", F.lit(1))}, null_keys=null_keys)


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
               cols: Sequence[str], lag: int = 0, lead: int = 0, null_keys: bool = False) -> DataFrame:
    """Add the rows ``1..lag`` before and ``1..lead`` after each row of its key.

    Each neighbour is a struct of ``cols`` in a column named ``_prev{i}`` or ``_next{i}``, null
    when the key has no such row.  Keys must not be null unless ``null_keys`` is set.
    """
    keys = list(keys)
    d = df.withColumn(BLK, block)
    w_in = Window.partitionBy(*keys, BLK).orderBy(*order)
    w_all = Window.partitionBy(*keys, BLK)
    payload = F.struct(*[F.col(c) for c in cols])
    d = (d.withColumn("_pl", payload)
         .withColumn(_RN, F.row_number().over(w_in))
         .withColumn(_CNT, F.count(F.lit(1)).over(w_all)))
    for i in range(1, lag + 1):
        d = d.withColumn(f"_lag_in{i}", F.lag("_pl", i).over(w_in))
    for i in range(1, lead + 1):
        d = d.withColumn(f"_lead_in{i}", F.lead("_pl", i).over(w_in))

    # Heads (first ``lead`` rows) and tails (last ``lag`` rows) of every block: bounded lists.
    edge = d.filter((F.col(_RN) <= F.lit(lead)) | (F.col(_RN) > F.col(_CNT) - F.lit(lag)))
    edges = edge.groupBy(*keys, BLK).agg(
        F.sort_array(F.collect_list(F.struct(F.col(_RN).alias("rn"), F.col(_CNT).alias("cnt"),
                                             F.col("_pl").alias("pl")))).alias("_edge"))
    edges = edges.select(
        *keys, BLK,
        F.transform(F.filter("_edge", lambda x: x["rn"] <= F.lit(lead)), lambda x: x["pl"]).alias("_head"),
        F.transform(F.filter("_edge", lambda x: x["rn"] > x["cnt"] - F.lit(lag)), lambda x: x["pl"]).alias("_tail"),
    )
    w_blk = Window.partitionBy(*keys).orderBy(BLK)
    carry_cols = [*keys, BLK]
    sel = []
    if lead:
        sel.append(F.flatten(F.collect_list("_head").over(w_blk.rowsBetween(1, lead))).alias("_after"))
    if lag:
        sel.append(F.flatten(F.collect_list("_tail").over(w_blk.rowsBetween(-lag, -1))).alias("_before"))
    carry = edges.select(*carry_cols, *sel)
    out = _join_on_keys(d, carry, carry_cols, null_keys=null_keys)
    for i in range(1, lead + 1):
        spill = F.col(_RN) + F.lit(i) - F.col(_CNT)
        out = out.withColumn(f"_next{i}", F.when(spill <= 0, F.col(f"_lead_in{i}"))
                             .otherwise(F.try_element_at(F.col("_after"), spill.cast("int"))))
    for i in range(1, lag + 1):
        spill = F.lit(i) - F.col(_RN) + F.lit(1)
        out = out.withColumn(f"_prev{i}", F.when(spill <= 0, F.col(f"_lag_in{i}"))
                             .otherwise(F.try_element_at(F.col("_before"), (-spill).cast("int"))))
    drop = ["_pl", _RN, _CNT, BLK, "_after", "_before"]
    drop += [f"_lag_in{i}" for i in range(1, lag + 1)] + [f"_lead_in{i}" for i in range(1, lead + 1)]
    return out.drop(*[c for c in drop if c in out.columns])
