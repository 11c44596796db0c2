"""Running (per-row) results over a key's rows in arrival order.

Batch forms of the keyed running operators: a running sum, a changelog of a running total, the
running maximum with or without the whole record, and gaps between a key's calls.  Each row gets
its result from every earlier row of its key, using the block-balanced scans of
:mod:`cellstream.operators.scan`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.operators import scan


def running_total(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], block: Column,
                  name: str = "running_total") -> DataFrame:
    """Sum of ``value`` over the key's rows so far (inclusive); nulls add nothing, an all-null
    prefix gives 0."""
    out = scan.running(df, keys, [F.col(c) for c in order], block, {name: ("sum", F.col(value))})
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def changelog(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], block: Column,
              total: str = "total") -> DataFrame:
    """Retract/add changelog of a running SQL sum per key.

    The key's first row emits one add; a later row whose total differs from the previous total
    emits a retraction of the old total and an add of the new one; an unchanged total emits
    nothing.  Output columns: the keys, the order columns, ``total`` and ``is_add``.
    """
    v = F.col(value)
    out = scan.running(df, keys, [F.col(c) for c in order], block, {
        "_tot": ("sum", v),
        "_n": ("count", F.lit(1)),
        "_nn": ("count", v),
    })
    prev_nn = F.col("_nn") - F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    prev = F.when(prev_nn == 0, F.lit(None).cast("long")).otherwise(F.col("_tot") - F.coalesce(v, F.lit(0)))
    add = F.struct(F.col("_tot").alias(total), F.lit(True).alias("is_add"))
    retract = F.struct(prev.alias(total), F.lit(False).alias("is_add"))
    changes = (F.when(F.col("_n") == 1, F.array(add))
               .when(~prev.eqNullSafe(F.col("_tot")), F.array(retract, add))
               .otherwise(F.array().cast(f"array<struct<{total}:bigint,is_add:boolean>>")))
    cols = [c for c in df.columns]
    return (out.select(*cols, F.explode(changes).alias("_c"))
            .select(*cols, F.col("_c.total").alias(total), F.col("_c.is_add").alias("is_add")))


def running_max_by(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], block: Column,
                   carry: Sequence[str], prefix: str = "max_") -> DataFrame:
    """The whole record holding the largest ``value`` so far; on ties the earlier record stays.

    Adds ``{prefix}{c}`` for every column in ``carry`` (the held record's fields)."""
    # Larger value first, then earlier arrival: negate the order columns inside the struct.
    rank_key = F.struct(F.col(value).alias("v"), *[(-F.col(c)).alias(f"o{i}") for i, c in enumerate(order)],
                        *[F.col(c).alias(f"c_{c}") for c in carry])
    out = scan.running(df, keys, [F.col(c) for c in order], block, {"_held": ("max", rank_key)})
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_held.c_{c}"))
    return out.drop("_held")


def running_max_first(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], block: Column,
                      first: Sequence[str], max_name: str = "max_value", first_prefix: str = "first_") -> DataFrame:
    """Running maximum of ``value``; the ``first`` columns stay those of the key's first row."""
    first_key = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                         *[F.col(c).alias(f"c_{c}") for c in first])
    out = scan.running(df, keys, [F.col(c) for c in order], block, {
        max_name: ("max", F.col(value)),
        "_first": ("min", first_key),
    })
    for c in first:
        out = out.withColumn(f"{first_prefix}{c}", F.col(f"_first.c_{c}"))
    return out.drop("_first")


def gap_since_previous(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], block: Column,
                       name: str = "gap_ms") -> DataFrame:
    """``|time - time of the key's previous row|``; the first row and zero gaps are dropped."""
    out = scan.neighbours(df, keys, [F.col(c) for c in order], block, [time], lag=1)
    gap = F.abs(F.col(time) - F.col(f"_prev1.{time}"))
    return (out.filter(F.col("_prev1").isNotNull()).withColumn(name, gap)
            .filter(F.col(name) != 0).drop("_prev1"))


def gap_since_first(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], block: Column,
                    name: str = "gap_ms") -> DataFrame:
    """``|time - time of the key's first row|`` for every row after the first (zeros kept)."""
    first_key = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(time).alias("t"))
    out = scan.running(df, keys, [F.col(c) for c in order], block, {
        "_n": ("count", F.lit(1)),
        "_first": ("min", first_key),
    })
    return (out.filter(F.col("_n") > 1)
            .withColumn(name, F.abs(F.col(time) - F.col("_first.t")))
            .drop("_n", "_first"))
