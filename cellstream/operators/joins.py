"""Joins and lookups.

Join strategy is left to Spark: with adaptive execution a side is broadcast only once its measured
size is under the broadcast threshold, and skewed join partitions are split at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column, select: Sequence[Column | str],
              how: str = "inner") -> DataFrame:
    """Join on equal keys and project the result."""
    return left.join(right, on, how).select(*select)


def lookup_table(dim: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key: the smallest non-null value (null when every value is null)."""
    return dim.groupBy(key).agg(F.min(F.col(value)).alias("_name"), F.lit(True).alias("_hit"))


def lookup_replace(df: DataFrame, dim: DataFrame, cols: Sequence[str], key: str, value: str) -> DataFrame:
    """Replace each column in ``cols`` by its looked-up value where the dimension has the key.

    A hit takes the smallest non-null name of the key (or null), a miss or a null keeps the
    original value; each column is looked up on its own.
    """
    names = lookup_table(dim, key, value)
    out = df
    for i, c in enumerate(cols):
        n = names.select(F.col(key).alias(f"_k{i}"), F.col("_name").alias(f"_name{i}"), F.col("_hit").alias(f"_hit{i}"))
        out = out.join(n, out[c] == n[f"_k{i}"], "left")
        out = (out.withColumn(c, F.when(F.col(f"_hit{i}").isNotNull(), F.col(f"_name{i}")).otherwise(F.col(c)))
               .drop(f"_k{i}", f"_name{i}", f"_hit{i}"))
    return out
