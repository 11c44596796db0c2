"""Grouped aggregates.  All use Spark's partial (map-side) aggregation, so a key holding a large
share of the rows is reduced inside each task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellstream.functions.tokens import split_tokens


def tokenize(df: DataFrame, col: str, out: str = "word", keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-separated token of ``col``."""
    return df.select(*keep, F.explode(split_tokens(F.col(col))).alias(out))


def tokenize_with_position(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(col))).alias("pos", "word"))


def word_count(df: DataFrame, col: str, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Occurrences of every token of ``col`` over all rows."""
    return tokenize(df, col, word).groupBy(word).agg(F.count(F.lit(1)).alias(cnt))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count", col: str | None = None) -> DataFrame:
    """``count(col)`` (or ``count(*)``) per group; null keys form their own group."""
    value = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(value.alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], value: str, where: Column | None = None,
              name: str = "total") -> DataFrame:
    """SQL ``sum(value)`` per group over the rows passing ``where`` (null when all values are null)."""
    src = df.filter(where) if where is not None else df
    return src.groupBy(*keys).agg(F.sum(F.col(value)).alias(name))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, name: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct count of ``col`` per group from a mergeable HLL sketch.

    Each task builds one fixed-size sketch per group (``2^lg_k`` registers) and the sketches are
    merged after the shuffle, so cost does not grow with a group's size.  Small groups are held
    as exact coupon lists inside the sketch, so their counts are exact.
    """
    return (df.groupBy(*keys)
            .agg(F.hll_sketch_agg(F.col(col), lg_k).alias("_sk"))
            .select(*keys, F.round(F.hll_sketch_estimate("_sk")).cast("long").alias(name)))
