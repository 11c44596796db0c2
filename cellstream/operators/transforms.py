"""Row-level transforms: labels and routes, side outputs, unions of differently shaped inputs and
de-duplication of replayed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cellstream.functions.calls import is_success

OUTCOME_LABELS = ("Success", "NO Success")


def label_outcomes(df: DataFrame, name: str = "label") -> DataFrame:
    """Label each call ``Success`` (call_type exactly ``success``) or ``NO Success``."""
    return df.withColumn(name, F.when(is_success(), F.lit(OUTCOME_LABELS[0])).otherwise(F.lit(OUTCOME_LABELS[1])))


def route_labels(df: DataFrame, routes: dict[str, Column], name: str = "labels") -> DataFrame:
    """Give each row the list of every label whose predicate holds (a row may carry several)."""
    arr = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(lbl)) for lbl, p in routes.items()])
    return df.withColumn(name, F.filter(arr, lambda x: x.isNotNull()))


def select_label(df: DataFrame, label: str, known: Sequence[str] = OUTCOME_LABELS, col: str = "label") -> DataFrame:
    """Rows carrying ``label``, alone or in a list of labels; a label no route produces is an error,
    not an empty result."""
    if label not in known:
        raise ValueError(f"unknown label {label!r}; routes produce {list(known)}")
    several = isinstance(df.schema[col].dataType, ArrayType)
    return df.filter(F.array_contains(col, label) if several else F.col(col) == F.lit(label))


def side_output_branch(df: DataFrame, predicate: Column, name: str = "branch") -> DataFrame:
    """Tag rows ``main`` where ``predicate`` holds and ``side`` otherwise (null counts as false)."""
    return df.withColumn(name, F.when(F.coalesce(predicate, F.lit(False)), F.lit("main")).otherwise(F.lit("side")))


def write_with_side_output(df: DataFrame, predicate: Column, path: str, fmt: str = "parquet") -> None:
    """Write main and side outputs from a single pass: one job writes ``branch=main`` and
    ``branch=side`` folders under ``path``."""
    side_output_branch(df, predicate).write.mode("append").partitionBy("branch").format(fmt).save(path)


def co_map(left: DataFrame, left_cols: Sequence[Column], right: DataFrame, right_cols: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs onto one schema and union them (duplicates kept)."""
    return left.select(*left_cols).unionByName(right.select(*right_cols))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union of inputs with the same columns, by name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key.  Copies are collapsed inside each task before the shuffle, so a
    record replayed many times costs one row of shuffle per task."""
    return df.dropDuplicates(list(keys))


def project_rename(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Select columns under new names; a value may be a column name or any expression (a
    constant with ``F.lit``, for instance)."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def sql_over(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered under the given names; works the same for batch
    and streaming DataFrames (a streaming input gives a streaming result)."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def format_records(df: DataFrame, template: str, cols: Sequence[str | Column], name: str = "line") -> DataFrame:
    """Report lines from a ``printf``-style template, e.g. ``"%s called %s for %d s"``."""
    return df.select(F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols]).alias(name))
