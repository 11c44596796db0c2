"""Tables with one current row per key that a stream keeps up to date.

A micro-batch writes only the rows it changed.  After every ``SNAPSHOT_EVERY`` batches the current rows
are written as a whole, so reading the table takes one snapshot and a few batches, however long the
stream has run.  A batch that is run again writes the same folders again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.streaming import sinks

SNAPSHOT_EVERY = 16


def last_batch(spark: SparkSession, path: str) -> int:
    """Number of the newest batch written to the table, -1 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "changes"))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return -1
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return max((int(n.split("=")[1]) for n in names if re.fullmatch(rf"{sinks.BATCH}=\d+", n)), default=-1)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], upto: int | None = None) -> DataFrame | None:
    """The row that the newest batch wrote for each key, of batches up to ``upto`` (by default all);
    None before the first batch."""
    upto = last_batch(spark, path) if upto is None else upto
    if upto < 0:
        return None
    snapshot = (upto + 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1
    if snapshot == upto:
        return spark.read.parquet(sinks.batch_folder(os.path.join(path, "snapshots"), snapshot))
    return _merge(spark, path, keys, snapshot, upto)


def _merge(spark: SparkSession, path: str, keys: Sequence[str], snapshot: int, upto: int) -> DataFrame:
    changes = os.path.join(path, "changes")
    rows = spark.read.options(basePath=changes, mergeSchema=True).parquet(*(sinks.batch_folder(changes, n) for n in range(snapshot + 1, upto + 1)))
    if snapshot >= 0:
        old = spark.read.parquet(sinks.batch_folder(os.path.join(path, "snapshots"), snapshot))
        rows = rows.unionByName(old.withColumn(sinks.BATCH, F.lit(snapshot)), allowMissingColumns=True)
    values = [c for c in rows.columns if c not in (*keys, sinks.BATCH)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), sinks.BATCH).alias("newest"))
    return newest.select(*keys, *(F.col("newest")[v].alias(v) for v in values))


def write_changes(changed: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Store the rows that batch ``batch_id`` changed, at most one per key."""
    spark = changed.sparkSession
    sinks.write_batch(changed, os.path.join(path, "changes"), batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        sinks.write_batch(_merge(spark, path, keys, batch_id - SNAPSHOT_EVERY, batch_id), os.path.join(path, "snapshots"), batch_id)


def table_writer(path: str, keys: Sequence[str]):
    """``foreachBatch`` function that stores every batch's rows as changes of the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, path, keys, batch_id)

    return write
