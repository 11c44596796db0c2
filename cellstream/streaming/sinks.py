"""Micro-batch sinks that stay exact when a batch is retried or a query restarts.

Every batch is written to its own ``batch_id=N`` folder with overwrite, so re-running a batch after
a failure replaces its earlier partial output instead of adding to it.  Tables written this way are
read back through :func:`all_batches`; :mod:`cellstream.streaming.keyed_table` keeps one row per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder (overwrite keeps retries idempotent)."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending every batch exactly once under ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, fmt)

    return write


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def all_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every row written by :func:`batch_writer`, with its ``batch_id``.  With ``schema`` given,
    a table no batch has written to yet reads as empty."""
    if schema is not None and not path_exists(spark, path):
        from pyspark.sql import types as T

        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.IntegerType())])
        return spark.createDataFrame([], full)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def format_writer(fmt: str, options: dict[str, str], mode: str = "append") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch with a batch writer of ``fmt`` (for example
    ``kafka`` with ``kafka.bootstrap.servers`` and ``topic``, or ``jdbc``)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.format(fmt).options(**options).mode(mode).save()

    return write


def hash_upsert_writer(client_factory: Callable[[], object], hash_name: str, field: str, value: str,
                       chunk: int = 500) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function setting ``field -> value`` in the key-value hash ``hash_name``.

    ``client_factory`` builds a client with an ``hset(name, mapping=...)`` method (a Redis client,
    for instance); it is called once per task on the executors.  Within a batch each field is
    written once, with its last value; rewriting a batch writes the same values again, so retries
    leave the hash unchanged."""

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(F.col(field).cast("string").alias("f"), F.col(value).cast("string").alias("v"))

        def push(part):
            client = client_factory()
            try:
                buf = {}
                for r in part:
                    buf[r["f"]] = r["v"]
                    if len(buf) >= chunk:
                        client.hset(hash_name, mapping=buf)
                        buf = {}
                if buf:
                    client.hset(hash_name, mapping=buf)
            finally:
                close = getattr(client, "close", None)
                if close:
                    close()

        rows.foreachPartition(push)

    return write


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 batch_size: int = 10, driver: str | None = None) -> dict[str, str]:
    """Options for appending to a database table in batches of ``batch_size`` rows."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def jdbc_append(df: DataFrame, options: dict[str, str]) -> None:
    """Plain inserts into a database table (a second run inserts the rows again)."""
    df.write.format("jdbc").options(**options).mode("append").save()
