"""Typed file and database tables: headerless CSV, a database table scanned in parallel ranges,
and numbered call-log lines read from a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST",
             sep: str = ",") -> DataFrame:
    """Headerless CSV with a fixed schema and no quoting.  ``FAILFAST`` stops at the first line that
    does not fit the schema; ``DROPMALFORMED`` leaves such lines out (for a quarantine of bad lines,
    read the files as text and use :func:`cellstream.plans.feed.parse_feed`)."""
    return (spark.read.schema(schema).option("header", "false").option("sep", sep).option("quote", "\u0000")
            .option("mode", mode).csv(path))


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Bounded scan of a database table.  With ``partition_column`` and its bounds the table is
    read by ``num_partitions`` tasks in parallel ranges of that column; filters and column choices
    are pushed into the database query."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()
