"""Message-broker records (Kafka-shaped: key, value, topic, partition, offset, timestamp).

The decoders below work on any DataFrame with those columns: a live ``readStream.format("kafka")``
source, a batch read of a topic, or a stored copy of broker records.  Bytes are decoded as UTF-8
with every invalid sequence replaced by U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = "null"


def utf8(col: str | Column) -> Column:
    """Bytes to text, invalid UTF-8 sequences replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def value_strings(records: DataFrame) -> DataFrame:
    """``partition, offset, value`` with the value decoded as text (keys ignored)."""
    return records.select("partition", "offset", utf8("value").alias("value"))


def key_value_strings(records: DataFrame, missing: str = NULL_TEXT) -> DataFrame:
    """``partition, offset, key, value`` decoded as text; a null part becomes ``missing``."""
    return records.select("partition", "offset",
                          F.coalesce(utf8("key"), F.lit(missing)).alias("key"),
                          F.coalesce(utf8("value"), F.lit(missing)).alias("value"))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
                 **options: str) -> DataFrame:
    """Stream a topic.  With no committed position the consumer starts at ``starting_offsets``
    (``latest`` by default); positions are stored in the query's checkpoint."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def to_kafka_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Shape rows as broker records: ``value`` (and optional ``key``) as UTF-8 text columns."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    return df.select(*cols)
