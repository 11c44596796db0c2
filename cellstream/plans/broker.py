"""Consuming broker records as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellstream.sources.broker import key_value_strings, value_strings
from cellstream.sources.tables import read_table


def broker_key_value_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as key and value text; a missing key or value becomes the text ``null``."""
    return key_value_strings(read_table(spark, data_dir, "kv_records"))


def broker_string_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's value as text (null stays null); keys are ignored."""
    return value_strings(read_table(spark, data_dir, "kv_records"))
