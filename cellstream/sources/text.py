"""Text files: line scans, numbered lines and streams of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _file_name():
    """Base name of the file a row was read from (from the scan's file metadata)."""
    return F.col("_metadata.file_name")


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file under ``folder``: ``file_name`` and ``value``.

    Lines are taken exactly, without their terminator; empty lines are rows too.  The file name
    comes from the scan's file metadata, so nothing runs in Python.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(_file_name().alias("file_name"), F.col("value")))


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as :func:`text_scan`, read as a stream: each new file is new input."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(_file_name().alias("file_name"), F.col("value"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Split whole-file rows (``file_name``, ``value``) into ``file_name``, ``line_no`` (1-based)
    and ``value``.  A final line terminator does not start an extra line."""
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    lines = F.when(F.col("value") == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return (files.select("file_name", F.posexplode(lines).alias("pos", "value"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "value"))


def numbered_line_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` with their 1-based line numbers.

    A large file is read in ranges by many tasks.  Lines are numbered within their range, and the lines of
    earlier ranges, one sum per range, are added.  A byte order mark at a file's start is not part of its first line."""
    place = ["path", "range"]
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"),
                     _file_name().alias("file_name"), F.monotonically_increasing_id().alias("id"), "value"))
    ranges = lines.groupBy(*place).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(*place, (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(ranges, place).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "value")


def numbered_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of :func:`numbered_line_scan`: every new file in ``folder`` is read once."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(_file_name().alias("file_name"), F.col("value"))
    return numbered_lines(files)
