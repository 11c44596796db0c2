"""Jobs over raw call-log text: parsing with quarantine, a declared typed table, unions with the
typed log and an enriched report of successful calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.functions.calls import SUCCESS, parse_call_line
from cellstream.functions.timefmt import format_epoch_ms
from cellstream.operators import joins, transforms
from cellstream.session import scratch_path
from cellstream.sources.schemas import CALL_COLUMNS
from cellstream.sources.tables import read_table

PARSED = ["file_name", "line_no", *CALL_COLUMNS]
QUARANTINE = ["file_name", "line_no", "value", "reason"]


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse ``file_name, line_no, value`` lines; adds the parsed fields, ``ok`` and ``reason``."""
    return lines.select("file_name", "line_no", "value", parse_call_line("value").alias("_p")).select(
        "file_name", "line_no", "value", *[F.col(f"_p.{c}").alias(c) for c in CALL_COLUMNS],
        F.col("_p.ok").alias("ok"), F.col("_p.reason").alias("reason"))


def valid_calls(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ok")).select(*PARSED)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("ok")).select(*QUARANTINE)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_feed")


def call_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call records from every valid feed line (invalid lines go to :func:`call_feed_quarantine`)."""
    return valid_calls(parse_feed(feed_lines(spark, data_dir)))


def call_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that does not parse, with its file, line number, text and reason."""
    return quarantined(parse_feed(feed_lines(spark, data_dir)))


def write_parsed_feed(lines: DataFrame, target: str, quarantine: str, fmt: str = "parquet") -> None:
    """Write valid rows and quarantined lines from one parse of the input."""
    parsed = parse_feed(lines).persist()
    try:
        valid_calls(parsed).write.mode("append").format(fmt).save(target)
        quarantined(parsed).write.mode("append").format(fmt).save(quarantine)
    finally:
        parsed.unpersist()


_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
CALL_FEED_PARSE_SQL = f"""
WITH p AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM call_feed),
t AS (SELECT file_name, line_no, len(f) AS n,
  regexp_replace(f[1], {_TRIM}, '', 'g') AS sid, regexp_replace(f[2], {_TRIM}, '', 'g') AS call_out,
  regexp_replace(f[3], {_TRIM}, '', 'g') AS call_in, regexp_replace(f[4], {_TRIM}, '', 'g') AS call_type,
  regexp_replace(f[5], {_TRIM}, '', 'g') AS t5, regexp_replace(f[6], {_TRIM}, '', 'g') AS t6 FROM p)
SELECT file_name, line_no, sid, call_out, call_in, call_type,
  CAST(t5 AS BIGINT) AS call_time, CAST(t6 AS BIGINT) AS duration
FROM t WHERE n >= 6 AND regexp_full_match(t5, '-?[0-9]+') AND regexp_full_match(t6, '-?[0-9]+')
  AND TRY_CAST(t5 AS BIGINT) IS NOT NULL AND TRY_CAST(t6 AS BIGINT) IS NOT NULL
"""

CALL_FEED_QUARANTINE_SQL = f"""
WITH p AS (SELECT file_name, line_no, value, string_split(value, ',') AS f FROM call_feed),
t AS (SELECT file_name, line_no, value, len(f) AS n, regexp_replace(f[5], {_TRIM}, '', 'g') AS t5, regexp_replace(f[6], {_TRIM}, '', 'g') AS t6 FROM p),
r AS (SELECT file_name, line_no, value, CASE WHEN n < 6 THEN 'too few fields'
  WHEN NOT regexp_full_match(t5, '-?[0-9]+') OR TRY_CAST(t5 AS BIGINT) IS NULL THEN 'bad call_time'
  WHEN NOT regexp_full_match(t6, '-?[0-9]+') OR TRY_CAST(t6 AS BIGINT) IS NULL THEN 'bad duration' END AS reason FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def declare_call_table(spark: SparkSession, lines: DataFrame, name: str) -> tuple[str, str]:
    """Register ``name`` as a typed call table over raw lines, and ``{name}_rejects`` with the
    lines that fail the schema.  Returns both view names."""
    parsed = parse_feed(lines)
    valid_calls(parsed).createOrReplaceTempView(name)
    quarantined(parsed).createOrReplaceTempView(f"{name}_rejects")
    return name, f"{name}_rejects"


def csv_call_total(spark: SparkSession, data_dir: str, lines: DataFrame | None = None,
                   rejects: str | None = None) -> DataFrame:
    """Successful call seconds per station from the headerless feed, declared as a typed table.

    ``lines`` are numbered feed lines, such as :func:`cellstream.sources.text.numbered_line_scan`
    of a folder of call-log files; by default the ``call_feed`` table of ``data_dir``.  Lines failing
    the schema are written to ``rejects`` with the reason (by default a new scratch folder)."""
    src = lines if lines is not None else feed_lines(spark, data_dir)
    table, failed = declare_call_table(spark, src, "feed_calls")
    spark.table(failed).write.mode("append").parquet(rejects or scratch_path(spark, "feed-rejects"))
    return spark.sql(f"""
        SELECT sid, sum(duration) AS total_duration FROM {table}
        WHERE call_type = '{SUCCESS}' GROUP BY sid""")


CSV_CALL_TOTAL_SQL = f"""
SELECT sid, CAST(sum(call_time * 0 + duration) AS BIGINT) AS total_duration
FROM ({CALL_FEED_PARSE_SQL}) WHERE call_type = 'success' GROUP BY sid
"""


def union_call_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records of the typed log and of the parsed feed in one table, duplicates kept."""
    log = read_table(spark, data_dir, "call_log").select(*CALL_COLUMNS).withColumn("source", F.lit("log"))
    feed = call_feed_parse(spark, data_dir).select(*CALL_COLUMNS).withColumn("source", F.lit("feed"))
    return transforms.union_all(log, feed)


UNION_CALL_SOURCES_SQL = f"""
SELECT sid, call_out, call_in, call_type, call_time, duration, 'log' AS source FROM call_log
UNION ALL
SELECT sid, call_out, call_in, call_type, call_time, duration, 'feed' AS source FROM ({CALL_FEED_PARSE_SQL})
"""


def enriched_success_report(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """From raw feed lines to successful calls with subscriber names and start and end text.  Lines
    that do not parse are written to ``rejects`` with the reason (by default a new scratch folder)."""
    call_feed_quarantine(spark, data_dir).write.mode("append").parquet(rejects or scratch_path(spark, "feed-rejects"))
    calls = call_feed_parse(spark, data_dir).filter(F.col("call_type") == F.lit(SUCCESS))
    book = read_table(spark, data_dir, "phone_book")
    named = joins.lookup_replace(calls, book, ["call_out", "call_in"], "phone_number", "name")
    end = F.col("call_time") + F.col("duration") * F.lit(1000)
    return named.select("file_name", "line_no", "sid", F.col("call_out").alias("caller"),
                        F.col("call_in").alias("callee"), format_epoch_ms(F.col("call_time")).alias("start_text"),
                        format_epoch_ms(end).alias("end_text"), "duration")


ENRICHED_SUCCESS_REPORT_SQL = f"""
WITH c AS ({CALL_FEED_PARSE_SQL}),
names AS (SELECT phone_number, min(name) AS name FROM phone_book GROUP BY phone_number)
SELECT c.file_name, c.line_no, c.sid,
  CASE WHEN o.phone_number IS NOT NULL THEN o.name ELSE c.call_out END AS caller,
  CASE WHEN i.phone_number IS NOT NULL THEN i.name ELSE c.call_in END AS callee,
  strftime(make_timestamp(c.call_time * 1000), '%Y-%m-%d %H:%M:%S') AS start_text,
  strftime(make_timestamp((c.call_time + c.duration * 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS end_text,
  c.duration
FROM c LEFT JOIN names o ON c.call_out = o.phone_number LEFT JOIN names i ON c.call_in = i.phone_number
WHERE c.call_type = 'success'
"""


def call_feed_parse_written(spark: SparkSession, data_dir: str, target: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    """Parse every feed line once, write typed rows to ``target`` and rejected lines (file, line
    number, text, reason) to ``quarantine`` (new scratch folders under the checkpoint root by
    default), and return the typed rows."""
    target = target or scratch_path(spark, "feed-parsed")
    quarantine = quarantine or scratch_path(spark, "feed-quarantine")
    write_parsed_feed(feed_lines(spark, data_dir), target, quarantine)
    return spark.read.parquet(target)
