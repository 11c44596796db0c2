"""Word counts over text lines: batch, running per occurrence, and through a registered table
function.  Tokens follow :mod:`cellstream.functions.tokens` (single-space split, exact strings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from cellstream.functions.tokens import split_tokens_py
from cellstream.functions.windows import floor_div
from cellstream.operators import aggregates, scan
from cellstream.sources.tables import read_table
from cellstream.sources.text import text_scan

# Lines per block when splitting one word's occurrences for the running count.
LINE_BLOCK = 4096


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """``word, cnt`` over the lines in column ``col``."""
    return aggregates.word_count(df, col)


def word_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch word count over every text file under ``folder``, read line by line."""
    return aggregates.word_count(text_scan(spark, folder), "value")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder`` as ``file_name, value``."""
    return text_scan(spark, folder)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over the ``text_lines`` table."""
    return word_count_lines(lines(spark, data_dir))


_TOKENS = ("CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(line, ' '), ' ') END")
BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines) GROUP BY word
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence in (line_id, position) order, the count of that token so far.

    Occurrences of a frequent word are split into blocks of lines, so the running count of one
    word is spread over many tasks."""
    toks = aggregates.tokenize_with_position(lines(spark, data_dir), "line", keep=["line_id"])
    out = scan.rank(toks, ["word"], [F.col("line_id"), F.col("pos")], floor_div(F.col("line_id"), LINE_BLOCK),
                    name="cnt")
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "word", F.col("cnt").cast("long").alias("cnt"))


RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, {_TOKENS} AS toks FROM text_lines),
o AS (SELECT line_id, i - 1 AS pos, toks[i] AS word FROM (SELECT line_id, toks, generate_subscripts(toks, 1) AS i FROM t))
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS cnt FROM o
"""


@udtf(returnType="word: string, one: int", useArrow=True)
class SplitWords:
    """Table function yielding ``(word, 1)`` per token of a line; ``trim`` (default true) first
    removes leading and trailing characters up to U+0020."""

    def eval(self, line: str, trim: bool = True):
        if line is None:
            return
        for w in split_tokens_py(line, trim=trim):
            yield w, 1


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    spark.udtf.register(name, SplitWords)
    return name


def udtf_word_count(spark: SparkSession, data_dir: str, trim: bool = True) -> DataFrame:
    """Word count through the registered ``split_words`` table function, summed in SQL."""
    fn = register_split_words(spark)
    view = "text_lines_for_udtf"
    lines(spark, data_dir).select("line").createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT t.word, CAST(sum(t.one) AS BIGINT) AS cnt
        FROM {view}, LATERAL {fn}(line, {str(trim).lower()}) t GROUP BY t.word""")


UDTF_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' ')) AS word
  FROM text_lines) GROUP BY word
"""


# Reference SQL for the file and streaming forms of the word count, stated over the lines table.
TEXT_FILE_SCAN_SQL = "SELECT file_name, line AS value FROM text_lines"
TOPIC_WORD_COUNT_SQL = f"SELECT word AS key, CAST(cnt AS VARCHAR) AS value FROM ({BATCH_WORD_COUNT_SQL})"
HASH_WORD_COUNT_SQL = f"SELECT word AS field, CAST(cnt AS VARCHAR) AS value FROM ({BATCH_WORD_COUNT_SQL})"
TOKEN_MESSAGES_SQL = f"SELECT unnest({_TOKENS}) AS value FROM text_lines"
