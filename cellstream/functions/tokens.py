"""Tokenising text lines the way the word-count jobs do.

Lines are split on the single space character only.  Leading and inner empty tokens are kept and
trailing empty tokens are dropped, so ``"a  b "`` gives ``["a", "", "b"]``, ``" a"`` gives
``["", "a"]``, an empty line gives ``[""]`` and a line of spaces gives no token at all.  Tabs and
punctuation stay inside tokens and nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the "trim" option: every code point up to and including U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def split_tokens(line: Column | str) -> Column:
    """``array<string>`` of the line's tokens (null line gives null)."""
    col = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(col)  # rtrim removes trailing U+0020 only
    return (F.when((col != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trim_control(line: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, control characters)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def split_tokens_py(line: str, trim: bool = False) -> list[str]:
    """Python twin of :func:`split_tokens`, used inside table functions."""
    if trim:
        line = line.strip(CONTROL_AND_SPACE)
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
