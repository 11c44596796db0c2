"""Expressions over call records: outcome tests and parsing of comma-separated call lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellstream.functions.tokens import trim_control

SUCCESS = "success"
FAIL = "fail"

_INT64 = r"^-?[0-9]+$"


def is_success(col: str = "call_type") -> Column:
    """True only for the exact text ``success``; null and other spellings give false."""
    return F.coalesce(F.col(col) == F.lit(SUCCESS), F.lit(False))


def success_only(col: str = "call_type") -> Column:
    """Filter condition for successful calls.  A plain equality (null rows drop out of a filter
    anyway), so Spark can push it into the Parquet scan."""
    return F.col(col) == F.lit(SUCCESS)


def is_type(value: str, col: str = "call_type") -> Column:
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def _to_long(text: Column) -> Column:
    """Base-10 integer text (optional minus) to BIGINT; anything else, or overflow, gives null."""
    return F.when(text.rlike(_INT64), text.try_cast("bigint"))


def parse_call_line(value: Column | str) -> Column:
    """Parse ``sid,call_out,call_in,call_type,call_time,duration`` into a struct.

    The struct holds the six trimmed fields (text fields stay strings, never null for an empty
    field), ``ok`` and a ``reason`` for rejected lines.  There is no quoting; fields beyond the
    sixth are ignored.  Each field is trimmed of characters up to U+0020.
    """
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", -1)
    n = F.size(parts)
    f = [trim_control(F.get(parts, i)) for i in range(6)]
    call_time = _to_long(f[4])
    duration = _to_long(f[5])
    reason = (F.when(v.isNull() | (n < 6), "too few fields").when(call_time.isNull(), "bad call_time")
              .when(duration.isNull(), "bad duration"))
    return F.struct(
        f[0].alias("sid"), f[1].alias("call_out"), f[2].alias("call_in"), f[3].alias("call_type"),
        call_time.alias("call_time"), duration.alias("duration"),
        reason.isNull().alias("ok"), reason.alias("reason"),
    )
