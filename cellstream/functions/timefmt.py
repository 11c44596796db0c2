"""Epoch and text time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
# First and last millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def format_epoch_ms(col: Column, pattern: str = SECOND_PATTERN) -> Column:
    """Epoch milliseconds as text in UTC, milliseconds truncated.

    The value is turned into a zone-free timestamp by arithmetic, so the result does not depend on
    the session time zone.  A time outside the years 1 to 9999 gives null.
    """
    seconds = F.floor(col / F.lit(1000))
    ntz = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.when(col.between(FIRST_MS, LAST_MS), F.date_format(ntz, pattern))


def hour_start_ms(col: Column) -> Column:
    """Start of the UTC hour holding epoch-ms ``col``, as epoch ms."""
    return col - F.pmod(col, F.lit(3_600_000))
