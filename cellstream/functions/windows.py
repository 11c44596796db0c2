"""Integer window arithmetic on epoch times.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide`` counted from the
epoch; a sliding window of ``size`` every ``slide`` gives each time ``size / slide`` windows.  A
window is named by its index ``k`` (``start = k * slide``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def window_indexes(time: Column, size: int, slide: int) -> Column:
    """``array<bigint>`` of the indexes of every window holding ``time``."""
    hi = floor_div(time, slide)
    lo = floor_div(time - F.lit(size), slide) + F.lit(1)
    return F.sequence(lo, hi)


def last_window_index(time: Column, slide: int) -> Column:
    """Index of the latest-ending window holding ``time``."""
    return floor_div(time, slide)
