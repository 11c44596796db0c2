"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def sql_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def diff(got, exp, limit=8):
    g, e = Counter(got), Counter(exp)
    only_g = list((g - e).elements())[:limit]
    only_e = list((e - g).elements())[:limit]
    return only_g, only_e


def assert_same_rows(df, con, sql, cols=None):
    if cols is None:
        # Columns the SQL cannot state (such as a load time) are left out of the comparison.
        known = set(sql_columns(con, sql))
        cols = [c for c in df.columns if c in known]
    got = rows_of_spark(df, cols)
    exp = rows_of_duck(con, sql, cols)
    only_g, only_e = diff(got, exp)
    assert not only_g and not only_e, (
        f"{len(got)} rows vs {len(exp)} expected\nonly in result: {only_g}\nonly expected: {only_e}")
    return len(got)
