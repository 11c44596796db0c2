"""Tokenising and call-line parsing against direct Python versions of their rules, on many random
strings with odd whitespace, signs, overflowing numbers and extra fields."""

import random

from pyspark.sql import functions as F

from cellstream.functions.calls import parse_call_line
from cellstream.functions.tokens import split_tokens

PIECES = ["a", "b", "É", "é", "字", " ", " ", "\t", ",", "  ", ""]


def java_split(line):
    """Split on single spaces, dropping trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_rule(spark):
    rnd = random.Random(11)
    lines = ["".join(rnd.choice(PIECES) for _ in range(rnd.randrange(0, 9))) for _ in range(600)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", split_tokens("line").alias("t")).collect()}
    assert all(got[i] == java_split(s) for i, s in enumerate(lines))


def _trim(s):
    return s.strip("".join(chr(c) for c in range(0x21)))


def parse_rule(line):
    """None for an invalid line, else the six parsed fields."""
    f = line.split(",")
    if len(f) < 6:
        return None
    f = [_trim(x) for x in f[:6]]
    nums = []
    for x in f[4:6]:
        body = x[1:] if x.startswith("-") else x
        if not body or not body.isascii() or not body.isdigit():
            return None
        v = int(x)
        if not -(2 ** 63) <= v < 2 ** 63:
            return None
        nums.append(v)
    return (*f[:4], *nums)


NUMS = ["12", "-3", "+4", "1.5", "", " 7 ", "\t8", "9223372036854775807", "9223372036854775808", "-0", "x1", "０"]


def test_call_lines_match_rule(spark):
    rnd = random.Random(5)
    lines = []
    for _ in range(800):
        n = rnd.choice([0, 3, 5, 6, 6, 6, 7])
        fields = [rnd.choice([" s1", "A ", "", "\tB", "X"]) for _ in range(min(n, 4))]
        if n >= 5:
            fields.append(rnd.choice(NUMS))
        if n >= 6:
            fields.append(rnd.choice(NUMS))
        if n == 7:
            fields.append("extra")
        lines.append(",".join(fields) if n else rnd.choice(["", "   ", "sid,call_out,call_in,call_type,call_time,duration"]))
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out = df.select("i", parse_call_line(F.col("line")).alias("p")).collect()
    for r in out:
        exp = parse_rule(lines[r.i])
        if exp is None:
            assert not r.p.ok and r.p.reason
        else:
            assert r.p.ok and (r.p.sid, r.p.call_out, r.p.call_in, r.p.call_type, r.p.call_time, r.p.duration) == exp
