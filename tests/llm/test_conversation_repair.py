"""Repair of conversations against trying out all edits.  All chat turns are made up."""

import hashlib
import random
import re

import pytest

from cellstream.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
PREFIX = re.compile(r"(s?(ua)*u?)?")
WORD = re.compile(r"[^\x20\x09-\x0D]")


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        last = WORD.findall(text)
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def all_edits(turns, faults):
    """Cost, edits and resulting turns of every useful way to repair the turns."""
    def extend(k, cost, audit, roles, lines, inserts=0):
        if not PREFIX.fullmatch(roles):
            return
        if k == len(turns) and SOUND.fullmatch(roles):
            yield cost, audit, lines
        if inserts < 2:
            for role in ("user", "assistant"):
                yield from extend(k, cost + 3, audit + "I", roles + role[0], [*lines, role + ":"], inserts + 1)
        if k < len(turns):
            _, role, text = turns[k]
            yield from extend(k + 1, cost + 4, audit + "D", roles, lines)
            if faults[k] not in ("blank", "duplicate"):
                more = 3 * (faults[k] == "truncated")
                yield from extend(k + 1, cost + more, audit + "K", roles + (role[:1] or "x"), [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    yield from extend(k + 1, cost + 3 + more, audit + "R", roles + new[0], [*lines, f"{new}:{text}"])
    return min(extend(0, 0, "", "", []), key=lambda found: found[:2])


def direct(turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    faults = faults_of(turns)
    cost, audit, lines = all_edits(turns, faults)
    numbers = [t for t, *_ in turns if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block_bits", [repair.BLOCK_BITS, 1], ids=["whole", "blocks of two"])
def test_repair_equals_trying_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(repair, "BLOCK_BITS", block_bits)
    r = random.Random(2)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "no", "Why?", "One. two", "Go!\n", "", " ", None, "é."]
    rows = [(c, r.choice([*range(9), None]), r.choice(roles), r.choice(texts)) for c in range(150) for _ in range(r.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3).selectExpr("*", "1 AS place", "2 AS conv")
    found = {x.conv_id: tuple(x)[1:] for x in repair.repair_reports(repair.repair_conversations(turns)).collect()}
    assert found == {c: direct([t[1:] for t in rows if t[0] == c]) for c in {t[0] for t in rows}}


def test_one_long_conversation_in_many_blocks(spark, monkeypatch):
    r = random.Random(4)
    rows = [("c", k, r.choice(["user", "assistant", "system"]), f"Turn {k // 2 * 2 if k % 9 == 0 else k}" + r.choice([".", ""])) for k in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    whole = repair.repair_reports(repair.repair_conversations(turns)).collect()
    monkeypatch.setattr(repair, "BLOCK_BITS", 4)
    assert repair.repair_reports(repair.repair_conversations(turns)).collect() == whole
    assert SOUND.fullmatch("".join(x.role[0] for x in repair.repair_conversations(turns).orderBy("place", "step").collect() if x.role))


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_reports(repair.repair_conversations(turns)).count() == 0
