"""The filter audit against a direct Python version that applies every order of the filters."""

import re
from itertools import permutations

import numpy as np
import pytest

from cellstream.llm import filter_audit
from tests.llm.texts import SCHEMA, made_up

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(rows, labels, min_words):
    texts = [(k, t or "", s or "") for k, t, _, s, _ in rows]
    first = {}
    for k, t, _ in texts:
        first[t] = min(k, first.get(t, k))
    fails = []
    for k, t, _ in texts:
        w = WORD.findall(t)
        fails.append({f for f, bad in zip("ABCDE", [len(w) < min_words, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                                                    bool(re.search(r"[#$%&*|]", t)), first[t] < k]) if bad})
    out, shapley = {}, {}
    for part in {s for *_, s in texts}:
        own = [(k, f) for (k, _, s), f in zip(texts, fails) if s == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed = [k for k, x in left if f in x]
                redundant = sum(f in x for _, x in own) - len(removed)
                left = [(k, x) for k, x in left if f not in x]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                good, toxic = (sum(labels.get(k, (0, 0))[i] == 1 for k in removed) for i in (0, 1))
                out[part, "".join(order), step] = [len(left), len(removed), redundant, sum(x == {f} for _, x in own), good, toxic]
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in out.items()}


@pytest.mark.parametrize("bits", [filter_audit.MAX_SKETCH_BITS, 3], ids=["sparse", "crowded"])
def test_audit_equals_applying_every_order(spark, monkeypatch, bits):
    monkeypatch.setattr(filter_audit, "MIN_WORDS", 20)
    monkeypatch.setattr(filter_audit, "MAX_SKETCH_BITS", bits)
    rows = made_up()
    rows.append(rows[5])  # a repeated row
    labels = {k: (k % 2, k % 3 % 2) for k, *_ in rows[::2]}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "1 AS mask", "2 AS `key`", "3 AS hash", "4 AS part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert found == direct(rows, labels, 20)


def test_empty_table(spark):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], SCHEMA), marks).count() == 0


def test_distinct_words_of_many_texts():
    r = np.random.default_rng(1)
    bounds = np.cumsum([0, *r.integers(0, 9, 500)])
    hashes = r.integers(0, 6, bounds[-1]).astype(np.uint64) << np.uint64(40)
    found = filter_audit.distinct_words(hashes, bounds)
    assert found.tolist() == [len(set(hashes[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
