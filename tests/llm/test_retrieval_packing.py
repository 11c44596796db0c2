"""Packing beside related texts: every token is placed once, nothing is padded, scores are BM25."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellstream.llm import retrieval_packing as packing
from tests.llm.texts import SCHEMA, made_up


def library_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


@pytest.mark.parametrize("shard_tokens", [packing.SHARD_TOKENS, 700])
def test_every_token_is_placed_once_without_padding(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard_tokens)
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    clash = docs.selectExpr("*", "1 AS ids", "2 AS place", "3 AS slot", "4 AS start")
    found = packing.pack_with_neighbours(clash, packing.ranks_path(), capacity=64, keep_ids=True).toPandas()
    for (key, *_), ids in zip(rows, library_ids([r[1] for r in rows])):
        own = found[found.doc_id == key].sort_values("start")
        assert np.concatenate(own.ids.to_list()).tolist() == ids
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
        assert [zlib.crc32(np.array(i, "<u4").tobytes()) for i in own.ids] == own.ids_crc32.tolist()
    placed = found.sort_values(["sequence_id", "offset"])
    lengths = placed.groupby("sequence_id").length
    assert (lengths.cumsum() - placed.length == placed.offset).all()
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths.sum())


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_with_neighbours(empty, packing.ranks_path()).count() == 0
    twice = spark.createDataFrame([(1, "a b c", None, None, None)] * 2, SCHEMA)
    assert packing.pack_with_neighbours(twice, packing.ranks_path()).agg({"length": "sum"}).first()[0] == 2 * len(library_ids(["a b c"])[0])


def shard_of(texts):
    ids = [np.array(i, "<u2") for i in texts]
    n_docs = np.bincount(np.concatenate([np.unique(i) for i in ids]), minlength=1 << 16)
    idf = np.log1p((len(ids) - n_docs + 0.5) / (n_docs + 0.5)).astype(np.float32)
    mean = sum(map(len, ids)) / len(ids)
    return packing.Shard(np.concatenate(ids), np.cumsum([0, *map(len, ids)]), idf, mean), idf, mean


def test_scores_equal_the_bm25_formula():
    texts = [[5, 5, 6, 7, 1], [5, 8, 9, 1], [6, 6, 6, 7, 1], [10, 11, 1]]
    shard, idf, mean = shard_of(texts)
    for seed in range(4):
        for other, score in enumerate(shard.scores(seed)):
            tf = {t: texts[other].count(t) for t in set(texts[seed])}
            direct = sum(idf[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(texts[other]) / mean)) for t, n in tf.items())
            assert math.isclose(score, direct, rel_tol=1e-5)


def test_related_texts_share_a_window():
    topics = [[100 * (k % 4) + 10 + j for j in range(k % 3, 15 + k % 3)] + [1] for k in range(32)]
    shard, _, _ = shard_of(topics)
    pieces = shard.pack(64)
    mixed = sum(len({k % 4 for k in pieces[pieces[:, 3] == s, 0]}) > 1 for s in set(pieces[:, 3].tolist()))
    assert mixed == 0
