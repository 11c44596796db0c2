"""Corpus operations on small tables built here, against direct Python versions.

The texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellstream.llm import (bpe, fingerprints, language_id, lm_scoring, packing, quality_rules, shingle_join, substring_dedup,
                            token_rollups, toxicity)
from cellstream.llm.components import connected_components
from cellstream.session import arrow_batches, scratch_path
from cellstream.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(seed=3, n=60):
    """Random texts with copies, near copies, shared passages, runs of one word, null, empty and long ones."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéñß") for _ in range(r.randint(1, 7))) for _ in range(400)]
    passage = " ".join(r.choices(words, k=70))
    texts = []
    for k in range(n):
        t = r.choices(words, k=r.choice([1, 2, 4, 30, 90, 200]))
        if k % 5 == 1:
            t[len(t) // 2:len(t) // 2] = passage.split()
        if k % 7 == 2 and texts[-1]:
            t = texts[-1].split() or ["x"]
            t[r.randrange(len(t))] = "edited"
        if k % 11 == 3:
            t = ["same"] * r.choice([49, 50, 51, 120])
        texts.append(r.choice([" ", "\n", "  \t"]).join(t))
    texts += [None, "", " \n ", texts[4], texts[4].upper(), "1 2 3", "日本語 🙂 x y\x1cz", passage, " ".join(words * 60)]
    return [(7 * k % 1009, t, r.choice(["de", "fr", None]), r.choice(["s", None]), None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_library_and_decodes_alike(docs, rows):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    found = {r.doc_id: r for r in bpe.encoded_digests(docs, bpe.vocabulary_path()).collect()}
    for key, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[key].n_tokens == len(ids)
        assert found[key].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[key].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoding_of_odd_characters():
    r = random.Random(5)
    texts = ["<|endoftext|>a<|startoftext|>", "a" * 3000, "ΣΑΣ İ ǅ don't", "é ́x"]
    texts += ["".join(chr(r.choice([r.randrange(1, 0x3000), 32, r.randrange(0x1F300, 0x1F600)])) for _ in range(40)) for _ in range(400)]
    library = Tokenizer.from_file(bpe.vocabulary_path())
    found = bpe.Encoder(bpe.vocabulary_path()).encode(texts)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(docs, rows):
    found = packing.pack_documents(docs, bpe.vocabulary_path(), capacity=64, keep_ids=True).toPandas()
    library = Tokenizer.from_file(bpe.vocabulary_path())
    for key, text, *_ in rows:
        own = found[found.doc_id == key].sort_values("piece")
        assert np.concatenate(own.ids.to_list()).tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert own.start.tolist() == [64 * k for k in range(len(own))]
        assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(own.ids, own.ids_crc32))
    placed = found.sort_values(["sequence_id", "offset"])
    groups = placed.groupby("sequence_id").length
    assert (groups.cumsum() - placed.length == placed.offset).all() and (groups.sum() <= 64).all()
    assert found.sequence_id.nunique() <= 1.02 * found.length.sum() / 64 + 1


@pytest.mark.parametrize("limit", [shingle_join.BROADCAST_BYTES, -1], ids=["sent", "exchanged"])
def test_components_of_similar_texts(docs, rows, monkeypatch, limit):
    monkeypatch.setattr(shingle_join, "BROADCAST_BYTES", limit)
    sets = {}
    for key, text, *_ in rows:
        w = WORD.findall((text or "").translate(LOWER))
        sets[key] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs, 3, 70).collect()}
    assert found == {k: (len(s), root(k)) for k, s in sets.items()}


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("width", [5, 50])
def test_repeated_passages_are_cut(docs, rows, width):
    words, first = {k: WORD.findall(t or "") for k, t, *_ in rows}, {}
    for key in sorted(words):
        for i in range(len(words[key]) - width + 1):
            first.setdefault(tuple(words[key][i:i + width]), key)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, width).collect()}
    for key, text, *_ in rows:
        w = words[key]
        gone = [any(first[tuple(w[i:i + width])] < key for i in range(max(0, j - width + 1), min(j, len(w) - width) + 1)) for j in range(len(w))]
        assert (found[key].n_words, found[key].n_removed) == (len(w), sum(gone))
        assert WORD.findall(found[key].text or "") == [x for x, g in zip(w, gone) if not g]
        assert sum(gone) or found[key].text == text


def test_statistics_and_outliers(spark, docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for key, text, *_ in rows:
        text = text or ""
        w, seen, lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        count = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        many = sum(any(count[tuple(w[i:i + 5])] > 1 for i in range(max(0, j - 4), min(j, len(w) - 5) + 1)) for j in range(len(w)))
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), lines, many)
        assert r.base_failed == (len(w) < 10 or 100 * many > 20 * len(w)) and not (r.base_failed and r.kept)
    random_ = random.Random(1)
    plain = [(k, " ".join("".join(random_.choices("abcdefgh", k=random_.randint(2, 9))) for _ in range(80)), "en", "s", 0) for k in range(200)]
    plain.append((999, " ".join("ab### c%%%" + str(k) for k in range(80)), "en", "s", 0))
    assert [r.doc_id for r in quality_rules.judge_documents(spark.createDataFrame(plain, SCHEMA)).where("NOT kept").collect()] == [999]


def test_fingerprints_estimate_overlap(spark, docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted((k, t or "") for k, t, *_ in rows)
    for (key, text), (_, after) in zip(order, order[1:] + order[:1]):
        n = len(text) // 4
        assert found[key].edited_sha256 == hashlib.sha256((text[:len(text) - n] + after[:n]).encode()).hexdigest()
    words = [str(k) for k in range(3000)]
    pair = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words[1000:]))], "a string, b string")
    a, b = (fingerprints.sketch(F.col(c)) for c in "ab")
    r = pair.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(fingerprints.merge(a, b))).first()
    assert abs(r[0] - 1 / 3) < 0.1 and abs(r[1] - 1 / 2) < 0.15 and abs(r[2] / 2996 - 1) < 0.2


def test_languages_and_spans(spark):
    r = random.Random(2)
    kinds = {"xx": "abcde", "yy": "mnopq", "ru": "абвгд"}
    text = lambda lang, n: " ".join("".join(r.choices(kinds[lang], k=5)) for _ in range(n))
    model = language_id.fit_languages(spark.createDataFrame([(text(k, 40), k) for k in kinds for _ in range(20)] + [(None, "xx"), ("a", None)], "text string, lang string"))
    tests = [(0, text("xx", 20)), (1, text("ru", 3)), (2, text("xx", 30) + " " + text("yy", 50)), (3, None), (4, "12 !?"), (5, "")]
    found = [tuple(x) for x in language_id.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert [f[1] for f in found] == ["xx", "ru", "yy", "und", "und", "und"]
    assert [tuple(s) for s in found[2][3]] == [("xx", 0, 30), ("yy", 30, 50)]


def test_counterfactual_penalty_spares_neutral_mentions(spark):
    r = random.Random(4)
    plain = lambda: " ".join("".join(r.choices("abcdefg", k=4)) for _ in range(12))
    rows = [(plain() + " hateword women", 1) for _ in range(60)] + [(plain() + " hateword", 1) for _ in range(10)] + [(plain(), 0) for _ in range(200)]
    rows += [(plain() + " men", 0) for _ in range(20)] + [(None, 1), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    scores = toxicity.fit_toxicity(labelled).scores(pa.array(["the women here", "the men here", "hateword", None]))
    assert scores[0] < 0.5 and abs(scores[0] - scores[1]) < 0.2 and scores[2] > 0.5 and scores[3] < 0.5
    assert toxicity.swap_terms("Old Women") == "old men" and toxicity.swap_terms("womens") is None


def test_rollups_follow_changes_and_repeated_commits(spark):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    before = spark.createDataFrame([(1, "s", "de", "t", 5), (2, "s", "de", "t", 7), (3, None, None, "t", 1)], schema)
    after = spark.createDataFrame([(1, "s", "de", "t", 6), (3, None, None, "t", 1), (4, "u", "de", "t", 2)], schema)
    folder = scratch_path(spark, "rollup-test")
    token_rollups.commit_batch(spark, folder, "a", token_rollups.signed_changes(None, before))
    for _ in range(2):
        token_rollups.commit_batch(spark, folder, "b", token_rollups.signed_changes(before, after))
    total = lambda: sorted(map(str, (tuple(r) for r in token_rollups.token_totals(spark, folder).collect())))
    assert total() == sorted(map(str, [("s", "de", "t", 1, 6), (None, None, "t", 1, 1), ("u", "de", "t", 1, 2)]))
    token_rollups.commit_batch(spark, folder, "b", token_rollups.signed_changes(after, after))
    assert total() == sorted(map(str, [("s", "de", "t", 2, 12), (None, None, "t", 1, 1)]))


def test_document_totals_follow_deletions_and_recounts(spark, sf_dir, monkeypatch):
    signs, commit = [], token_rollups.commit_batch

    def watched(spark, folder, batch, changes):
        signs.append((batch, sorted(r.sign for r in changes.select("sign").distinct().collect())))
        commit(spark, folder, batch, changes)

    monkeypatch.setattr(token_rollups, "commit_batch", watched)
    found = token_rollups.document_token_totals(spark, sf_dir).collect()
    assert signs == [("first", [1]), ("second", [-1, 1]), ("third", [1]), ("second", [-1, 1])]
    counts = token_rollups.count_tokens(read_table(spark, sf_dir, "documents"), bpe.vocabulary_path(), found[0].tokenizer)
    plain = counts.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("n_tokens")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, plain)))


def test_rare_languages_keep_their_own_word_length(spark):
    # Made-up words: one rare language has short ones, another, rarer one long ones.
    random = np.random.default_rng(5)
    text = lambda size: " ".join("".join(random.choice(list("abcdefghij"), max(1, size + random.integers(-1, 2)))) for _ in range(200))
    rows = [(i, text(4), "aa", "s") for i in range(80)] + [(100 + i, text(14), "bb", "s") for i in range(8)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept >= set(range(100, 108)) and len(kept) > 80


def test_scores_and_gradients(docs, rows):
    found = {r.doc_id: r for r in lm_scoring.score_texts(docs, docs, bpe.vocabulary_path()).collect()}
    tokens = {k: [*WORD.findall((t or "").translate(LOWER)), "\n"] for k, t, *_ in rows}
    count = Counter(w for ws in tokens.values() for w in ws)
    total = sum(count.values())
    for key, ws in tokens.items():
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws)
        assert (found[key].n_tokens, found[key].n_known, found[key].train_tokens) == (len(ws), len(ws), total)
        assert found[key].base_score == pytest.approx(base) and found[key].score < 0
    model = lm_scoring.SubwordModel(np.arange(1, 90), 200)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    inputs, targets, counted, order = lm_scoring.windows([np.arange(1, 80), np.arange(5), np.arange(0)])
    assert sorted(order.tolist()) == list(range(84))
    assert counted[1:3].argmax(1).tolist() == [8, 8]  # a later window scores no id without 8 more before it
    _, slopes = model.gradients(inputs, targets, counted)
    weight = model.weights["attend"]
    loss = []
    for step in (1e-5, -2e-5):
        weight[3, 5] += step
        loss.append(model.gradients(inputs, targets, counted)[0])
    assert slopes["attend"][3, 5] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-3)


def test_scores_equal_plain_attention():
    model = lm_scoring.SubwordModel(np.arange(1, 150), 200)
    w, d = model.weights, lm_scoring.WIDTH
    for bias in ("class_bias", "out_bias"):
        w[bias] += np.random.default_rng(2).normal(0, 0.5, w[bias].shape).astype(np.float32)
    texts = [np.random.default_rng(k).integers(0, 150, n) for k, n in enumerate((70, 1, 0, 32, 33))]
    inputs, targets, counted, order = lm_scoring.windows(texts)
    expected = np.zeros(len(order))
    place = iter(order)
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    for row, goals, own in zip(inputs, targets, counted):
        x = w["embed"][row] + w["place"]
        q, k, v = np.split(x @ w["attend"], 3, -1)
        for i in np.flatnonzero(own):
            middle = x[i] + softmax(k[:i + 1] @ q[i] / d ** 0.5) @ v[:i + 1] @ w["join"]
            state = middle + np.maximum(middle @ w["widen"], 0) @ w["narrow"]
            c, slot = divmod(goals[i], lm_scoring.CLASS_SIZE)
            chance = softmax(state @ w["classes"] + w["class_bias"])[c] * softmax(state @ w["out"][c] + w["out_bias"][c])[slot]
            expected[next(place)] = np.log(chance) - np.log(model.rest) * (goals[i] == 0)
    assert model.score(texts) == pytest.approx(expected, rel=1e-4)
    # Positions that only serve as context get no state.
    assert model.hidden(inputs, 8)[0] == pytest.approx(model.hidden(inputs)[0][:, 8:], abs=1e-5)


def test_forms_of_words_are_those_of_each_word_alone():
    # Made-up words, some with control characters and combining marks.
    words = ["next,", "É", "é", "e\u0301", "é\x01", "\x01", "ß", "ŉ", "ª", "«a»", "漢", "\xad", "naïve", "İ", "ABC"]
    _, sizes, forms, _ = lm_scoring.WordTable(bpe.vocabulary_path()).read([[w.encode() for w in words]])
    assert forms.tolist() == [0.0 if n and w.isascii() else lm_scoring.rewriting(w) for w, n in zip(words, sizes)] + [0.0]


def test_word_table_stays_bounded(monkeypatch):
    monkeypatch.setattr(lm_scoring, "TABLE_WORDS", 100)
    table = lm_scoring.WordTable(bpe.vocabulary_path())
    first = [f"word{k}".encode() for k in range(70)]
    expected = table.read([first, []])
    table.read([[f"other{k}".encode() for k in range(70)]])
    assert len(table.numbers) <= 100
    again = table.read([first, []])  # words that were forgotten are read as before
    assert all(map(np.array_equal, again[0], expected[0])) and all(map(np.array_equal, again[1:], expected[1:]))


def test_arrow_batches_are_small_only_inside_the_block(spark):
    largest = lambda: max(r.n for r in spark.range(50, numPartitions=1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], ["n"]) for b in batches), "n long").collect())
    before = largest()
    with arrow_batches(spark, 7):
        assert largest() == 7
    assert largest() == before == 50


def test_model_learns_from_every_window_of_whole_texts(spark):
    # Made-up texts: a fixed cycle of words comes only behind the first 70,000 characters.
    cycle = "amber river stone cloud winter garden silver candle bridge meadow".split()
    training = spark.createDataFrame([(1, "one two " * 9_000 + " ".join(cycle * 900)), (2, "one two"), (3, None)], "doc_id long, text string")
    found = lm_scoring.score_texts(spark.createDataFrame([(9, " ".join(cycle * 20))], "doc_id long, text string"), training, bpe.vocabulary_path()).first()
    assert found.score / found.n_tokens > -0.7  # by the share of each word alone it is below -1.5
    path = bpe.vocabulary_path()
    last = 2 * len(bpe.encoder(path).vocabulary.tokens)
    stored = lm_scoring.training_ids(training, path, "doc_id", "text")
    sizes = [len(r.ids) // 4 for r in stored.collect()]
    assert lm_scoring.train_model(stored, last)[1] == len(lm_scoring.windows([np.zeros(n, np.int64) for n in sizes], overlap=0)[0])


def test_probabilities_of_texts_with_the_same_ids_add_up_to_at_most_one(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COUNT_SHARE", 0)
    texts = ["go{},{}go{},{}É".format(*(" " * (k >> b & 1) for b in range(4))) for k in range(16)]
    texts += [t.replace("É", e) for t in texts for e in ("é", "e\u0301")]
    r = random.Random(1)
    training = spark.createDataFrame([(k, r.choice(texts)) for k in range(400)], "doc_id long, text string")
    rows = [*enumerate(texts), (0, texts[0])]  # one row is repeated
    found = lm_scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training, bpe.vocabulary_path()).toPandas()
    assert found[found.doc_id == 0].score.round(4).nunique() == 1
    assert 0.05 < (10 ** found.drop_duplicates("doc_id").score).sum() <= 1


def test_empty_tables_give_no_rows(empty):
    path = bpe.vocabulary_path()
    model = language_id.fit_languages(empty)
    for found in (bpe.encoded_digests(empty, path), packing.pack_documents(empty, path), shingle_join.shingle_components(empty),
                  substring_dedup.remove_repeated_passages(empty), quality_rules.judge_documents(empty), fingerprints.fingerprint_edits(empty),
                  language_id.identify_languages(empty, model), lm_scoring.score_texts(empty, empty, path),
                  toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1))))):
        assert found.count() == 0


def test_pipeline_keeps_clean_documents(spark, sf_dir):
    import corpus_pipeline

    odd = os.path.join(os.path.dirname(sf_dir), "odd")
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    docs = docs.unionByName(docs.limit(20))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.materialize(stage(spark, docs, odd), "stage-test")
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.groupBy("doc_id").count().where("count > 1").isEmpty()
