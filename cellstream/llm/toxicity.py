"""Toxicity classifier with a counterfactual penalty on identity terms.

A text's features are its words and the first letters of each word, hashed; only whether a feature
occurs counts.  A logistic model is fitted on labelled texts.  For every labelled text that names a
group of people, a copy with another group in its place is made, and the fit is penalised for any
difference between the two scores.  So a neutral mention of a group does not look toxic merely
because such mentions are more frequent in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import PUNCTUATION, hash_spans, split_words, text_blocks
from cellstream.session import materialize
from cellstream.sources.tables import read_table

# Terms that can stand for each other, lower-case.  A list may be replaced or extended by the caller.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"], ["woman", "man", "girl", "boy"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["frauen", "männer"], ["christen", "muslime", "juden", "hindus"],
    ["femmes", "hommes"], ["chrétiens", "musulmans", "juifs", "hindous"],
    ["mujeres", "hombres"], ["cristianos", "musulmanes", "judíos", "hindúes"],
]
BUCKETS = 1 << 20
PREFIXES = (4, 5, 6)
# The fit uses at most about so many labelled texts, chosen by a hash of their keys, and so many features.
MAX_LABELLED = 20_000
MAX_FEATURES = 4_096
RIDGE, FAIRNESS, ROUNDS, RATE = 1e-4, 1.0, 400, 0.1
# A missed toxic text costs as much as so many false alarms.
MISS_COST = 4.0


def text_features(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, sorted; with ``known`` only features whose entry is not 0."""
    words = split_words(column, lower=True, gaps=PUNCTUATION)
    rows, features = [], []
    for kind, width in enumerate((None, *PREFIXES)):
        if width is None:
            hashes, row = words.hashes, words.row
        else:
            long = words.ends - words.starts >= width
            starts = words.starts[long]
            hashes, row = hash_spans(words.data, starts, starts + width), words.row[long]
        feature = ((hashes + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64)
        if known is not None:
            chosen = known[feature] != 0
            feature, row = feature[chosen], row[chosen]
        rows.append(row)
        features.append(feature)
    pairs = np.unique(np.concatenate(rows) * BUCKETS + np.concatenate(features))
    return pairs // BUCKETS, pairs % BUCKETS


def swap_terms(text: str, groups: list[list[str]] = IDENTITY_TERMS) -> str | None:
    """The lower-case text with every identity term replaced by the next of its group, or None if it
    has no such term."""
    after = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, after)) + r")\b")
    swapped, changes = pattern.subn(lambda m: after[m[0]], text.lower())
    return swapped if changes else None


@dataclass
class ToxicityModel:
    """Weight of each feature bucket (0: not used) and the constant term."""

    weights: np.ndarray
    constant: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null counts as empty."""
        row, feature = text_features(column, self.weights)
        total = np.bincount(row, self.weights[feature], len(column)) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_weights(row: np.ndarray, feature: np.ndarray, labels: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray],
                size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features by Adam.  ``pairs`` lists, for each text and its
    counterfactual, the features in which they differ and the sign; the mean squared difference of
    the two scores (before the logistic function) is part of the loss."""
    pair, differing, sign = pairs
    n, m = len(labels), max(1, int(pair.max()) + 1 if len(pair) else 1)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    cost = np.where(labels > 0, MISS_COST, 1.0)
    w = np.zeros(size + 1)
    w[-1] = np.log(rate / (1 - rate))
    speed, energy = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, ROUNDS + 1):
        error = 1 / (1 + np.exp(-(np.bincount(row, w[feature], n) + w[-1]))) - labels
        error *= cost
        slope = np.append(np.bincount(feature, error[row], size) / n, error.mean())
        slope[:-1] += RIDGE * w[:-1]
        if len(pair):
            gap = np.bincount(pair, sign * w[differing], m)
            slope[:-1] += FAIRNESS * np.bincount(differing, sign * gap[pair], size) / m
        speed = 0.9 * speed + 0.1 * slope
        energy = 0.99 * energy + 0.01 * slope ** 2
        w -= RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(energy / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", groups: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on rows with a text and a label of 0 or 1 (others are left out).

    The caller bounds the rows (see ``labelled_sample``).  Features are counted per label on the
    executors; the driver gets the ``MAX_FEATURES`` most telling ones and, per text, which it has.
    Without any labelled row, or with one label only, every text gets the share of label 1."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            row, feature = text_features(block.column(text))
            toxic = block.column(label).to_numpy(zero_copy_only=False)[row] > 0
            found, at = np.unique(feature, return_inverse=True)
            ones = np.bincount(at, toxic, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ones), pa.array(np.bincount(at, minlength=len(found)))],
                                             ["feature", "ones", "total"])

    labelled = labelled.select(text, F.col(label).cast("int").alias(label)).where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
    n, ones = labelled.agg(F.count("*"), F.sum(label)).first()
    weights = np.zeros(BUCKETS)
    if not n or ones in (0, n):
        share = float(np.clip((ones or 0) / n if n else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel(weights, float(np.log(share / (1 - share))))

    counts = labelled.mapInArrow(count, "feature long, ones long, total long").groupBy("feature").agg(
        F.sum("ones").alias("ones"), F.sum("total").alias("total"))
    share = ones / n
    surprise = F.lit(0.0)  # log-likelihood ratio between the feature's share of label 1 and that of all texts
    for part, usual in ((F.col("ones"), share), (F.col("total") - F.col("ones"), 1 - share)):
        surprise = surprise + F.when(part > 0, part * F.log(part / (F.col("total") * usual))).otherwise(0.0)
    best = counts.where("total > 1").orderBy(surprise.desc(), "feature").limit(MAX_FEATURES).select("feature")
    chosen = [r.feature for r in best.collect()]
    terms = text_features(pa.array([t for g in groups for t in g]))[1]
    used = np.unique(np.concatenate((np.array(chosen, np.int64), terms)))
    position = np.zeros(BUCKETS, np.int64)
    position[used] = np.arange(1, len(used) + 1)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            column = block.column(text)
            swapped = pa.array([swap_terms(t, groups) for t in column.to_pylist()], pa.string())
            parts = []
            for source in (column, swapped):
                row, feature = text_features(source, position)
                parts.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32)),
                                                      pa.array((position[feature] - 1).astype(np.int32))))
            yield pa.RecordBatch.from_arrays([block.column(label), *parts, swapped.is_valid()], ["label", "own", "swapped", "paired"])

    rows = labelled.mapInArrow(reduce, "label int, own array<int>, swapped array<int>, paired boolean").toPandas()
    row = np.repeat(np.arange(len(rows)), rows["own"].map(len))
    feature = np.concatenate(rows["own"].to_list()).astype(np.int64)
    pair, differing, sign = [], [], []
    for k, (own, other) in enumerate(rows.loc[rows["paired"], ["own", "swapped"]].itertuples(index=False)):
        for some, value in ((np.setdiff1d(own, other), 1.0), (np.setdiff1d(other, own), -1.0)):
            pair.append(np.full(len(some), k))
            differing.append(some.astype(np.int64))
            sign.append(np.full(len(some), value))
    pairs = tuple(np.concatenate(x) for x in (pair, differing, sign)) if pair else (np.zeros(0, np.int64),) * 3
    found, constant = fit_weights(row, feature, rows["label"].to_numpy(float), pairs, len(used))
    weights[used] = found
    return ToxicityModel(weights, constant)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                    rows: int = MAX_LABELLED) -> DataFrame:
    """Texts with their labels, about ``rows`` of them at most, chosen by a hash of the key."""
    labels = labels.select(key, label).where(F.col(label).isNotNull()).dropDuplicates([key])
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample has about `rows` short rows at most, whatever the tables hold.
    return materialize(docs.select(key, text).join(F.broadcast(chosen), key).select(text, label), "labelled-texts")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability of label 1 in ``score`` (replaced if it exists)."""
    docs = docs.drop(score)
    given = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(shared.value.scores(block.column(text)))], [*given, score])

    return docs.mapInArrow(run, docs.withColumn(score, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(labelled_sample(docs, labels.where(~held_out)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
