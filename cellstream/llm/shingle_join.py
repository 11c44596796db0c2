"""Exact similarity join of documents on word shingles, by vertical partitioning.

All shingles get one global order, from rare to frequent.  That order is cut into fragments of
about equal weight, and every document's sorted shingles are cut at the same places.  For each
candidate pair the overlap is counted fragment by fragment, each a task of its own however long
the documents are, and the partial counts are summed per pair.

Candidates come from the rare end of the order: two sets as similar as asked share a shingle among
the rarest few of both.  Documents with equal sets are one node.  Among the nodes that share a rare
shingle, each is first compared with the node that has it nearest to the front; only nodes that are
still in different components afterwards are compared with each other.  Thus large groups of copies
cost about as many comparisons as they have members, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import mix, row_windows, split_words, text_blocks, window_hashes
from cellstream.llm.components import connected_components
from cellstream.session import materialize
from cellstream.sources.tables import read_table

# Shingle frequencies are estimated in this many counters (a fixed 8 MB, whatever the input).  They
# only shape the global order; any order gives the same result.
COUNTERS = 1 << 21
PARTS = 64
FRAGMENTS = 8
# Pairs of this size at most are sent to every executor; larger ones are exchanged with the sets.
BROADCAST_BYTES = 128 << 20


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles of every text, repeats included, and the range of each
    text.  A text with fewer words is one shingle; a text without words has none."""
    words = split_words(column, lower=True)
    counts = np.diff(words.bounds)
    whole = row_windows(words.bounds, width)
    values = np.zeros(len(words.hashes), np.uint64)
    found = window_hashes(words.hashes, width)
    values[:len(found)] = found
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        first = words.bounds[row]
        values[first] = window_hashes(words.hashes[first:first + counts[row]], int(counts[row]))[0] ^ np.uint64(counts[row])
        whole[first] = True
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return values[whole], np.concatenate(([0], np.cumsum(sizes)))


def shingle_weights(docs: DataFrame, width: int, text: str = "text") -> np.ndarray:
    """Frequency class (0 to 255, logarithmic) of every counter that shingles are hashed to."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for block in text_blocks(batches, text):
            values, _ = shingles(block.column(text), width)
            np.add.at(counts, (values % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        if counts.any():
            parts = [p.tobytes() for p in np.split(counts, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def total(part: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(COUNTERS // PARTS, np.int64)
        for some in rows:
            for data in some["counts"]:
                sums += np.frombuffer(data, np.uint32)
        classes = np.minimum(255, 8 * np.log2(1 + sums)).astype(np.uint8)
        yield pd.DataFrame({"part": [part[0]], "classes": [classes.tobytes()]})

    parts = docs.select(text).mapInArrow(count, "part int, counts binary").groupBy("part")
    found = {r.part: r.classes for r in parts.applyInPandas(total, "part int, classes binary").collect()}
    empty = bytes(COUNTERS // PARTS)
    return np.frombuffer(b"".join(found.get(p, empty) for p in range(PARTS)), np.uint8)


def ordered_sets(column: pa.Array, width: int, classes: np.ndarray) -> list[np.ndarray]:
    """Each text's set of shingles in the global order: frequency class first, then hash."""
    values, bounds = shingles(column, width)
    rank = classes[(values % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    keys = (rank << np.uint64(56)) | (mix(values) >> np.uint64(8))
    return [np.unique(keys[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]


def fragment_bounds(classes: np.ndarray, fragments: int) -> np.ndarray:
    """Cuts of the global order into fragments of about equal numbers of shingles."""
    weight = np.bincount(classes, np.exp2(classes / 8.0) - 1, 256)
    total = np.concatenate(([0], np.cumsum(weight)))
    goals = total[-1] * np.arange(1, fragments) / fragments
    at = np.minimum(np.searchsorted(total, goals, "right") - 1, 255)
    share = (goals - total[at]) / np.maximum(weight[at], 1e-9)
    return (at.astype(np.uint64) << np.uint64(56)) | (np.clip(share, 0, 0.999) * 2.0 ** 56).astype(np.uint64)


def _profiles(docs: DataFrame, width: int, percent: int, classes, key: str, text: str) -> DataFrame:
    """Size, signature and rarest shingles of each document's set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            sets = ordered_sets(block.column(text), width, classes.value)
            sizes = [len(s) for s in sets]
            signs = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for salt in (0, 0x5DEECE66D)]
            front = [s[:n - -(-percent * n // 100) + 1].astype(np.int64) for s, n in zip(sets, sizes)]
            yield pa.RecordBatch.from_arrays(
                [block.column(key), pa.array(sizes, pa.int64()), pa.array(signs[0], pa.int64()), pa.array(signs[1], pa.int64()),
                 pa.array(front, pa.list_(pa.int64()))], [key, "n", "sign", "check", "front"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n long, sign long, check long, front array<long>")


def _small(pairs: DataFrame) -> bool:
    """Whether a written table of pairs fits the bound for a broadcast."""
    size = sum(F.octet_length(F.col(c).cast("string")) + 16 for c in ("a", "b"))
    return (pairs.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES


def _fragments(docs: DataFrame, pairs: DataFrame, width: int, classes, cuts: np.ndarray, key: str, text: str) -> DataFrame:
    """The shingle sets of the nodes in ``pairs``, one row per document and non-empty fragment."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            row, fragment, keys = [], [], []
            for k, values in enumerate(ordered_sets(block.column(text), width, classes.value)):
                for f, part in enumerate(np.split(values, np.searchsorted(values, cuts))):
                    if len(part):
                        row.append(k)
                        fragment.append(f)
                        keys.append(part.astype(np.int64))
            yield pa.RecordBatch.from_arrays([block.column(key).take(pa.array(row, pa.int64())), pa.array(fragment, pa.int32()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["node", "fragment", "keys"])

    kind = docs.schema[key].dataType.simpleString()
    nodes = pairs.select(F.col("a").alias(key)).union(pairs.select(F.col("b").alias(key))).distinct()
    chosen = docs.select(key, text).join(F.broadcast(nodes) if _small(pairs) else nodes, key, "left_semi")
    return materialize(chosen.mapInArrow(run, f"node {kind}, fragment int, keys array<long>"), "shingle-fragments")


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over the fragments, reaches the threshold."""
    one = fragments.select(F.col("node").alias("a"), "fragment", F.col("keys").alias("keys_a"))
    other = fragments.select(F.col("node").alias("b"), "fragment", F.col("keys").alias("keys_b"))
    partial = one.join(F.broadcast(pairs) if _small(pairs) else pairs, "a").join(other, ["b", "fragment"]).select(
        "a", "b", "total", "fragment", F.size(F.array_intersect("keys_a", "keys_b")).alias("shared"))
    # A key on several rows has several sets of fragments; the best match of each fragment counts.
    partial = partial.groupBy("a", "b", "total", "fragment").agg(F.max("shared").alias("shared"))
    overlap = partial.groupBy("a", "b", "total").agg(F.sum("shared").alias("shared"))
    return overlap.where((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b")


def shingle_components(docs: DataFrame, width: int = 5, percent: int = 80, fragments: int = FRAGMENTS,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs`` the key, ``n_shingles`` and ``component_id``: the smallest key
    reachable over links, the own one included.  Words are compared without the case of A-Z.  A
    document with fewer than ``width`` words has one shingle, all its words.  A null text, or one
    without words, has none and is linked with nothing.  Rows with a null key are left out; other
    columns are not looked at."""
    docs = docs.select(key, text).where(F.col(key).isNotNull())
    spark = docs.sparkSession
    weights = shingle_weights(docs, width, text)
    classes = spark.sparkContext.broadcast(weights)
    cuts = fragment_bounds(weights, fragments)
    profiles = materialize(_profiles(docs, width, percent, classes, key, text), "shingle-profiles")

    same_set = ["n", "sign", "check"]
    nodes = profiles.where("n > 0").groupBy(*same_set).agg(F.min(key).alias("node"))
    members = profiles.drop("front").join(nodes, same_set, "left").select(key, "n", F.coalesce("node", key).alias("node"))

    fronts = profiles.where("n > 0").join(nodes.select(F.col("node").alias(key), *same_set), [key, *same_set], "left_semi")
    rows = fronts.select(F.col(key).alias("node"), "n", F.posexplode("front").alias("place", "shingle"))
    # One long that sorts by place first, so that ties are broken alike each time.
    rows = rows.withColumn("rank", F.shiftleft(F.col("place").cast("long"), 40) + F.pmod(F.xxhash64("node"), F.lit(1 << 40)))
    first = rows.groupBy("shingle").agg(F.min_by("node", "rank").alias("first"), F.min_by("n", "rank").alias("first_n"),
                                        F.min("rank").alias("first_rank"), F.count("*").alias("rows")).where("rows > 1")
    shared = materialize(rows.drop("rank").join(first.drop("rows"), "shingle"), "shared-shingles")

    def possible(n, place, other_n, other_place):
        """Overlap that the pair can still have from this shingle on, against what it needs."""
        return (100 + percent) * F.least(n - place, other_n - other_place) >= percent * (n + other_n)

    col = F.col
    stars = shared.where((col("node") != col("first")) & possible(
        col("n"), col("place"), col("first_n"), F.shiftright("first_rank", 40)))
    stars = materialize(stars.select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b"),
                                     (col("n") + col("first_n")).alias("total")).distinct(), "star-pairs")
    links = materialize(_linked(stars, _fragments(docs, stars, width, classes, cuts, key, text), percent), "near-links")
    found = connected_components(links)

    labelled = shared.select("shingle", "node", "n", "place").join(found, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    labelled = materialize(labelled.join(mixed, "shingle", "left_semi"), "mixed-shingles")
    one, other = labelled.alias("one"), labelled.alias("other")
    rest = one.join(other, (col("one.shingle") == col("other.shingle")) & (col("one.node") < col("other.node"))
                    & (col("one.component") != col("other.component"))
                    & possible(col("one.n"), col("one.place"), col("other.n"), col("other.place")))
    rest = rest.select(col("one.node").alias("a"), col("other.node").alias("b"), (col("one.n") + col("other.n")).alias("total"))
    rest = materialize(rest.distinct().join(stars, ["a", "b"], "left_anti"), "rest-pairs")
    if not rest.isEmpty():
        more = _linked(rest, _fragments(docs, rest, width, classes, cuts, key, text), percent)
        found = connected_components(links.union(more))
    return members.join(found, "node", "left").select(
        key, col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % of their three-word shingles."""
    return shingle_components(read_table(spark, folder, "documents"), width=3, percent=90)
