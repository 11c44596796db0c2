"""Removal of long passages that an earlier document already has, found by recompression.

Every text is a row of symbols, at first its words.  In each of a few rounds a run of one symbol is
contracted to that symbol, and each pair of neighbours of which the first is a "left" and the second
a "right" symbol becomes one new symbol.  Names, and with them the side of a symbol, are hashes of
what the symbol stands for, so all tasks name equal runs and pairs alike in every round and equal
passages get equal symbols inside, wherever they stand.  Only near its ends do a passage's symbols
depend on what surrounds it; each symbol keeps the range of words that decided it.

A high-level symbol that only one document has proves that no window of words around it is repeated.
The remaining windows are compared by 80 bits of hashes of all their words, which settles every case; the
symbols only decide how few windows must be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.llm.blocks import Words, mix, row_windows, split_words, text_blocks, window_hashes
from cellstream.sources.tables import read_table

ROUNDS = 4
# One symbol name in so many is looked up; a window of 50 words has several such symbols inside.
NAMES_PER_PROBE = 3
NAME_BITS = (1 << 31) - 1


def recompress(hashes: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds`` rounds, their texts, and the words [low, high) that
    decided them.  A range that reaches beyond its text shows that the text's edge had a part."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    name, low = hashes, np.arange(len(hashes))
    high = low + 1
    for number in range(1, rounds + 1):
        if not len(name):
            break
        same = np.zeros(len(name), bool)
        same[1:] = (name[1:] == name[:-1]) & (row[1:] == row[:-1])
        heads = np.flatnonzero(~same)
        high = np.maximum.reduceat(high, heads)
        low = np.minimum.reduceat(low, heads)
        name, row = name[heads], row[heads]

        left = (mix(name ^ np.uint64(number)) & np.uint64(1)).astype(bool)
        joined = np.zeros(len(name) + 1, bool)  # with the symbol before
        joined[1:-1] = left[:-1] & ~left[1:] & (row[1:] == row[:-1])
        starts, ends = bounds[row], bounds[row + 1]
        before = np.concatenate((low[:1], low[:-1]))
        after = np.concatenate((high[1:], high[-1:]))
        edge = np.ones(len(name) + 1, bool)
        edge[1:-1] = row[1:] != row[:-1]
        # A left symbol is decided by what follows, a right one by what comes before.
        low = np.where(left, low, np.where(edge[:-1], starts - 1, before))
        high = np.where(left, np.where(edge[1:], ends + 1, after), high)
        first, second = np.flatnonzero(joined[1:]), np.flatnonzero(joined[:-1])
        name = name.copy()
        name[first] = mix(name[first] * np.uint64(3) + mix(name[second] + np.uint64(number)))
        high[first] = high[second]
        keep = ~joined[:-1]
        name, row, low, high = name[keep], row[keep], low[keep], high[keep]
    return name, row, low, high


def _probes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    name, row, low, high = recompress(words.hashes, words.bounds)
    chosen = mix(name) % np.uint64(NAMES_PER_PROBE) == 0
    return name[chosen].astype(np.int64), row[chosen], low[chosen], high[chosen]


def _distinct(row: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Positions of the first of equal (row, values[0]) entries."""
    order = np.lexsort((values[0], row))
    r, v = row[order], values[0][order]
    first = np.ones(len(order), bool)
    first[1:] = (r[1:] != r[:-1]) | (v[1:] != v[:-1])
    return order[first]


def _listed(row: np.ndarray, values: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row."""
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(lists)), sizes)
    out = np.zeros(len(values), bool)
    cuts, known_cuts = np.searchsorted(row, np.arange(len(lists) + 1)), np.searchsorted(owner, np.arange(len(lists) + 1))
    for k in np.flatnonzero(np.diff(known_cuts)):
        i, j = cuts[k], cuts[k + 1]
        out[i:j] = np.isin(values[i:j], known[known_cuts[k]:known_cuts[k + 1]])
    return out


def _lists(column: pa.Array) -> pa.Array:
    """A list column without nulls, starting at its first value."""
    kind = column.type
    empty = pa.array([[]], kind)
    return pa.concat_arrays([pa.array([], kind), column.fill_null(empty[0]) if column.null_count else column])


def _fresh(name: str, columns: list[str]) -> str:
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def _shared_names(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document, the probed symbol names that another document has as well, cut to 31 bits: names
    that are alike only in these could add a window to compare, never hide one."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            name, row, _, _ = _probes(split_words(block.column(text)))
            one = _distinct(row, name)
            yield pa.RecordBatch.from_arrays([block.column(key).take(pa.array(row[one])), pa.array(name[one])], ["doc", "name"])

    found = docs.mapInArrow(run, f"doc {docs.schema[key].dataType.simpleString()}, name long")
    alike = Window.partitionBy("name")
    found = found.withColumns({"low": F.min("doc").over(alike), "high": F.max("doc").over(alike)}).where("low < high")
    return found.groupBy("doc").agg(F.collect_list(F.col("name").bitwiseAND(F.lit(NAME_BITS)).cast("int")).alias("names"))


def _repeated_windows(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """Per document, the hashes of its windows that also start in a document with a smaller key."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            words = split_words(block.column(text))
            name, row, low, high = _probes(words)
            alone = ~_listed(row, name & NAME_BITS, _lists(block.column("names"))) & (high - low <= width)
            row, low, high = row[alone], low[alone], high[alone]
            inside = (low >= words.bounds[row]) & (high <= words.bounds[row + 1])
            row, low, high = row[inside], low[inside], high[inside]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, np.maximum(high - width, words.bounds[row]), 1)
            np.add.at(change, low + 1, -1)
            open_ = np.flatnonzero((np.cumsum(change[:-1]) == 0) & row_windows(words.bounds, width))
            found = window_hashes(words.hashes, width)[open_].astype(np.int64)
            check = window_hashes(mix(words.hashes), width)[open_].astype(np.int64).astype(np.int16)
            owner = words.row[open_]
            one = _distinct(owner, found)
            yield pa.RecordBatch.from_arrays([block.column(key).take(pa.array(owner[one])), pa.array(found[one]), pa.array(check[one])],
                                             ["doc", "window", "check"])

    docs = docs.where(F.length(text) >= 2 * width - 1)  # shorter texts have no window
    rows = docs.join(_shared_names(docs, key, text).withColumnRenamed("doc", key), key, "left")
    found = rows.mapInArrow(run, f"doc {docs.schema[key].dataType.simpleString()}, window long, check short")
    first = F.min("doc").over(Window.partitionBy("window", "check"))
    return found.withColumn("first", first).where("first < doc").groupBy("doc").agg(F.collect_list("window").alias("windows"))


def remove_repeated_passages(docs: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that lies in a passage of ``width`` words which also starts in a document with
    a smaller key, judged on the texts as given.

    Returns all columns of ``docs``, the text without the cut words (each goes with the white space
    after it), and ``n_words`` and ``n_removed`` (existing columns of these names are replaced).
    A null text stays null and has no words; a text without repeated passages stays as it is.  Rows
    with a null key stay as they are.  Of rows that share a key, none is earlier than the other."""
    docs = docs.drop("n_words", "n_removed")
    slim = docs.select(key, text).where(F.col(key).isNotNull())
    windows = _fresh("repeated_windows", docs.columns)
    lists = _repeated_windows(slim, width, key, text).select(F.col("doc").alias(key), F.col("windows").alias(windows))
    given_names = docs.columns
    names = [*given_names, "n_words", "n_removed"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            column = block.column(text)
            words = split_words(column)
            hashes, starts = window_hashes(words.hashes, width), np.flatnonzero(row_windows(words.bounds, width))
            hit = starts[_listed(words.row[starts], hashes[starts].astype(np.int64), _lists(block.column(windows)))]
            change = np.zeros(len(words.hashes) + width + 1, np.int64)
            change[hit] += 1
            change[hit + width] -= 1
            gone = np.cumsum(change)[:len(words.hashes)] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.bounds])
            if gone.any():
                following = np.append(words.starts[1:], len(words.data))
                following = np.minimum(following, words.offsets[1:][words.row])
                span = np.zeros(len(words.data) + 1, np.int64)
                np.add.at(span, words.starts[gone], 1)
                np.add.at(span, following[gone], -1)
                keep = np.cumsum(span[:-1]) == 0
                offsets = np.concatenate(([0], np.cumsum(keep)))[words.offsets].astype(np.int32)
                cut = pa.StringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
                column = pa.compute.if_else(column.is_valid(), cut, pa.scalar(None, pa.string()))
            given = {**{c: block.column(c) for c in given_names}, text: column,
                     "n_words": pa.array(np.diff(words.bounds)), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([given[c] for c in names], names)

    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return docs.join(lists, key, "left").mapInArrow(run, schema)


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of earlier documents, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
