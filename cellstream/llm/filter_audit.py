"""What each of five text filters removes, and how much of it others would remove anyway.

Each text gets a bit per filter that it fails.  Everything about any order of the filters then
follows from the number of texts per set of bits, which add up over tasks and stay few.

Copies are the costly filter.  A counting Bloom filter of text hashes, merged over all tasks, clears the
texts that are certainly unique; only the rest is grouped by whole text to find the first of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import split_words, text_blocks
from cellstream.session import materialize
from cellstream.sources.tables import read_table

FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, copy
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
CELL_BITS = 16  # cells of the Bloom filter that are gathered in one row
MAX_SKETCH_BITS = 30  # 128 MB when sent to the tasks


def distinct_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of distinct hashes of each text.  The text's number replaces the lowest bits of a hash;
    a long text is alone in its block and keeps all 64."""
    n = len(bounds) - 1
    bits = np.uint64((n - 1).bit_length())
    keys = (hashes >> bits << bits) | np.repeat(np.arange(n, dtype=np.uint64), np.diff(bounds))
    keys.sort()
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return np.bincount((keys[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), minlength=n)


def failed_filters(column: pa.Array, min_words: int) -> np.ndarray:
    """Bit mask of the filters A to D that each text fails."""
    words = split_words(column)
    count = np.diff(words.bounds)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(found))[words.offsets])

    data = words.data
    fails = [count < min_words, 100 * distinct_words(words.hashes, words.bounds) < 50 * count,
             100 * per_text((data >= ord("A")) & (data <= ord("Z"))) > 2 * per_text((data & 0xC0) != 0x80),
             per_text(np.isin(data, np.frombuffer(b"#$%&*|", np.uint8))) > 0]
    return sum(fail.astype(np.int32) << k for k, fail in enumerate(fails))


def judge_texts(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """Key, ``part``, ``mask`` of the filters A to D and the ``hash`` of the text, for every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("key", "part", "hash")), pa.array(failed_filters(block.column("text"), MIN_WORDS))],
                                             ["key", "part", "hash", "mask"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), whole.alias("text"), F.xxhash64(whole).alias("hash"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, part string, hash long, mask int")


def shared_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the Bloom filter's ``2 ** bits`` cells that were counted twice or more.

    Counts are merged by Spark; at most ``2 ** MAX_SKETCH_BITS`` bits reach the driver."""
    cells = hashes.select(F.explode(F.array(*(F.shiftrightunsigned("hash", s).bitwiseAND((1 << bits) - 1) for s in (0, 32)))).alias("cell"))
    twice = cells.groupBy("cell").count().where("count > 1")

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(1 << CELL_BITS, bool)
        found[rows["cell"].to_numpy() & ((1 << CELL_BITS) - 1)] = True
        return pd.DataFrame({"block": [int(rows["cell"].iloc[0]) >> CELL_BITS], "found": [np.packbits(found).tobytes()]})

    bitmap = np.zeros((1 << max(bits - CELL_BITS, 0), 1 << (CELL_BITS - 3)), np.uint8)
    for row in twice.groupBy(F.shiftright("cell", CELL_BITS)).applyInPandas(gather, "block long, found binary").toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.found, np.uint8)
    return bitmap.reshape(-1)


def order_matrix() -> tuple[list[tuple[str, int]], np.ndarray]:
    """All orders and steps, and for each what a text with a given mask counts there: kept, removed,
    redundant, failing only this filter, and orders in which this filter removes it."""
    masks = np.arange(1 << len(FILTERS))
    failing = np.array([m.bit_count() for m in masks.tolist()])
    steps, rows = [], []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order):
            fails, gone = (masks >> k & 1).astype(bool), (masks & before) > 0
            before |= 1 << k
            # In all orders, each filter that a text fails comes first among them equally often.
            share = np.where(fails, 120 // np.maximum(failing, 1), 0)
            steps.append(("".join(FILTERS[i] for i in order), step + 1))
            rows.append([(masks & before) == 0, fails & ~gone, fails & gone, masks == 1 << k, share])
    return steps, np.array(rows, np.int64)


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Effect of every filter in every order, per part of the corpus.

    Filters: A under 200 words, B fewer distinct words than half, C more than 2 % capitals A-Z, D any of
    ``#$%&*|``, E the text occurs with a smaller key too, in any part and removed or not.

    One row per part, ``filter_order`` (120) and ``step``: texts ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing it, but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed ones labelled ``quality`` or ``toxic`` 1), and ``shapley``, what the filter removes
    summed over all orders.  Null texts and parts count as empty.  Repeated rows count as often as they
    occur and are no copies of each other.  An empty table gives no rows.

    Beyond 130 million texts the Bloom filter no longer grows, so more texts are grouped; the result
    is the same."""
    judged = materialize(judge_texts(docs, key, text, part), "judged-texts")
    bits = min(max((8 * judged.count()).bit_length(), CELL_BITS), MAX_SKETCH_BITS)
    sketch = docs.sparkSession.sparkContext.broadcast(shared_cells(judged, bits))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        values, found = hashes.to_numpy(np.int64).view(np.uint64), True
        for shift in (0, 32):
            cell = (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
            found &= (sketch.value[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
        return pd.Series(found)

    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(whole).alias("hash"))
    firsts = texts.where(maybe_repeated("hash")).groupBy("text").agg(F.min("key").alias("key"), F.first("hash").alias("hash")).select("key", "hash", F.lit(0).alias("copy"))
    unique = judged.withColumn("maybe", maybe_repeated("hash"))
    flags = labels.groupBy(F.col(key).alias("key")).agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    rows = unique.join(firsts, ["key", "hash"], "left").join(flags, "key", "left")
    mask = F.col("mask") + F.when(F.col("maybe") & F.col("copy").isNull(), COPY).otherwise(0)
    counts = rows.groupBy("part", mask.alias("mask")).agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    listed = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "quality", "toxic")).alias("counts"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, effects = order_matrix()
        orders = pd.DataFrame(steps, columns=["filter_order", "step"])
        for batch in batches:
            for name, found in zip(batch["part"], batch["counts"]):
                table = np.zeros((1 << len(FILTERS), 3), np.int64)
                for c in found:
                    table[c["mask"]] = c["n"], c["quality"], c["toxic"]
                totals = effects @ table  # (order and step, effect, all or good or toxic)
                values = [*(totals[:, k, 0] for k in range(4)), totals[:, 1, 1], totals[:, 1, 2], totals[:, 4, 0]]
                yield orders.assign(part=name, **dict(zip(names, values)))[["part", "filter_order", "step", *names]]

    return listed.mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of the five filters on all documents, per source and filter order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
