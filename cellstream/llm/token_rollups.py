"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are additive: an inserted document adds its tokens, a deleted one subtracts them, a recounted
one does both.  Each batch of changes is summed before it is stored, so a batch takes a few rows
whatever its size, and the totals are the sum of all batches.  A batch that is committed again, after
a failure or by a restarted job, replaces its earlier commit instead of counting twice.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import text_blocks
from cellstream.llm.bpe import VOCABULARY_FILE, encoder, vocabulary_path
from cellstream.session import materialize, scratch_path
from cellstream.sources.tables import read_table

GROUPS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, source, language, ``tokenizer`` (the given name of its version) and ``n_tokens`` of every
    row.  A null text has no tokens; null sources and languages stay null."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            sizes = [len(ids) // 4 for ids in encoder(path).encode(block.column(text).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(np.array(sizes, np.int64))], [*names, "n_tokens"])

    names = [key, "source", "lang"]
    rows = docs.select(*names, text)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.mapInArrow(run, schema + ", n_tokens long").withColumn("tokenizer", F.lit(tokenizer))


def signed_changes(before: DataFrame | None, after: DataFrame, key: str = "doc_id") -> DataFrame:
    """What leads from one table of counts to the next: rows with ``sign`` -1 for counts that are
    gone or outdated, and +1 for new ones.  Counts are told apart by the key and the tokenizer."""
    columns = [key, *GROUPS, "n_tokens"]
    added = after.select(*columns, F.lit(1).alias("sign"))
    if before is None:
        return added
    both = added.unionByName(before.select(*columns, F.lit(-1).alias("sign")))
    changed = both.groupBy(*columns).agg(F.sum("sign").alias("sign"))
    return changed.where("sign != 0")


def commit_batch(spark: SparkSession, folder: str, batch: str, changes: DataFrame) -> None:
    """Store a batch of signed changes under its name; the last commit of a name counts.

    The rows of a commit appear together when its write job ends.  A row without groups marks the
    commit, so that an empty batch can replace an earlier one."""
    mark = spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in GROUPS), F.lit(0).cast("long").alias("n_docs"),
                                 F.lit(0).cast("long").alias("n_tokens"))
    sums = changes.groupBy(*GROUPS).agg(F.sum("sign").cast("long").alias("n_docs"),
                                        F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("n_tokens"))
    rows = sums.unionByName(mark).withColumn("batch", F.lit(batch)).withColumn("committed", F.lit(time.time_ns()))
    rows.coalesce(1).write.mode("append").parquet(folder)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches.  Groups
    without any document left are left out."""
    rows = spark.read.parquet(folder)
    last = rows.groupBy("batch").agg(F.max("committed").alias("committed"))
    sums = rows.join(last, ["batch", "committed"]).groupBy(*GROUPS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0 OR n_tokens != 0")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of all documents, followed through three versions of their table.

    Of 16 parts of the documents, one comes only with the last version and one is missing from the
    second.  In the first version one part has only the first half of its texts, and one is counted
    in plain words.  The second batch is committed again at the end, as by a restarted job."""
    target, tokenizer = scratch_path(spark, "token-rollup"), VOCABULARY_FILE.removesuffix(".json")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    docs = read_table(spark, folder, "documents")
    third = materialize(count_tokens(docs, vocabulary_path(), tokenizer), "token-counts")
    second = third.where(part > 1)
    halves = docs.where(part == 2).withColumn("text", F.expr("left(text, int(length(text) / 2))"))
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")).cast("long")
    plain = docs.where(part == 3).select("doc_id", "source", "lang", words.alias("n_tokens"), F.lit("words").alias("tokenizer"))
    first = materialize(third.where((part == 1) | (part > 3)).unionByName(count_tokens(halves, vocabulary_path(), tokenizer)).unionByName(plain), "token-counts")
    commit_batch(spark, target, "first", signed_changes(None, first))
    commit_batch(spark, target, "second", signed_changes(first, second))
    commit_batch(spark, target, "third", signed_changes(second, third))
    commit_batch(spark, target, "second", signed_changes(first, second))
    return token_totals(spark, target)
