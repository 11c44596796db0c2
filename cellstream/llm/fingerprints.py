"""Document fingerprints: the smallest hashes of a text's word shingles.

Such a sketch is a uniform sample of the set of shingles.  Sketches of parts merge into the sketch of
the whole, and two sketches estimate how much the sets overlap, how much of one lies in the other and
how many shingles a text has, with an error of about one in the square root of ``SIZE``.  Everything
is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.llm.quality_rules import SPACES, let
from cellstream.sources.tables import read_table

SIZE = 256
WIDTH = 5
BLOCK_ROWS, MAX_BLOCKS = 5_000, 1 << 16


def sketch(text: Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """Rising array of the ``size`` smallest shingle hashes.  A text with fewer than ``width`` words
    is one shingle; a null text, or one without words, has none."""
    def hashes(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                              lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
        short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= width, windows).otherwise(short)

    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    return F.slice(F.sort_array(F.array_distinct(let(words, hashes))), 1, size)


def merge(one: Column, other: Column, size: int = SIZE) -> Column:
    """Sketch of the union of two sets of shingles."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity; 1 for two texts without shingles."""
    return let(merge(one, other, size), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(one, other))) / F.size(both)))


def distinct_shingles(one: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.get(one, size - 1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(one) < size, F.size(one).cast("double")).otherwise((size - 1) / share)


def containment(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    shared = resemblance(one, other, size) * distinct_shingles(merge(one, other, size), size)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(one, size)))


def encoded(one: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(one, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, Window]:
    """Add ``next_text``, the text of the row with the next larger key (after the last: the first).

    The keys are cut into blocks by approximate percentiles, and each block also gets the first row
    of the block after it, so that a window over one block suffices and no task sees all rows.  Those
    extra rows have ``own`` false; the caller drops them after using the returned window."""
    blocks = min(MAX_BLOCKS, 1 + docs.count() // BLOCK_ROWS)
    shares = [k / blocks for k in range(blocks)]
    first = docs.agg(F.min(key), F.percentile_approx(key, shares, max(10_000, 10 * blocks))).first()
    starts = sorted({first[0], *(first[1] or [])} - {None})
    known = F.from_json(F.lit(str(starts)), "array<bigint>")
    steps = [1 << k for k in range(max(1, len(starts)).bit_length() - 1, -1, -1)]
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(known, at + step) <= F.col(key), F.lit(False)), at + step).otherwise(at))
    own = F.struct(F.col("block"), F.lit(False).alias("wrapped"), F.lit(True).alias("own"))
    before = F.struct(F.pmod(F.col("block") - 1, F.lit(max(1, len(starts)))).alias("block"),
                      (F.col("block") == 0).alias("wrapped"), F.lit(False).alias("own"))
    rows = docs.withColumn("block", block)
    rows = rows.withColumn("at", F.explode(F.when(F.get(known, F.col("block")) == F.col(key), F.array(own, before)).otherwise(F.array(own))))
    rows = rows.select(key, text, "at.block", "at.wrapped", "at.own", F.xxhash64(text).alias("tie"))
    order = Window.partitionBy("block").orderBy("wrapped", key, "tie", F.desc("own"))
    return rows.withColumn("next_text", F.lead(F.coalesce(text, F.lit(""))).over(order)), order


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited one, and compare them.

    The edited text has the last quarter of its characters replaced by as many from the start of the
    next document's text.  Returns the key, ``n_chars``, ``edited_sha256``, both fingerprints, and
    the estimated resemblance of the text to its edited form (``near_edited``) and to the next text
    (``near_next``).  A null text counts as empty.  Rows with a null key are left out; rows that share
    a key follow each other in a fixed order."""
    rows, order = with_next_text(docs.select(key, text).where(F.col(key).isNotNull()), key, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = rows.withColumn("n_chars", F.length(whole).cast("long")).withColumn("sketch", sketch(F.col(text)))
    rows = rows.withColumn("next_sketch", F.lead("sketch").over(order)).where("own")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring(whole, F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited")))
    return rows.select(
        key, "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        encoded(F.col("sketch")).alias("fingerprint"), encoded(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(read_table(spark, folder, "documents"))
