"""Quality rules for documents: fixed limits, then robust multivariate outliers among their peers.

A document's statistics become a short vector.  For every language and source, a
minimum-covariance-determinant estimate describes the usual vectors: from a start by medians, the
three quarters of the documents that are closest to the centre give the next centre and covariance,
a few times.  Outliers thus do not shape what they are measured against.  A document whose
Mahalanobis distance from its peers is too large is rejected.

Everything is DataFrame expressions; the estimates are small tables, one row per group of peers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.session import materialize
from cellstream.sources.tables import read_table

SPACES = r"[\x09-\x0D ]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Each part of the vector varies by this much even among good documents of one kind, so smaller
# measured deviations are raised to it.  It also keeps the covariance regular where all are equal.
LEAST_DEVIATION = {"length": 0.25, "symbols": 0.04, "lines": 0.1, "repeats": 0.09}
PARTS = list(LEAST_DEVIATION)
# Share of a group that the estimate is made from, and what the variance of the closest such share
# of a normal sample in four dimensions must be multiplied by.
CORE_SHARE, CORE_FACTOR = 0.75, 1.5
STEPS = 3
# Squared distance with a normal tail of about one in a million in four dimensions.
MAX_DISTANCE = 33.0
MIN_GROUP = 100


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` has it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.arrays_zip(found.alias("hash"), F.sequence(F.lit(0), F.size(found) - 1).alias("at")))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: (x["hash"] == F.get(p, i - 1)["hash"]) | (x["hash"] == F.get(p, i + 1)["hash"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        gaps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - x, F.lit(width)))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    some = let(words, lambda w: let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)))
    return F.when(F.size(words) >= width, some).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and
    ``n_repeat_words``; all are 0 for a null text.  Lines count if they have a word."""
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("words_", F.filter(F.split(whole, SPACES), lambda w: w != ""))
    docs = docs.withColumn("lines_", F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x09-\x0D ]")))
    joined = F.array_join("words_", "")
    return docs.select(
        *(c for c in docs.columns if c not in ("words_", "lines_")),
        F.size("words_").cast("long").alias("n_words"), F.length(joined).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines_").cast("long").alias("n_lines"),
        (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words_")).cast("long").alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    """Statistics on scales where good documents are spread evenly; short texts are drawn towards
    the usual values, since their shares vary more."""
    col = F.col
    return {
        "length": (col("word_chars") + 300) / (col("n_words") + 50),
        "symbols": F.sqrt(col("n_symbols") / (col("word_chars") + 100)),
        "lines": F.sqrt(col("n_dup_lines") / (col("n_lines") + 10)),
        "repeats": F.sqrt(col("n_repeat_words") / (col("n_words") + 50)),
    }


def _peers(rows: DataFrame) -> DataFrame:
    """Add ``peers``: language and source, or where these have few documents the language, or else
    one group for all the rest.

    Languages differ in how long their words are, so in that last group ``length`` is taken from the
    median of the document's own language; only its spread, and all of the other statistics, are shared."""
    pair, own = F.struct("lang_", "source_"), F.struct("lang_", F.lit(None).cast("string").alias("source_"))
    sizes = rows.groupBy("lang_", "source_").agg(F.count("*").alias("n"))
    small = sizes.where(F.col("n") < MIN_GROUP).groupBy(F.col("lang_").alias("of")).agg(F.sum("n").alias("left"))
    sizes = sizes.join(small, F.col("lang_").eqNullSafe(F.col("of")), "left")
    usual = rows.groupBy(F.col("lang_").alias("in")).agg(F.percentile_approx("length", 0.5, 1000).alias("usual_length"))
    sizes = sizes.join(usual, F.col("lang_").eqNullSafe(F.col("in")))
    peers = F.when(F.col("n") >= MIN_GROUP, F.to_json(pair)).when(F.col("left") >= MIN_GROUP, F.to_json(own)).otherwise("all")
    sizes = sizes.select(F.col("lang_").alias("l"), F.col("source_").alias("s"), peers.alias("peers"),
                         F.when(peers == "all", F.col("usual_length")).otherwise(0.0).alias("centre"))
    same = rows["lang_"].eqNullSafe(sizes["l"]) & rows["source_"].eqNullSafe(sizes["s"])
    return rows.join(sizes, same).withColumn("length", F.col("length") - F.col("centre")).drop("l", "s", "centre")


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, by forward substitution with the
    triangular factor of each group's covariance."""
    rows = rows.join(estimate, "peers")
    for i, part in enumerate(PARTS):
        rest = sum((F.col(f"factor_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", (F.col(part) - F.col(f"mean_{i}") - rest) / F.col(f"factor_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(PARTS))), F.lit(0.0))
    return rows.withColumn("distance", total).drop(*(c for c in estimate.columns if c != "peers"), *(f"z_{i}" for i in range(len(PARTS))))


def _factor(estimate: DataFrame) -> DataFrame:
    """Cholesky factor of the covariances ``cov_i_j``, whose variances are raised to the least ones."""
    for i, part in enumerate(PARTS):
        for j in range(i + 1):
            rest = sum((F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.col(f"cov_{i}_{j}") - rest
            least = LEAST_DEVIATION[part] ** 2
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + least) if i == j else value / F.col(f"factor_{j}_{j}")
            estimate = estimate.withColumn(f"factor_{i}_{j}", value)
    return estimate.drop(*(c for c in estimate.columns if c.startswith("cov_")))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre and triangular covariance factor of each group of peers."""
    medians = rows.groupBy("peers").agg(*(F.percentile_approx(p, [0.25, 0.5, 0.75], 1000).alias(p) for p in PARTS))
    start = [F.col(p)[1].alias(f"mean_{i}") for i, p in enumerate(PARTS)]
    spread = [((F.col(p)[2] - F.col(p)[0]) / 1.349) for p in PARTS]
    covs = [(spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}") for i in range(len(PARTS)) for j in range(i + 1)]
    estimate = materialize(_factor(medians.select("peers", *start, *covs)), "peer-estimates")
    for _ in range(STEPS):
        near = _distance(rows, estimate)
        limits = materialize(near.groupBy("peers").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "peer-limits")
        core = near.join(limits, "peers").where("distance <= limit")
        means = [F.avg(p).alias(f"mean_{i}") for i, p in enumerate(PARTS)]
        covs = [(CORE_FACTOR * F.covar_pop(PARTS[i], PARTS[j])).alias(f"cov_{i}_{j}") for i in range(len(PARTS)) for j in range(i + 1)]
        estimate = materialize(_factor(core.groupBy("peers").agg(*means, *covs)), "peer-estimates")
    return estimate


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    Returns the key, the statistics of ``text_statistics``, ``base_failed`` (fewer than 10 words, or
    more than 20 % of them in repeated windows), ``distance`` from its peers (null if it failed) and
    ``kept``.  A null text has no words and fails.  Null languages and sources are groups like any
    other.  Repeated rows are judged alike; other columns are not looked at."""
    rows = text_statistics(docs.select(key, F.col(text).alias("text"), F.col(lang).cast("string").alias("lang_"),
                                       F.col(source).cast("string").alias("source_"))).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(rows.withColumn("base_failed", failed).withColumns(_vector()), "text-statistics")
    good = materialize(_peers(rows.where("NOT base_failed")), "peer-vectors")
    judged = _distance(good, robust_estimates(good)).drop("peers")
    judged = judged.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return judged.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("lang_", "source_", *PARTS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for all documents."""
    return judge_documents(read_table(spark, folder, "documents"))
