"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before has kept, and the folder of the
tables, and returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellstream.llm.bpe import vocabulary_path
from cellstream.llm.packing import pack_documents
from cellstream.llm.quality_rules import judge_documents
from cellstream.llm.shingle_join import shingle_components
from cellstream.llm.substring_dedup import remove_repeated_passages
from cellstream.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from cellstream.session import materialize
from cellstream.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and rows without a doc_id."""
    return docs.join(judge_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learning from the labelled ones."""
    model = fit_toxicity(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model, score="toxic_score").where("toxic_score < 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares four fifths of its
    five-word shingles, and one row of each doc_id."""
    found = materialize(shingle_components(docs), "near-copies")
    kept = docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    if found.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return kept.withColumn("place_", place).where("place_ = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents with nothing left."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
