"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as written to
and read back from Parquet. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.llm import exact_dedup, mixing, near_dedup, packing, quality
from logloom.llm.common import corpus_table, kept


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def exact_copies_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.without_exact_duplicates(spark, docs)


def near_copies_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by the target weights of their domain, language and source."""
    return mixing.mixed_documents(docs)


def sequences_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(docs, packing.vocabulary_path())


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", exact_copies_out),
    ("near_dedup", near_copies_out),
    ("mixing", sources_mixed),
    ("packing", sequences_packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name)
    return docs
