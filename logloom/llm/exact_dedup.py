"""Exact deduplication against a persistent digest index.

The index is a table of one row per distinct text, bucketed and sorted by the
text's SHA-256. A new batch is reduced to its distinct digests first, so a
text repeated by a third of all rows is one row by then. The sort-merge
anti-join with the index leaves the digests never seen before, and only those
are appended. A batch that is added again after a failure appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import SPACES, by_ids, corpus_table, kept, text_of
from logloom.session import run_dir

INDEX_COLUMNS = "text_sha256 STRING, keep_id BIGINT"


class DigestIndex:
    """Digests of all texts added so far, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digests_" + "".join(c if c.isalnum() else "_" for c in path)[-100:].lower()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (text_sha256, keep_id) that the index lacks."""
        known = self.spark.table(self.table).select("text_sha256")
        fresh = groups.join(known.hint("merge"), "text_sha256", "left_anti").select("text_sha256", "keep_id")
        (fresh.repartition(self.buckets, "text_sha256").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").option("path", self.path)
         .saveAsTable(self.table))

    def rows(self) -> DataFrame:
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)


def digest_of(docs: DataFrame) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(text_of(docs), SPACES + "+", " "), 256)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` (doc_id, text) to ``index``; say which rows stay.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; null counts as empty. The row with the
    smallest doc_id of a new text stays; rows whose text an earlier batch
    brought all go. Returns one row per input row: doc_id, keep_id (the row
    that stays), group_size (equal texts in this batch), kept and text_sha256.
    An empty input gives no rows. Other columns of ``docs`` are ignored.
    """
    batch = kept(docs.select(docs["doc_id"].cast("long").alias("doc_id"), digest_of(docs).alias("text_sha256")), "digests")
    groups = kept(batch.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                                   F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups)
    stays = kept(groups.drop("keep_id").join(index.rows(), "text_sha256"), "digest-keepers")
    return batch.join(stays, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal text that stays, through a new index."""
    return deduplicate(corpus_table(spark, root, "documents"), DigestIndex(spark, run_dir(spark, "digest-index")))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts.

    Ids tell the rows apart. Where an id is missing or stands for several
    rows, the text decides, so a repeated row goes and other texts stay.
    """
    found = kept(deduplicate(docs, DigestIndex(spark, run_dir(spark, "digest-index"))), "exact-rows")
    shared = kept(found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND doc_id IS NOT NULL")
                  .select("doc_id"), "shared-ids")
    gone = found.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").unionByName(shared)
    clear = by_ids(docs.where(docs["doc_id"].isNotNull()), kept(gone, "exact-copies"), "left_anti")

    unclear = docs.where(docs["doc_id"].isNull()).unionByName(by_ids(docs, shared, "left_semi"))
    rows = unclear.select(F.struct("*").alias("doc"), digest_of(unclear).alias("text_sha256"))
    stays = found.where("doc_id <=> keep_id").select(F.col("text_sha256").alias("sha"), "keep_id").distinct()
    same = (F.col("text_sha256") == F.col("sha")) & F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))
    return clear.unionByName(rows.join(stays, same, "left_semi").dropDuplicates(["text_sha256"]).select("doc.*"))
