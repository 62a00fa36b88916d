"""What the corpus jobs share: reading tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import run_dir
from logloom.sources.tables import table_path

# ASCII white space, as a character class for Java and Python patterns.
SPACES = r"[\x20\x09-\x0D]"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def text_of(docs: DataFrame) -> Column:
    """The text column of ``docs``, with null as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def kept(df: DataFrame, name: str, partitions: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back. ``partitions``
    are columns whose values get folders of their own.

    Cuts the lineage: work done so far survives the loss of any executor, and
    every later reader sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, partitionBy=partitions)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SMALL_IDS = 2_000_000  # ids that every executor can hold, 16 MB


def by_ids(docs: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """Semi- or anti-join (``how``) of ``docs`` with a kept table of ``key``.

    Up to SMALL_IDS ids go to every task, so the texts needn't be shuffled;
    more than that meet the texts in a sort-merge join.
    """
    few = ids.limit(SMALL_IDS + 1).count() <= SMALL_IDS
    return docs.join(F.broadcast(ids) if few else ids, key, how).select(docs.columns)
