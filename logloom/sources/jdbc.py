"""Partitioned JDBC reads. The query runs as a ``dbtable`` subquery, so the
database prunes columns, and Spark pushes simple filters into its WHERE
clause; ``partition_column`` with bounds splits the read over
``num_partitions`` parallel connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.sources.splits import Split, split_predicates


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    custom_schema: str | None = None,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q").option(
        "fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def jdbc_scan_in_splits(spark: SparkSession, url: str, table: str, column: str, splits: list[Split],
                        properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one connection for each of ``splits``."""
    return spark.read.jdbc(url, table, predicates=split_predicates(column, splits), properties=properties or {})
