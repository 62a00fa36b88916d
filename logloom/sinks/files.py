"""Partitioned file output with dynamic partition overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.logcols import utc_day


def with_upload_partitions(df: DataFrame, ts: str = "gmt_create") -> DataFrame:
    """Add upload_month (yyyyMM) and upload_date (yyyyMMdd) of the UTC day."""
    day = utc_day(ts)
    return df.withColumn("upload_month", F.date_format(day, "yyyyMM")).withColumn(
        "upload_date", F.date_format(day, "yyyyMMdd"))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], file_format: str = "parquet") -> None:
    """Write ``df`` under ``col=value`` folders. Only the partitions present
    in ``df`` are replaced; all other partitions stay untouched. Rows are
    rebalanced by the partition columns first: small partitions get few
    files, and large ones are split among several tasks."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(file_format)
        .save(path)
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode("append").text(path)
