"""Stream basics: running totals per key, a folded snapshot of all totals,
token counts, and counts in tumbling event-time windows.

Each function takes a streaming (or batch) DataFrame and a folder for its
outputs and checkpoint, runs the query, and returns the final result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sinks import table
from logloom.streaming.runner import run_to_end

log = logging.getLogger("logloom.streams")

# Token separator of the file word count: the full-width colon U+FF1A.
FULL_WIDTH_COLON = "："


def line_tokens(lines: DataFrame, separator: str = FULL_WIDTH_COLON, keep: list[str] | None = None) -> DataFrame:
    """Tokens of each non-null line: split on ``separator`` only, empty
    tokens dropped, no trimming or case folding. ``pos`` counts the
    non-empty tokens of the line from 0."""
    keep = keep if keep is not None else ["line_id"]
    toks = F.filter(F.split(F.col("value"), separator.replace("\\", "\\\\")), lambda t: t != "")
    return lines.where(F.col("value").isNotNull()).select(*keep, F.posexplode(toks).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int"))


def upsert_totals(spark: SparkSession, stream: DataFrame, keys: list[str], schema: str, out: str) -> DataFrame:
    """Run an update-mode aggregate into a keyed table: each micro-batch's
    changed rows replace their keys (null keys match each other)."""
    path = f"{out}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = table.read_version(batch.sparkSession, path, schema, before=batch_id)
        cond = [old[k].eqNullSafe(batch[k]) for k in keys]
        kept = old.join(batch, cond, "left_anti")
        table.write_version(kept.unionByName(batch.select(*old.columns)), path, batch_id)

    run_to_end(stream, f"{out}/checkpoint", output_mode="update", sink=merge)
    return table.read_version(spark, path, schema)


def category_totals(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    """Running quantity total (64-bit) and sale count per category; null
    categories form one group."""
    agg = sales.groupBy("category").agg(
        F.coalesce(F.sum(F.col("qty").cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )
    return upsert_totals(spark, agg, ["category"], "category STRING, total BIGINT, rows BIGINT", out)


SNAPSHOT_SCHEMA = "totals MAP<STRING, BIGINT>, grand_total BIGINT"


def category_snapshot(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    """Fold the latest total of every non-null category into one map plus
    the grand total, delivered after each micro-batch.

    The per-category totals are kept by the streaming aggregation in
    complete mode; each batch holds one row per category, so the fold runs
    over the number of categories, not the number of sales.
    """
    totals = sales.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.coalesce(F.sum(F.col("qty").cast("bigint")), F.lit(0)).cast("bigint").alias("total"))
    path = f"{out}/snapshot"

    def fold(batch: DataFrame, batch_id: int) -> None:
        snap = batch.agg(
            F.map_from_entries(F.collect_list(F.struct("category", "total"))).alias("totals"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("grand_total"),
        )
        table.write_version(snap, path, batch_id)
        row = table.read_version(batch.sparkSession, path, SNAPSHOT_SCHEMA).first()
        log.info("category snapshot after batch %d: %s, total %s", batch_id, row["totals"], row["grand_total"])

    run_to_end(totals, f"{out}/checkpoint", output_mode="complete", sink=fold)
    return table.read_version(spark, path, SNAPSHOT_SCHEMA)


def token_counts(spark: SparkSession, lines: DataFrame, out: str, separator: str = FULL_WIDTH_COLON) -> DataFrame:
    """Occurrences per distinct token over all lines."""
    agg = line_tokens(lines, separator, keep=[]).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return upsert_totals(spark, agg, ["token"], "token STRING, occurrences BIGINT", out)


def _windowed(spark: SparkSession, agg: DataFrame, out: str, schema: str) -> DataFrame:
    run_to_end(agg, f"{out}/checkpoint", output_mode="append", path=f"{out}/windows")
    return spark.read.schema(schema).parquet(f"{out}/windows")


def line_window_counts(spark: SparkSession, lines: DataFrame, out: str, size: str = "10 seconds",
                       delay: str = "5 minutes") -> DataFrame:
    """Non-empty lines per tumbling event-time window, each window written
    once the watermark (largest ts minus ``delay``) passes its end."""
    agg = (
        lines.withWatermark("ts", delay)
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .groupBy(F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines")
    )
    return _windowed(spark, agg, out, "window_start TIMESTAMP, window_end TIMESTAMP, lines BIGINT")


def token_window_counts(spark: SparkSession, lines: DataFrame, out: str, size: str = "10 seconds",
                        delay: str = "5 minutes", separator: str = FULL_WIDTH_COLON) -> DataFrame:
    """Token occurrences per tumbling event-time window."""
    agg = (
        line_tokens(lines.withWatermark("ts", delay), separator, keep=["ts"])
        .groupBy(F.window("ts", size).alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "token", "occurrences")
    )
    return _windowed(spark, agg, out, "window_start TIMESTAMP, window_end TIMESTAMP, token STRING, occurrences BIGINT")
