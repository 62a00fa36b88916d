"""Streaming jobs over a folder of input tables.

Each ``<name>.parquet`` table stands in for a topic or a landing folder: it
is read with the file stream source (each file once, tracked in the
checkpoint), run to the end of what is available, and the job returns what
its sink holds afterwards. Outputs and checkpoints go to a fresh folder
under ``spark.checkpoint.dir`` unless ``out`` names one; running again with
the same ``out`` resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.messages import async_parse, extract_labels
from logloom.session import run_dir
from logloom.sources.tables import read_table, read_table_stream
from logloom.streaming import history, statements, stats, streams, tags
from logloom.streaming.runner import run_to_end

AS_OF = dt.date(2026, 3, 31)


def category_totals_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running quantity total and sale count per category."""
    return streams.category_totals(spark, read_table_stream(spark, root, "category_sale"),
                                   out or run_dir(spark, "category_totals"))


def category_totals_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One map of every category's latest total plus the grand total."""
    return streams.category_snapshot(spark, read_table_stream(spark, root, "category_sale"),
                                     out or run_dir(spark, "category_snapshot"))


def token_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token occurrences in text files as they land."""
    return streams.token_counts(spark, read_table_stream(spark, root, "text_lines"), out or run_dir(spark, "token_counts"))


def log_stats_upsert_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-operation statistics from log messages, upserted into a table."""
    return stats.stats_upsert(spark, read_table_stream(spark, root, "log_messages"), out or run_dir(spark, "log_stats"))


def log_stats_publish_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-operation statistics published as JSON messages."""
    return stats.stats_publish(spark, read_table_stream(spark, root, "log_messages"),
                               out or run_dir(spark, "log_stats_publish"))


def stats_messages_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish statistics messages from the log topic, then index every
    published message as a search document."""
    out = out or run_dir(spark, "stats_index")
    stats.stats_publish(spark, read_table_stream(spark, root, "log_messages"), f"{out}/publish")
    published = spark.readStream.schema(stats.PUBLISHED_SCHEMA).parquet(f"{out}/publish/topic")
    return stats.stats_index(spark, published.select("value"), f"{out}/index")


def slow_operations_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Calls and integer mean of calls above 50 ms and above 100 ms."""
    return stats.slow_operations(spark, read_table_stream(spark, root, "log_messages"), out or run_dir(spark, "slow_ops"))


def latency_bands_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every log record banded by latency and written as a text line."""
    return stats.bands_stream(spark, read_table_stream(spark, root, "log_messages"), out or run_dir(spark, "bands"))


def log_messages_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every log record landed in a day-partitioned table, exactly once."""
    return stats.archive(spark, read_table_stream(spark, root, "log_messages"), out or run_dir(spark, "archive"))


def label_route_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Metric records routed to one folder per route name."""
    return tags.route_split(spark, read_table_stream(spark, root, "label_messages"), out or run_dir(spark, "routes"))


def goods_tag_rows_stream(spark: SparkSession, root: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Tag records of metric messages appended to a search index."""
    return tags.tag_rows_index(spark, read_table_stream(spark, root, "label_messages"),
                               out or run_dir(spark, "tag_rows"), as_of)


def goods_tag_entities_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Product tag sets on the latest value of each metric."""
    return tags.tag_entities_stream(spark, read_table_stream(spark, root, "label_messages"),
                                    out or run_dir(spark, "tag_entities"))


def log_messages_async_parse_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages parsed by bounded concurrent calls, landed as files."""
    out = out or run_dir(spark, "async_parse")
    msgs = read_table_stream(spark, root, "log_messages").where(F.col("value").isNotNull())
    run_to_end(async_parse(msgs), f"{out}/checkpoint", path=f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def operation_running_stats_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every log record with its operation's visits, total and mean so far."""
    return history.running_stats(spark, read_table_stream(spark, root, "log_messages"), out or run_dir(spark, "running_stats"))


def metric_change_alerts_stream(
    spark: SparkSession, root: str, statement: str = statements.METRIC_CHANGES, out: str | None = None
) -> DataFrame:
    """The result of a SQL ``statement`` over the stream ``label_records`` and
    the table ``goods_label``; by default, metrics that moved sharply."""
    records = extract_labels(read_table_stream(spark, root, "label_messages"),
                             keep=["topic", "kafka_partition", "msg_offset", "msg_ts"])
    frames = {"label_records": records, "goods_label": read_table(spark, root, "goods_label")}
    return statements.sql_stream(spark, frames, statement, out or run_dir(spark, "metric_changes"))
