"""Streaming access-log jobs over a topic of JSON-array messages: running
statistics upserted into a table or published as messages, slow-call
counts, banded text lines, hourly windows, an archive and a search index.

Every job keeps its checkpoint under ``out``; running it again resumes from
the committed offsets and state instead of starting over.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.logcols import (
    BAND_MISSING_TIME,
    default_operation,
    default_time,
    half_even_mean,
    latency_band,
    trunc_div,
    utc_day,
)
from logloom.operators.messages import quarantine, unpack_log_messages
from logloom.sinks import table
from logloom.sinks.index import FolderIndex
from logloom.streaming.runner import run_to_end, start

log = logging.getLogger("logloom.stream_stats")

STATS_SCHEMA = "operation STRING, sum_count BIGINT, avg_time DOUBLE, version INT, _total BIGINT"


def quarantine_stream(messages: DataFrame, out: str) -> None:
    """Land unreadable messages with their coordinates and raw text."""
    run_to_end(quarantine(messages), f"{out}/quarantine_checkpoint", path=f"{out}/quarantine")


def _operation_aggregate(messages: DataFrame) -> DataFrame:
    records = unpack_log_messages(messages)
    return records.groupBy(default_operation().alias("operation")).agg(
        F.count(F.lit(1)).alias("sum_count"),
        F.sum(default_time().cast("bigint")).alias("_total"),
    )


def operation_statistics(totals: DataFrame) -> DataFrame:
    """Visits and half-even mean from the running totals of an operation."""
    return totals.select("operation", "sum_count", half_even_mean("_total", "sum_count").alias("avg_time"))


def statistics_messages(totals: DataFrame) -> DataFrame:
    """Running totals as JSON messages ``{f0: operation, f1: count, f2: mean}``
    keyed by operation."""
    return operation_statistics(totals).select(
        F.col("operation").alias("key"),
        F.to_json(F.struct(F.col("operation").alias("f0"), F.col("sum_count").alias("f1"), F.col("avg_time").alias("f2"))).alias("value"))


def stats_to(messages: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], as_messages: bool = False,
             available_now: bool = False) -> StreamingQuery:
    """Send the changed statistics of every micro-batch to ``sink``: a topic
    (``as_messages``) or a database table."""
    shape = statistics_messages if as_messages else operation_statistics
    return start(_operation_aggregate(messages), checkpoint, output_mode="update",
                 sink=lambda batch, batch_id: sink(shape(batch), batch_id), available_now=available_now)


def stats_upsert(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Visits and half-even mean per operation, upserted into a statistics
    table after every micro-batch; ``version`` starts at 1 and grows by one
    for each batch that changed the row.

    Each batch's version of the table is derived from the previous version
    only, so a replayed batch rewrites identical content (table and version
    unchanged) and an older total never overwrites a newer one."""
    quarantine_stream(messages, out)
    path = f"{out}/statistics"

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = table.read_version(batch.sparkSession, path, STATS_SCHEMA, before=batch_id)
        upd = batch.select("operation", "sum_count", half_even_mean("_total", "sum_count").alias("avg_time"), "_total")
        merged = (
            old.alias("o").join(upd.alias("u"), "operation", "full_outer")
            .select(
                "operation",
                F.coalesce("u.sum_count", "o.sum_count").alias("sum_count"),
                F.coalesce("u.avg_time", "o.avg_time").alias("avg_time"),
                F.when(F.col("u.sum_count").isNull(), F.col("o.version"))
                .otherwise(F.coalesce(F.col("o.version"), F.lit(0)) + 1).cast("int").alias("version"),
                F.coalesce("u._total", "o._total").alias("_total"),
            )
        )
        table.write_version(merged, path, batch_id)

    run_to_end(_operation_aggregate(messages), f"{out}/checkpoint", output_mode="update", sink=merge)
    return table.read_version(spark, path, STATS_SCHEMA).drop("_total")


def stats_publish(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Publish each micro-batch's changed statistics as JSON messages and
    return the last message per operation."""
    quarantine_stream(messages, out)
    topic = f"{out}/topic"

    def publish(batch: DataFrame, batch_id: int) -> None:
        statistics_messages(batch).write.mode("overwrite").parquet(f"{topic}/batch_id={batch_id}")

    run_to_end(_operation_aggregate(messages), f"{out}/checkpoint", output_mode="update", sink=publish)
    return published_messages(spark, topic)


PUBLISHED_SCHEMA = "key STRING, value STRING, batch_id BIGINT"
MESSAGE_FIELDS = "f0 STRING, f1 BIGINT, f2 DOUBLE"


def published_messages(spark: SparkSession, topic: str) -> DataFrame:
    """The latest published message per operation, decoded."""
    msgs = spark.read.schema(PUBLISHED_SCHEMA).parquet(topic)
    latest = msgs.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    return latest.select(F.from_json("value", MESSAGE_FIELDS).alias("m")).select("m.f0", "m.f1", "m.f2")


def stats_documents(stats_messages: DataFrame) -> DataFrame:
    """Decode statistics messages into documents (operation, sumVisit,
    avgTime); rows that are not JSON objects are dropped."""
    parsed = stats_messages.select(
        "value", F.from_json("value", MESSAGE_FIELDS + ", _corrupt_record STRING").alias("m"))
    readable = parsed.where(F.col("m").isNotNull() & F.col("m._corrupt_record").isNull() & F.col("value").rlike(r"^\s*\{"))
    return readable.select(F.col("m.f0").alias("operation"), F.col("m.f1").alias("sumVisit"),
                           F.col("m.f2").alias("avgTime"))


DOCUMENT_SCHEMA = "operation STRING, sumVisit BIGINT, avgTime DOUBLE"


def stats_index(spark: SparkSession, stats_messages: DataFrame, out: str) -> DataFrame:
    """Append one search document per readable statistics message, in bulk
    per micro-batch (at-least-once: documents carry no id)."""
    index = FolderIndex(f"{out}/index")

    def send(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        docs = stats_documents(batch)
        index.append(docs)
        rejected = batch.count() - docs.count()
        if rejected:
            log.info("stats index batch %d: %d unreadable messages rejected", batch_id, rejected)
        batch.unpersist()

    run_to_end(stats_messages, f"{out}/checkpoint", sink=send)
    return index.read(spark, DOCUMENT_SCHEMA)


SLOW_SCHEMA = "threshold INT, operation STRING, calls BIGINT, _total BIGINT"


def slow_operations(spark: SparkSession, messages: DataFrame, out: str, thresholds: tuple[int, ...] = (50, 100)) -> DataFrame:
    """Calls and integer mean of calls slower than each threshold, per
    operation, as one merged feed of additions and updates."""
    records = unpack_log_messages(messages).select(
        default_operation().alias("operation"), default_time().cast("bigint").alias("t"))
    feeds = [
        records.where(F.col("t") > th).groupBy("operation").agg(
            F.count(F.lit(1)).alias("calls"), F.sum("t").alias("_total")
        ).select(F.lit(th).cast("int").alias("threshold"), "operation", "calls", "_total")
        for th in thresholds
    ]
    merged = feeds[0]
    for f in feeds[1:]:
        merged = merged.unionByName(f)
    path = f"{out}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = table.read_version(batch.sparkSession, path, SLOW_SCHEMA, before=batch_id)
        kept = old.join(batch, ["threshold", "operation"], "left_anti")
        table.write_version(kept.unionByName(batch.select(*old.columns)), path, batch_id)

    run_to_end(merged, f"{out}/checkpoint", output_mode="update", sink=merge)
    return table.read_version(spark, path, SLOW_SCHEMA).select(
        "threshold", "operation", "calls", trunc_div("_total", "calls").cast("int").alias("avg_time"))


BANDS_SCHEMA = "operation STRING, time INT, type INT, band STRING"


def banded_lines(records: DataFrame) -> DataFrame:
    t = default_time("time", BAND_MISSING_TIME)
    return (records.select("operation", t.alias("time"), "type").withColumn("band", latency_band("time"))
            .where(F.col("band").isNotNull()))


def as_tuple_text(df: DataFrame) -> DataFrame:
    """'(a,b,c,d)' per row, nulls written as 'null'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
    return df.select(F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias("value"))


def bands_stream(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Band every record by latency and write each as a text line
    '(operation,time,type,band)'; the banded rows are kept as a table too."""
    banded = banded_lines(unpack_log_messages(messages))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        saved = batch.sparkSession.read.schema(BANDS_SCHEMA).parquet(f"{out}/rows/batch_id={batch_id}")
        as_tuple_text(saved).write.mode("overwrite").text(f"{out}/lines/batch_id={batch_id}")

    run_to_end(banded, f"{out}/checkpoint", sink=write)
    return spark.read.schema(BANDS_SCHEMA).parquet(f"{out}/rows").select("operation", "time", "type", "band")


HOURLY_SCHEMA = "hour TIMESTAMP, operation STRING, visits BIGINT, _total BIGINT"


def hourly_stats(spark: SparkSession, messages: DataFrame, out: str, delay: str = "3 hours") -> DataFrame:
    """Visits and half-even mean per operation and UTC hour of gmt_create;
    each hour is appended once the watermark passes its end."""
    records = unpack_log_messages(messages).where(F.col("gmt_create").isNotNull())
    agg = (
        records.withWatermark("gmt_create", delay)
        .groupBy(F.window("gmt_create", "1 hour").alias("w"), default_operation().alias("operation"))
        .agg(F.count(F.lit(1)).alias("visits"), F.sum(default_time().cast("bigint")).alias("_total"))
        .select(F.col("w.start").alias("hour"), "operation", "visits", "_total")
    )
    run_to_end(agg, f"{out}/checkpoint", path=f"{out}/hours")
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/hours").select(
        "hour", "operation", "visits", half_even_mean("_total", "visits").alias("avg_time"))


ARCHIVE_COLUMNS = ["topic", "kafka_partition", "msg_offset", "pos", "id", "user_id", "operation", "time",
                   "gmt_create", "type", "day"]
ARCHIVE_SCHEMA = (
    "topic STRING, kafka_partition INT, msg_offset BIGINT, pos INT, id BIGINT, user_id BIGINT, operation STRING, "
    "time INT, gmt_create TIMESTAMP, type INT, day DATE"
)


def archive(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Land every record in a table partitioned by UTC day of gmt_create.
    The file sink commits each micro-batch with the checkpoint, so restarts
    neither duplicate nor lose records."""
    quarantine_stream(messages, out)
    records = unpack_log_messages(messages).withColumn("day", utc_day("gmt_create")).select(*ARCHIVE_COLUMNS)
    run_to_end(records, f"{out}/checkpoint", path=f"{out}/archive", partition_by=["day"])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive").select(*ARCHIVE_COLUMNS)
