"""Running statistics of a stream: every record with its operation's totals
up to and including it.

A micro-batch continues from the totals that the one before it left. Both the
rows and the totals are stored under the number of the batch, so a batch that
runs again after a failure writes the same rows in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.logcols import default_operation, default_time, half_even_mean
from logloom.operators.messages import unpack_log_messages
from logloom.operators.running import running_totals
from logloom.sinks import table
from logloom.streaming.runner import run_to_end

TOTALS = "operation STRING, count BIGINT, total BIGINT"
HISTORY = ("topic STRING, kafka_partition INT, msg_offset BIGINT, pos INT, operation STRING, time INT, "
           "running_count BIGINT, running_total BIGINT, running_avg DOUBLE")


def continued(records: DataFrame, totals: DataFrame) -> DataFrame:
    """Running count, total and mean for ``records`` (topic, kafka_partition,
    msg_offset, pos, sent in microseconds, operation, time), on top of the
    ``totals`` of earlier ones.

    An operation's records are spread over blocks of time, so a busy one
    doesn't end up in one task.
    """
    order = ["sent", "kafka_partition", "msg_offset", "topic", "pos"]
    rows = running_totals(records, ["operation"], order, {"running_total": F.col("time")}, "running_count")
    before = totals.select("operation", F.col("count").alias("count_before"), F.col("total").alias("total_before"))
    add = lambda now, earlier: F.col(now) + F.coalesce(earlier, F.lit(0))
    rows = rows.join(before, "operation", "left").withColumns({
        "running_count": add("running_count", "count_before"), "running_total": add("running_total", "total_before")})
    return rows.withColumn("running_avg", half_even_mean("running_total", "running_count")).select(
        *[c.split()[0] for c in HISTORY.split(", ")])


def running_stats(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """One row per access-log record of the stream ``messages``, appended once.

    Records of a micro-batch are taken by the time their message was sent,
    then partition, offset and topic; micro-batches follow each other as the
    source delivers them. ``out`` keeps the rows, the totals and the
    checkpoint; running again with it goes on from there.
    """
    records = unpack_log_messages(messages, keep=["topic", "kafka_partition", "msg_offset", "msg_ts"]).select(
        "topic", "kafka_partition", "msg_offset", "pos", F.unix_micros("msg_ts").alias("sent"),
        default_operation().alias("operation"), default_time().alias("time"))

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        before = table.read_version(session, f"{out}/totals", TOTALS, before=batch_id)
        table.write_version(continued(batch, before), f"{out}/rows", batch_id)
        added = batch.groupBy("operation").agg(F.count(F.lit(1)).alias("count"), F.sum(F.col("time").cast("long")).alias("total"))
        totals = before.unionByName(added).groupBy("operation").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        table.write_version(totals, f"{out}/totals", batch_id)
        batch.unpersist()

    run_to_end(records, f"{out}/checkpoint", sink=append)
    return table.read_all(spark, f"{out}/rows", HISTORY)
