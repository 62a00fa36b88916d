"""Topics as frames of messages, in the columns that the message operators take.

Needs Spark's Kafka connector (``spark-sql-kafka-0-10``) on the class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_messages(records: DataFrame) -> DataFrame:
    """Rename the columns of Kafka records and decode key and value as text."""
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def topic_stream(
    spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest", options: dict[str, str] | None = None
) -> DataFrame:
    """Stream the messages of ``topics``. ``starting`` counts only for a new
    checkpoint; a resumed query goes on where it stopped."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "subscribe", ",".join(topics)).option("startingOffsets", starting)
    return as_messages(reader.options(**(options or {})).load())
