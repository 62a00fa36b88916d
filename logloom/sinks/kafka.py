"""Messages (key, value) written to a topic. Needs Spark's Kafka connector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def topic_sink(servers: str, topic: str, options: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that sends each batch's (key, value) rows.

    Delivery is at-least-once: a batch that is run again is sent again.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        writer = batch.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
        writer.option("topic", topic).options(**(options or {})).save()

    return send
