"""Start a streaming query and, for finite replays, run it to the end of
its input (``availableNow``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    file_format: str = "parquet",
    partition_by: list[str] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``sink`` (a ``foreachBatch`` function) or into
    files at ``path``. With ``available_now`` the query processes what is
    available and stops; otherwise it keeps running."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    writer = writer.format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def run_to_end(stream: DataFrame, checkpoint: str, **kwargs) -> None:
    q = start(stream, checkpoint, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
