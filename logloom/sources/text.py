"""Text files as a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.running import running_totals
from logloom.session import hadoop_path


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of all text files that land anywhere under ``folder``.

    Columns: value, file_name (the path below ``folder``), block_start (the
    place in the file where the task began to read) and landed, the time of
    the file. Each file is read once, oldest first, and never split between
    two micro-batches.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = hadoop_path(folder)[0].toUri().getPath().rstrip("/") + "/"
    # Spark writes the path as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.text(folder).select(
        "value", F.substr(path, F.instr(path, base) + F.lit(len(base))).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"), F.col("_metadata.file_modification_time").alias("landed"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line``, the number from 1 of each line in its file, to a
    micro-batch of ``text_stream``. Large files are numbered block by block."""
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    return running_totals(placed, ["file_name"], ["block_start", "place"], {}, "line").drop("place")
