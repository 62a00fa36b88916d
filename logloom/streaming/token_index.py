"""An index of the tokens in text files: which files have one, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sinks import table
from logloom.sources.text import numbered_lines, text_stream
from logloom.streaming.runner import run_to_end
from logloom.streaming.streams import FULL_WIDTH_COLON, line_tokens

INDEX = "token STRING, file_name STRING, occurrences BIGINT, first_line BIGINT"


def token_file_index(spark: SparkSession, folder: str, out: str, separator: str = FULL_WIDTH_COLON,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Index the text files that have landed in ``folder`` since the last run
    with the same ``out``; return the whole index.

    One row per token and file: how often the token stands in the file, and
    the number of the first line that has it. A file arrives in one
    micro-batch, so the rows of earlier files never change.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tokens = line_tokens(numbered_lines(batch), separator, keep=["file_name", "line"])
        rows = tokens.groupBy("token", "file_name").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line").alias("first_line"))
        table.write_version(rows, f"{out}/index", batch_id)
        batch.unpersist()

    run_to_end(text_stream(spark, folder, max_files_per_trigger), f"{out}/checkpoint", sink=add)
    return table.read_all(spark, f"{out}/index", INDEX)
