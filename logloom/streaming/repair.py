"""Hourly statistics of a stream, corrected from the archive of its records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from logloom.operators.repairs import faulty_hours, repaired
from logloom.sinks import table

log = logging.getLogger("logloom.repair")


def repair_statistics(statistics: DataFrame, archive: DataFrame, out: str) -> DataFrame:
    """``statistics`` with every hour that the ``archive`` contradicts replaced.

    Each run keeps the hours it corrected, which are its report, as a new
    version of the table ``out``/corrections.
    """
    spark = statistics.sparkSession
    path, schema = f"{out}/corrections", "hour TIMESTAMP, operation STRING, visits BIGINT, avg_time DOUBLE"
    version = max(table.versions(path), default=-1) + 1
    table.write_version(faulty_hours(statistics, archive), path, version)
    corrections = table.read_version(spark, path, schema)
    log.info("%d hours corrected in %s", corrections.select("hour").distinct().count(), path)
    return repaired(statistics, corrections)
