"""Repair of stream statistics that lack records which came too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.logcols import default_operation, default_time, half_even_mean, utc_hour


def hourly_statistics(records: DataFrame) -> DataFrame:
    """Visits and half-even mean time per UTC hour and operation."""
    return (
        records.where(F.col("gmt_create").isNotNull())
        .groupBy(utc_hour("gmt_create").alias("hour"), default_operation().alias("operation"))
        .agg(F.count(F.lit(1)).alias("visits"), F.sum(default_time().cast("bigint")).alias("total"))
        .select("hour", "operation", "visits", half_even_mean("total", "visits").alias("avg_time"))
    )


def faulty_hours(statistics: DataFrame, records: DataFrame) -> DataFrame:
    """The right rows of every hour in which ``statistics`` differ from the
    ``records``: with wrong figures, without an operation or with one too many.

    Hours that the records no longer have are left alone. The records are
    reduced to a row per hour and operation before anything is compared.
    """
    figures = F.struct("visits", "avg_time")
    right = hourly_statistics(records).select("hour", "operation", figures.alias("right"))
    compared = right.join(statistics.select("hour", "operation", figures.alias("stored")), ["hour", "operation"], "full")
    by_hour = compared.groupBy("hour").agg(
        F.bool_or(~F.col("right").eqNullSafe(F.col("stored"))).alias("wrong"),
        F.collect_list(F.when(F.col("right").isNotNull(), F.struct("operation", "right.*"))).alias("rows"))
    return by_hour.where("wrong").select("hour", F.inline("rows"))


def repaired(statistics: DataFrame, corrections: DataFrame) -> DataFrame:
    """``statistics`` with the hours in ``corrections`` replaced."""
    hours = corrections.select("hour").distinct()
    return statistics.join(hours, "hour", "left_anti").unionByName(corrections)
