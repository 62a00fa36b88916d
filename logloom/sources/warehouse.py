"""Warehouse reads: one day partition with selected columns, or rows chosen
by a predicate whose macros are resolved against an as-of date.

Both build plain literal filters, so a table stored as
``the_date_cd=<yyyyMMdd>/`` folders is pruned to the matching partition and a
flat Parquet table skips row groups by their statistics. The partition
column is declared as a string, so it is never reinterpreted as a number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.macros import resolve_predicate


def partition_scan(table: DataFrame, columns: list[str], partition_col: str, value: str) -> DataFrame:
    return table.where(F.col(partition_col) == F.lit(value)).select(*columns)


def macro_load(table: DataFrame, predicate: str, as_of: dt.date) -> DataFrame:
    return table.where(F.expr(resolve_predicate(predicate, as_of)))
