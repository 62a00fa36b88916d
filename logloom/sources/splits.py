"""Ranges of a column that cut a table into parts of similar size, though few
values may have most of the rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINER = 8  # ranges that are counted, for each split that is wanted


class Split(NamedTuple):
    """Rows with lower <= value < upper; None is no limit. Split 0 has the
    rows without a value."""

    split: int
    lower: int | None
    upper: int | None
    rows: int


def _edges(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """Values that cut ``rows`` into at least ``ranges`` parts. A value with
    more rows than such a part has a part of its own."""
    shares = [i / ranges for i in range(1, ranges)]
    quantiles = rows.agg(F.percentile_approx(column, shares, 100 * ranges)).first()[0] or []
    busy = {a for a, b in zip(quantiles, quantiles[1:]) if a == b}
    return sorted({*quantiles, *(value + 1 for value in busy)})


def plan_splits(rows: DataFrame, column: str, splits: int = 16) -> list[Split]:
    """Cut ``rows`` by the integer ``column`` into at most ``splits`` ranges
    without empty ones, and a split 0 for null.

    A split has at most twice its fair share of the rows unless all of them
    have the same value. Rows are first counted per value, then in finer
    ranges, and only the counts of these come to the driver.
    """
    values = rows.groupBy(F.col(column).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    edges = _edges(rows, column, FINER * splits)
    part = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda edge: edge <= F.col("value"))) if edges else F.lit(0)
    counts = dict(values.groupBy(F.when(F.col("value").isNotNull(), part)).agg(F.sum("rows")).collect())
    planned = [Split(0, None, None, counts.pop(None, 0))]
    share = -(-sum(counts.values()) // splits)
    lower, held = None, 0
    for part, more in sorted(counts.items()):
        start = edges[part - 1] if part else None
        if held and (held >= share or held + more > 2 * share):
            planned.append(Split(len(planned), lower, start, held))
            lower, held = start, 0
        held += more
    return [*planned, Split(len(planned), lower, None, held)] if held else planned


def split_predicates(column: str, splits: list[Split]) -> list[str]:
    """A condition for each of ``splits``, as a database reads them."""
    def condition(split: Split) -> str:
        limits = [f"{column} {sign} {value}" for sign, value in ((">=", split.lower), ("<", split.upper)) if value is not None]
        return " AND ".join(limits) or f"{column} IS {'NOT ' if split.split else ''}NULL"

    return [condition(split) for split in splits]
