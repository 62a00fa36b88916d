"""Column expressions for access-log records: defaults, latency bands,
exact rounding and UTC calendar units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation name given to log rows that carry none ("empty operation").
EMPTY_OPERATION = "空操作"

# Time given to a missing duration when banding (statistics use 0 instead).
BAND_MISSING_TIME = 99999

# Latency band limits in ms: green below 100, yellow (100, 500],
# red (500, 10000], exception above 10000. Exactly 100 is in no band.
GREEN_BELOW = 100
YELLOW_MAX = 500
RED_MAX = 10000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_operation(c: str | Column = "operation") -> Column:
    """Null operation -> '空操作'; empty or blank text stays as it is."""
    return F.coalesce(_col(c), F.lit(EMPTY_OPERATION))


def default_time(c: str | Column = "time", missing: int = 0) -> Column:
    return F.coalesce(_col(c), F.lit(missing))


def latency_band(
    t: str | Column = "time",
    green_below: int = GREEN_BELOW,
    yellow_max: int = YELLOW_MAX,
    red_max: int = RED_MAX,
) -> Column:
    """Band of a duration; null where the duration falls in no band."""
    t = _col(t)
    return (
        F.when(t < green_below, F.lit("green"))
        .when((t > green_below) & (t <= yellow_max), F.lit("yellow"))
        .when((t > yellow_max) & (t <= red_max), F.lit("red"))
        .when(t > red_max, F.lit("exception"))
    )


def half_even_mean(total: str | Column, count: str | Column, places: int = 4) -> Column:
    """Exact mean ``total / count`` rounded half-even to ``places`` decimals.

    The sum is cast to DECIMAL(19,0) so that the quotient keeps 19 fraction
    digits before the single half-even rounding; a double division would
    round twice and miss exact ties.
    """
    exact = _col(total).cast("decimal(19,0)") / _col(count).cast("decimal(19,0)")
    return F.when(_col(count) > 0, F.bround(exact, places).cast("double"))


def trunc_div(total: str | Column, count: str | Column) -> Column:
    """Integer quotient truncated toward zero (SQL AVG of an integer)."""
    total, count = _col(total).cast("bigint"), _col(count).cast("bigint")
    return F.when(count != 0, F.call_function("div", total, count))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3600)
