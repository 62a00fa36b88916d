"""Access-log statistics: defaults, per-operation statistics, latency bands,
calendars, recency and approximate distinct counts and quantiles.

All functions take and return DataFrames with the ``sys_log`` columns they
name; none collects data to the driver except the one-row range probes of
``operation_daily_stats`` and ``running_operation_stats``.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.days import on_days
from logloom.functions.logcols import (
    BAND_MISSING_TIME,
    default_operation,
    default_time,
    half_even_mean,
    latency_band,
    trunc_div,
    utc_day,
    utc_hour,
)
from logloom.operators.running import DEFAULT_BLOCK_ROWS, running_totals

# Relative standard deviation asked of HyperLogLog++ for approximate distinct
# counts; about 1%, so a 5% error bound holds with a wide margin.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def default_log_fields(log: DataFrame) -> DataFrame:
    """Name missing operations '空操作' and zero missing durations."""
    return log.select(
        "id",
        default_operation("operation").alias("operation"),
        default_time("time").alias("time"),
        "type",
    )


def operation_stats(log: DataFrame) -> DataFrame:
    """Visit count and half-even mean duration (4 places) per operation,
    after the null defaults. Sums and counts are 64-bit."""
    return (
        log.select(default_operation().alias("operation"), default_time().cast("bigint").alias("t"))
        .groupBy("operation")
        .agg(F.count(F.lit(1)).alias("sum_count"), F.sum("t").alias("_total"))
        .select("operation", "sum_count", half_even_mean("_total", "sum_count").alias("avg_time"))
    )


def operation_totals(log: DataFrame) -> DataFrame:
    """Summed duration and row count per named operation (nulls dropped)."""
    return (
        log.where(F.col("operation").isNotNull())
        .groupBy("operation")
        .agg(F.sum(default_time().cast("bigint")).alias("total_time"), F.count(F.lit(1)).alias("visit_count"))
    )


def operation_int_avg(log: DataFrame) -> DataFrame:
    """SQL-style integer mean (truncated toward zero) and count per named operation."""
    return (
        operation_totals(log)
        .select("operation", trunc_div("total_time", "visit_count").cast("int").alias("avg_time"), "visit_count")
    )


def latency_bands(log: DataFrame) -> DataFrame:
    """Band every row by duration; a missing duration becomes 99999 first.
    Rows in no band (exactly 100 ms) are dropped."""
    t = default_time("time", BAND_MISSING_TIME)
    return (
        log.select("id", "operation", t.alias("time"), "type")
        .withColumn("band", latency_band("time"))
        .where(F.col("band").isNotNull())
    )


def operation_band_counts(log: DataFrame) -> DataFrame:
    """Hourly count of rows per operation and latency band (null time = 0)."""
    return (
        log.where(F.col("gmt_create").isNotNull())
        .select(
            utc_hour("gmt_create").alias("hour"),
            default_operation().alias("operation"),
            latency_band(default_time()).alias("band"),
        )
        .where(F.col("band").isNotNull())
        .groupBy("hour", "operation", "band")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _date_list(start: dt.date, end: dt.date):
    if start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))


def operation_daily_stats(
    log: DataFrame, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Visits and mean duration per operation and UTC day, dense over the
    closed day range: days without calls get visits 0 and a null mean.

    The range defaults to the first and last day present; only that one-row
    range probe reaches the driver.
    """
    if start_date is not None and end_date is not None:
        log = log.where(on_days("gmt_create", start_date, end_date))
    rows = log.where(F.col("gmt_create").isNotNull()).select(
        utc_day("gmt_create").alias("day"),
        default_operation().alias("operation"),
        default_time().cast("bigint").alias("t"),
    )
    if start_date is None or end_date is None:
        probe = rows.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        start_date = start_date or probe["lo"]
        end_date = end_date or probe["hi"]
        if start_date is None or end_date is None:
            return rows.select("day", "operation", F.lit(0).cast("bigint").alias("visits"),
                               F.lit(None).cast("double").alias("avg_time")).where(F.lit(False))
    rows = rows.where(F.col("day").between(F.lit(start_date), F.lit(end_date)))
    daily = rows.groupBy("day", "operation").agg(F.count(F.lit(1)).alias("visits"), F.sum("t").alias("total"))
    grid = (
        rows.select("operation").distinct()
        .select(F.explode(_date_list(start_date, end_date)).alias("day"), "operation")
    )
    return (
        grid.join(daily, ["day", "operation"], "left")
        .select(
            "day",
            "operation",
            F.coalesce("visits", F.lit(0)).alias("visits"),
            half_even_mean("total", "visits").alias("avg_time"),
        )
    )


def user_daily_calendar(log: DataFrame, as_of: dt.date, n_days: int = 7) -> DataFrame:
    """Calls per user for each of the ``n_days`` UTC days ending with ``as_of``,
    zero on quiet days; every non-null user gets every day."""
    start = as_of - dt.timedelta(days=n_days - 1)
    days = _date_list(start, as_of) if n_days > 0 else F.array().cast("array<date>")
    counts = (
        log.where(F.col("user_id").isNotNull() & on_days("gmt_create", start, as_of))
        .select("user_id", utc_day("gmt_create").alias("day"))
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    users = log.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    grid = users.select("user_id", F.explode(days).alias("day"))
    return grid.join(counts, ["user_id", "day"], "left").select(
        "user_id", "day", F.coalesce("calls", F.lit(0)).alias("calls")
    )


def _units(seconds):
    d = F.floor(seconds / 86400)
    h = F.floor(seconds % 86400 / 3600)
    m = F.floor(seconds % 3600 / 60)
    s = seconds % 60
    return d, h, m, s


def user_recency_report(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Time since each user's latest row at or before ``as_of``, with the
    largest non-zero unit ('3天前') and every non-zero unit ('3天5分前')."""
    as_of_col = F.lit(as_of).cast("timestamp")
    last = (
        log.where(F.col("user_id").isNotNull() & F.col("gmt_create").isNotNull() & (F.col("gmt_create") <= as_of_col))
        .groupBy("user_id")
        .agg(F.max("gmt_create").alias("last_seen"))
        .withColumn("age_seconds", F.floor((F.unix_micros(as_of_col) - F.unix_micros("last_seen")) / 1_000_000).cast("bigint"))
    )
    d, h, m, s = _units(F.col("age_seconds"))
    # Unit words: day 天, hour 小时, minute 分, second 秒; 前 means "ago".
    largest = (
        F.when(d > 0, F.concat(d.cast("string"), F.lit("天前")))
        .when(h > 0, F.concat(h.cast("string"), F.lit("小时前")))
        .when(m > 0, F.concat(m.cast("string"), F.lit("分前")))
        .when(s > 0, F.concat(s.cast("string"), F.lit("秒前")))
        .otherwise(F.lit("前"))
    )
    full = F.concat_ws(
        "",
        F.when(d > 0, F.concat(d.cast("string"), F.lit("天"))),
        F.when(h > 0, F.concat(h.cast("string"), F.lit("小时"))),
        F.when(m > 0, F.concat(m.cast("string"), F.lit("分"))),
        F.when(s > 0, F.concat(s.cast("string"), F.lit("秒"))),
        F.lit("前"),
    )
    return last.select("user_id", "last_seen", "age_seconds", largest.alias("age_text"), full.alias("age_text_full"))


def operation_distinct_users_approx(log: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Exact calls and HyperLogLog++ distinct users per operation."""
    return (
        log.groupBy(default_operation().alias("operation"))
        .agg(F.count(F.lit(1)).alias("calls"), F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def daily_active_users_approx(log: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct users per UTC day."""
    return (
        log.where(F.col("gmt_create").isNotNull())
        .groupBy(utc_day("gmt_create").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


def operation_time_quantiles_approx(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 of the defaulted duration per operation."""
    q = F.percentile_approx(default_time(), [0.5, 0.95, 0.99], accuracy)
    return (
        log.groupBy(default_operation().alias("operation"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("operation", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def running_operation_stats(log: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Running count, total and half-even mean per operation in id order,
    one row per log row (the history a per-record reduce emits)."""
    rows = log.select("id", default_operation().alias("operation"), default_time().alias("time"))
    out = running_totals(rows, ["operation"], ["id"], {"running_total": F.col("time")}, "running_count", block_rows)
    return out.select(
        "id", "operation", "running_count", "running_total",
        half_even_mean("running_total", "running_count").alias("running_avg"),
    )


def slowest_calls(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest calls per UTC day and operation; equal times go by id.

    The filter on the position lets Spark keep only ``k`` rows per group in
    each task before the shuffle, so a busy operation stays small.
    """
    longest = Window.partitionBy("day", "operation").orderBy(F.desc("time"), "id")
    return (
        log.where(F.col("gmt_create").isNotNull())
        .select(utc_day("gmt_create").alias("day"), default_operation().alias("operation"), "id",
                default_time().alias("time"), "user_id", "username", "method", "params", "gmt_create")
        .withColumn("position", F.row_number().over(longest))
        .where(F.col("position") <= k)
        .select("day", "operation", "position", "id", "time", "user_id", "username", "method", "params", "gmt_create")
    )


def user_sessions(log: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessions of each user: calls that follow one another within ``gap``.

    Calls in one time slot as wide as the gap always share a session. They
    are summed up map-side first, so a busy user counts by slots, not by calls.
    """
    width = gap // dt.timedelta(microseconds=1)
    at = F.unix_micros("gmt_create")
    slots = (
        log.where(F.col("user_id").isNotNull() & F.col("gmt_create").isNotNull())
        .groupBy("user_id", (at - F.pmod(at, F.lit(max(width, 1)))).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("calls"))
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True))
    return (
        slots.withColumn("begins", begins.cast("bigint"))
        .withColumn("session", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("calls").alias("calls"))
        .select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                "calls", F.expr("(last - first) div 1000000").alias("duration_seconds"))
    )


def latency_alerts(log: DataFrame, factor: float = 2, days: int = 7, min_calls: int = 5) -> DataFrame:
    """Hours in which an operation's mean time is over ``factor`` times its
    mean over the ``days`` times 24 hours before.

    The log is reduced to one row per operation and hour; the baseline is a
    window over those. Means are compared as exact fractions.
    """
    hourly = (
        log.where(F.col("gmt_create").isNotNull())
        .groupBy(default_operation().alias("operation"), F.expr("unix_seconds(gmt_create) - pmod(unix_seconds(gmt_create), 3600)").alias("start"))
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(default_time().cast("bigint")).alias("total"))
    )
    before = Window.partitionBy("operation").orderBy("start").rangeBetween(-days * 24 * 3600, -1)
    limit = Fraction(str(factor))
    exact = lambda total, count, by: F.col(total).cast("decimal(19,0)") * F.col(count).cast("decimal(13,0)") * F.lit(by).cast("decimal(9,0)")
    return (
        hourly.withColumn("baseline_calls", F.sum("calls").over(before))
        .withColumn("baseline_total", F.sum("total").over(before))
        .where((F.col("calls") >= min_calls) & (F.col("baseline_calls") > 0)
               & (exact("total", "baseline_calls", limit.denominator) > exact("baseline_total", "calls", limit.numerator)))
        .select(F.timestamp_seconds("start").alias("hour"), "operation", "calls", half_even_mean("total", "calls").alias("avg_time"),
                "baseline_calls", half_even_mean("baseline_total", "baseline_calls").alias("baseline_avg"))
    )


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day, how many were active on every
    later day up to the last one of the log.

    A user is reduced to the set of their active days before the only large
    shuffle, so a busy user is no larger than a quiet one.
    """
    users = (
        log.where(F.col("user_id").isNotNull() & F.col("gmt_create").isNotNull())
        .groupBy("user_id").agg(F.collect_set(F.unix_date(utc_day("gmt_create"))).alias("days"))
    )
    first = F.array_min("days")
    active = users.select(first.alias("first"), F.explode("days").alias("day")).groupBy("first", "day").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.groupBy("first").agg(F.max("day").alias("last"), F.map_from_entries(F.collect_list(F.struct("day", "active"))).alias("active"))
    # One row per day of the log is left: few enough for a window over all.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    on = lambda day: F.coalesce(F.try_element_at("active", day), F.lit(0))
    return (
        cohorts.select("first", "active", F.explode(F.sequence("first", "last")).alias("day"))
        .select(F.date_from_unix_date("first").alias("cohort"), (F.col("day") - F.col("first")).alias("day_no"),
                on(F.col("first")).alias("users"), on(F.col("day")).alias("active"))
        .select("*", half_even_mean("active", "users").alias("retention"))
    )
