import datetime as dt

from logloom.operators import logs

LOG_DDL = "id BIGINT, user_id BIGINT, operation STRING, time INT, gmt_create TIMESTAMP, type INT"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_operation_stats_defaults_and_half_even(spark):
    df = _log(spark, [(1, 1, "a", 10, None, 0), (2, 1, "a", None, None, 0), (3, None, None, 5, None, None)])
    got = {r.operation: (r.sum_count, r.avg_time) for r in logs.operation_stats(df).collect()}
    assert got == {"a": (2, 5.0), "空操作": (1, 5.0)}


def test_half_even_on_exact_ties(spark):
    ones = [(i, 1, "x", 1 if i == 0 else 0, None, 0) for i in range(32)]
    threes = [(100 + i, 1, "y", 3 if i == 0 else 0, None, 0) for i in range(32)]
    got = {r.operation: r.avg_time for r in logs.operation_stats(_log(spark, ones + threes)).collect()}
    assert got == {"x": 0.0312, "y": 0.0938}


def test_int_avg_truncates_toward_zero_and_drops_null_operation(spark):
    df = _log(spark, [(1, 1, "a", -3, None, 0), (2, 1, "a", -4, None, 0), (3, 1, None, 9, None, 0)])
    assert [tuple(r) for r in logs.operation_int_avg(df).collect()] == [("a", -3, 2)]


def test_running_stats_history(spark):
    df = _log(spark, [(1, 1, "a", 10, None, 0), (2, 1, "a", 20, None, 0), (3, 1, "a", 1, None, 0), (4, 1, "b", None, None, 0)])
    got = sorted(tuple(r) for r in logs.running_operation_stats(df, block_rows=1).collect())
    assert got == [(1, "a", 1, 10, 10.0), (2, "a", 2, 30, 15.0), (3, "a", 3, 31, 10.3333), (4, "b", 1, 0, 0.0)]


def test_latency_bands_boundaries(spark):
    times = [99, 100, 101, 500, 501, 10000, 10001, None, -5]
    df = _log(spark, [(i, 1, "op", t, None, 0) for i, t in enumerate(times)])
    got = {r.id: (r.time, r.band) for r in logs.latency_bands(df).collect()}
    assert got == {0: (99, "green"), 2: (101, "yellow"), 3: (500, "yellow"), 4: (501, "red"),
                   5: (10000, "red"), 6: (10001, "exception"), 7: (99999, "exception"), 8: (-5, "green")}


def test_daily_stats_dense_and_ranges(spark):
    t = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    df = _log(spark, [(1, 1, "a", 10, t, 0), (2, 1, "b", 4, t + dt.timedelta(days=2), 0)])
    out = logs.operation_daily_stats(df).collect()
    assert len(out) == 2 * 3
    assert logs.operation_daily_stats(df, dt.date(2026, 3, 5), dt.date(2026, 3, 4)).count() == 0
    same_day = logs.operation_daily_stats(df, dt.date(2026, 3, 2), dt.date(2026, 3, 2)).collect()
    assert {(r.operation, r.visits) for r in same_day} == {("a", 1)}


def test_recency_texts(spark):
    as_of = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    seen = as_of - dt.timedelta(days=3, minutes=5)
    df = _log(spark, [(1, 7, "a", 1, seen, 0), (2, 8, "a", 1, as_of, 0), (3, 9, "a", 1, as_of + dt.timedelta(seconds=1), 0)])
    got = {r.user_id: (r.age_seconds, r.age_text, r.age_text_full) for r in logs.user_recency_report(df, as_of).collect()}
    assert got == {7: (3 * 86400 + 300, "3天前", "3天5分前"), 8: (0, "前", "前")}


def test_user_calendar_zero_days(spark):
    df = _log(spark, [(1, 7, "a", 1, dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc), 0)])
    assert logs.user_daily_calendar(df, dt.date(2026, 3, 31), 0).count() == 0
    rows = logs.user_daily_calendar(df, dt.date(2026, 3, 31), 3).collect()
    assert sorted((str(r.day), r.calls) for r in rows) == [("2026-03-29", 0), ("2026-03-30", 0), ("2026-03-31", 1)]
