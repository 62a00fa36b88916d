"""Approximate counts and quantiles stay within their error bounds."""

from logloom.plans import jobs
from tests.compare import duckdb_over


def exact(folder, sql):
    return {r[0]: r[1:] for r in duckdb_over(folder).execute(sql).fetchall()}


def test_distinct_users(spark, sf01):
    by_operation = exact(sf01, "SELECT coalesce(operation, '空操作'), count(*), count(DISTINCT user_id) FROM sys_log GROUP BY 1")
    by_day = exact(sf01, "SELECT CAST(gmt_create AS DATE), count(*), count(DISTINCT user_id) FROM sys_log WHERE gmt_create IS NOT NULL GROUP BY 1")
    for job, expected in ((jobs.operation_distinct_users_approx, by_operation), (jobs.daily_active_users_approx, by_day)):
        got = {r[0]: r[1:] for r in job(spark, sf01).collect()}
        assert got.keys() == expected.keys()
        for key, (rows, users) in expected.items():
            assert got[key][0] == rows and abs(got[key][1] - users) <= max(1, 0.05 * users)


def test_time_quantiles(spark, sf01):
    times = exact(sf01, "SELECT coalesce(operation, '空操作'), list(coalesce(time, 0)) FROM sys_log GROUP BY 1")
    got = {r.operation: r for r in jobs.operation_time_quantiles_approx(spark, sf01).collect()}
    assert got.keys() == times.keys()
    for operation, (values,) in times.items():
        r, n = got[operation], len(values)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 1 - 0.001 * n <= q * n <= up_to + 1 + 0.001 * n
