"""Repaired statistics equal those of all records, and right hours stay."""

import datetime as dt

from logloom.operators.repairs import faulty_hours, hourly_statistics, repaired


def test_replaces_only_wrong_hours(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(at(1), "a", 10), (at(1, 59), "a", 11), (at(1), None, None), (at(2), "a", 5), (at(3), "a ", 7), (at(4), "b", 1), (None, "a", 1)],
        "gmt_create TIMESTAMP, operation STRING, time INT")
    schema = "hour TIMESTAMP, operation STRING, visits BIGINT, avg_time DOUBLE"
    stored = spark.createDataFrame(  # hour 1 lacks a record, hour 3 is missing, hour 4 has an operation too many
        [(at(1), "a", 1, 10.0), (at(1), "空操作", 1, 0.0), (at(2), "a", 1, 5.0), (at(4), "b", 1, 1.0), (at(4), "c", 1, 1.0)], schema)
    fixes = faulty_hours(stored, records)
    rows = lambda df: sorted(map(tuple, df.selectExpr("hour(hour)", "operation", "visits", "avg_time").collect()))
    assert rows(fixes) == [(1, "a", 2, 10.5), (1, "空操作", 1, 0.0), (3, "a ", 1, 7.0), (4, "b", 1, 1.0)]
    after = repaired(stored, fixes)
    assert rows(after) == rows(hourly_statistics(records))
    assert faulty_hours(after, records).count() == 0
    assert faulty_hours(stored.limit(0), records.limit(0)).count() == 0
