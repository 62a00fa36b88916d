"""Metric refresh, tier figures, segment history and lateness on known rows."""

import datetime as dt
import json

from logloom.operators import logs, messages, metrics
from logloom.plans import jobs
from logloom.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _at(minutes):
    return dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def test_sessions_end_only_at_a_longer_pause(spark):
    log = spark.createDataFrame([(1, _at(m)) for m in (95, 0, 30, 60, 60)] + [(2, _at(3)), (None, _at(1)), (3, None)],
                                "user_id BIGINT, gmt_create TIMESTAMP")
    got = logs.user_sessions(log, dt.timedelta(minutes=30)).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.calls, r.duration_seconds) for r in got] == [(1, 4, 3600), (1, 1, 0), (2, 1, 0)]


def test_refresh_replaces_repeated_rows_and_sets_unknown_codes_aside(spark):
    base = spark.createDataFrame(
        [(5, "a", None, None, None, "m", 1.0, "20260325"), (4, "a", None, None, None, "m", 2.0, "20260325"),
         (4, "a", None, None, None, "n", 3.0, "20260325"), (6, None, None, None, None, "m", 4.0, "20260325")],
        SCHEMAS["goods_label"])
    records = spark.createDataFrame(
        [(_at(1), 0, 1, "t", 0, "a", "m", 8.0), (_at(2), 0, 2, "t", 1, "a", "m", None), (_at(2), 0, 2, "t", 0, "a", "m", 9.0),
         (_at(2), 0, 3, "t", 0, "zz", "m", 1.0), (_at(2), 0, 3, "t", 1, None, "m", 1.0)],
        "msg_ts TIMESTAMP, kafka_partition INT, msg_offset BIGINT, topic STRING, pos INT, sku STRING, label_name STRING, "
        "label_value DOUBLE").selectExpr("*", "'b' AS bu_code", "'' AS bu_name", "'c' AS label_code")
    rows, unknown = metrics.refreshed(base, metrics.latest_updates(records))
    got = sorted((r.goods_id, r.label_name, r.label_value, r.bu_code) for r in rows.collect())
    assert got == [(4, "m", None, "b"), (4, "n", 3.0, None), (6, "m", 4.0, None)]
    assert [r.goods_sn for r in unknown.collect()] == ["zz"]


def test_refresh_without_updates_changes_only_the_day(spark, sf001):
    day = dt.date(2026, 3, 25)
    got = jobs.goods_label_refresh(spark, sf001, base_day=day, as_of=day).drop("the_date_cd")
    base = spark.read.parquet(f"{sf001}/goods_label.parquet").where("the_date_cd = '20260325'").drop("the_date_cd")
    assert got.exceptAll(base).count() == base.exceptAll(got).count() == 0


def test_lateness_matches_a_walk_through_the_messages(spark, sf001):
    table = spark.read.schema(SCHEMAS["log_messages"]).parquet(f"{sf001}/log_messages.parquet")
    order = ["msg_ts", "kafka_partition", "msg_offset", "topic"]
    records = messages.unpack_log_messages(table, keep=order).where("gmt_create IS NOT NULL").collect()
    by_message = {}
    for r in records:
        by_message.setdefault(tuple(r[c] for c in order), []).append(r.gmt_create)
    expected = {d: [0, set()] for d in (0, 1, 10, 60, 180)}
    newest = None
    for key in sorted(by_message):
        for at in by_message[key]:
            for d, found in expected.items():
                if newest is not None and newest - at > dt.timedelta(minutes=d):
                    found[0] += 1
                    found[1].add(at.replace(minute=0, second=0, microsecond=0))
        newest = max([*by_message[key], *([newest] if newest else [])])
    got = {r.delay_minutes: r for r in messages.lateness(table, list(expected)).collect()}
    assert {d: (r.records, r.late_records, r.late_hours) for d, r in got.items()} == {
        d: (len(records), n, len(hours)) for d, (n, hours) in expected.items()}
    nothing = messages.lateness(table.limit(0), [1, 10]).collect()
    assert [tuple(r) for r in nothing] == [(1, 0, 0, 0), (10, 0, 0, 0)]


def test_records_of_one_message_do_not_make_each_other_late(spark):
    body = lambda *minutes: json.dumps([{"id": 1, "gmtCreate": int(_at(m).timestamp() * 1000)} for m in minutes])
    rows = [("t", 0, i, _at(i), None, v) for i, v in enumerate([body(100, 0), body(99, 98), body(200), body(10)])]
    got = messages.lateness(spark.createDataFrame(rows, SCHEMAS["log_messages"]), [1, 150]).collect()
    assert [tuple(r) for r in got] == [(1, 6, 2, 2), (150, 6, 1, 1)]


def test_tier_figures_and_history_agree_with_segment_sizes(spark, sf001):
    sizes = {r.rule_id: r.members for r in jobs.segment_sizes(spark, sf001).collect()}
    tiers = jobs.tag_tier_performance(spark, sf001).collect()
    assert {r.rule_id: r.members for r in tiers} == sizes
    members = jobs.exclusive_tiers(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/goods_label.parquet").where("the_date_cd = '20260331'").toPandas()
    best = labels[labels.label_name == "sales_amt_30d"].groupby("goods_id").label_value.max()
    for r in tiers:
        own = members[members.rule_id == r.rule_id].goods_id
        assert abs(r.sales_amt - best.reindex(own).fillna(0).sum()) < 1e-6 * max(1, r.sales_amt)
    days = dt.date(2026, 3, 30), dt.date(2026, 3, 31)
    history = jobs.tag_segment_history(spark, sf001, *days).collect()
    assert len(history) == 2 * len(sizes)
    assert {r.rule_id: r.members for r in history if r.day == days[1]} == sizes
    assert jobs.tag_segment_history(spark, sf001, *days[::-1]).count() == 0
