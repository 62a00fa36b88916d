import datetime as dt
import random

from pyspark.sql import functions as F

from logloom.operators import messages, patterns, segments

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def _events(spark, rows):
    return spark.createDataFrame([(seq, u, k, _at(s)) for seq, u, k, s in rows],
                                 "seq BIGINT, user_id STRING, event_type STRING, ts TIMESTAMP")


def _outcomes(spark, rows):
    out = patterns.match_next(_events(spark, rows), dt.timedelta(seconds=1)).collect()
    return sorted((r.create_seq, r.status, r.pay_seq) for r in out)


def test_create_then_pay_cases(spark):
    assert _outcomes(spark, [(1, "a", "create", 0), (2, "a", "pay", 0.5)]) == [(1, "success", 2)]
    assert _outcomes(spark, [(1, "a", "create", 0), (2, "a", "pay", 1.0)]) == [(1, "timeout", None)]
    assert _outcomes(spark, [(1, "a", "create", 0), (2, "a", "view", 0.2), (3, "a", "pay", 0.5)]) == []
    assert _outcomes(spark, [(1, "a", "create", 0), (2, "a", "create", 0.2), (3, "a", "pay", 0.5)]) == [(2, "success", 3)]
    assert _outcomes(spark, [(1, "a", "create", 0)]) == [(1, "timeout", None)]
    # A repeated delivery (same seq) counts once; 'PAY' is another event.
    assert _outcomes(spark, [(1, "a", "create", 0), (1, "a", "create", 0), (2, "a", "pay", 0.3)]) == [(1, "success", 2)]
    assert _outcomes(spark, [(1, "a", "create", 0), (2, "a", "PAY", 0.3)]) == []
    # The next event may sit in the following time bucket.
    assert _outcomes(spark, [(1, "a", "create", 0.9), (2, "a", "pay", 1.4)]) == [(1, "success", 2)]


def test_sequence_match_in_order_with_gaps(spark):
    rows = [(1, 7, 5, 0), (2, 7, 50, 10), (3, 7, 300, 20), (4, 7, 40, 25), (5, 7, 800, 30), (6, 7, 5000, 40),
            (7, 8, 50, 0), (8, 8, 300, 700)]
    log = spark.createDataFrame([(i, u, t, _at(s)) for i, u, t, s in rows],
                                "id BIGINT, user_id BIGINT, time INT, gmt_create TIMESTAMP")
    got = {r.start_id: (r.green_id, r.yellow_id, r.red_id, r.danger_id)
           for r in patterns.match_sequence(log, dt.timedelta(minutes=10)).collect()}
    assert got == {1: (2, 3, 5, 6)}


def _sequences(rows, within):
    """What match_sequence states, in plain Python: rows are (id, user, time, ts)."""
    stages = (lambda t: t is None or t < 100, lambda t: t is not None and 100 < t <= 500,
              lambda t: t is not None and 500 < t <= 1000, lambda t: t is not None and t > 1000)
    rows = sorted((r for r in rows if r[1] is not None and r[3] is not None), key=lambda r: (r[1], r[3], r[0]))
    out = []
    for i, start in enumerate(rows):
        later = (r for r in rows[i + 1:] if r[1] == start[1])
        found = [next((r for r in later if stage(r[2])), None) for stage in stages]
        if None not in found and found[-1][3] < start[3] + within:
            out.append((start[0], *(r[0] for r in found)))
    return sorted(out)


def test_sequence_match_equals_plain_search(spark):
    # Made-up calls of two users over some hours, also before 1970; some lack a user,
    # duration or timestamp, some come twice.
    pick = random.Random(5)
    durations = [None, 5, 50, 100, 101, 300, 500, 501, 800, 1000, 1001, 2000]
    rows = [(i, pick.choice([1, 1, 1, 2, 2, None]), pick.choice(durations),
             pick.choice([None, *[start + dt.timedelta(seconds=pick.randrange(7200)) for start in (T0, T0 - dt.timedelta(days=20_600))]]))
            for i in range(900)]
    rows += rows[::20]
    log = spark.createDataFrame(rows, "id BIGINT, user_id BIGINT, time INT, gmt_create TIMESTAMP")
    for within in (dt.timedelta(minutes=3), dt.timedelta(minutes=10), dt.timedelta(days=90_000_000)):
        found = patterns.match_sequence(log, within).select("start_id", "green_id", "yellow_id", "red_id", "danger_id").collect()
        expected = _sequences(rows, min(within, dt.timedelta(days=36500)))
        assert expected and sorted(tuple(r) for r in found) == expected


def test_sequence_match_shuffles_few_rows_twice(spark, monkeypatch):
    shuffled, bucketed = [], patterns._bucketed
    monkeypatch.setattr(patterns, "_bucketed", lambda *args: shuffled.append(bucketed(*args)) or shuffled[-1])
    log = spark.range(1440).selectExpr("id", "1 AS user_id", "50 AS time", "timestamp_seconds(id * 60) AS gmt_create")
    patterns.match_sequence(log, dt.timedelta(minutes=10))
    assert 1440 <= shuffled[0].count() <= 1.2 * 1440
    assert "time" not in shuffled[0].columns and dict(shuffled[0].dtypes)["_stage"] == "tinyint"


def test_exclusive_tiers_example(spark):
    segs = spark.createDataFrame(
        [(1, 10, 1, g) for g in (1, 2, 3)] + [(1, 11, 2, g) for g in (2, 3, 4)] + [(1, 12, 3, g) for g in (1, 5)],
        "source_id BIGINT, rule_id BIGINT, rule_order INT, goods_id BIGINT")
    got = sorted((r.rule_id, r.goods_id) for r in segments.exclusive_tiers(segs).collect())
    assert got == [(10, 1), (10, 2), (10, 3), (11, 4), (12, 5)]


def test_pack_unpack_round_trip(spark):
    ids = [-32768, -1, 0, 1, 32768, 32769, 2 ** 40, 7, 8, 15]
    members = spark.createDataFrame([(1, 5, i) for i in ids], "source_id BIGINT, rule_id BIGINT, goods_id BIGINT")
    packed = segments.pack_segments(members)
    assert packed.agg(F.sum("members")).first()[0] == len(ids)
    assert {len(r.bitmap) for r in packed.collect()} == {4096}
    back = sorted(r.goods_id for r in segments.unpack_segments(packed.unionByName(packed)).collect())
    assert back == sorted(ids)


def _packed(spark, rows):
    return spark.createDataFrame(rows, "source_id BIGINT, rule_id BIGINT, bucket BIGINT, bitmap BINARY")


def test_unpack_odd_bitmaps(spark):
    # Made-up rows: parts of a bucket, repeated null keys, no bitmap, a longer bitmap, members without a bucket.
    rows = [(1, 1, -1, b"\x81\x02"), (1, 1, -1, b"\x01\x04"), (None, None, 0, b"\x05"), (None, None, 0, b"\x05"), (1, 2, 0, None),
            (1, 2, 0, b""), (1, 2, 0, bytes(4096)), (1, 3, 1, bytes(4096) + b"\x03"), (1, 3, 2, b"\x01"), (1, 4, None, b"\x07")]
    expected = [(1, 1, -32768), (1, 1, -32761), (1, 1, -32759), (1, 1, -32758), (None, None, 0), (None, None, 2),
                (1, 3, 65536), (1, 3, 65537), (1, 4, None)]
    assert sorted(map(str, map(tuple, segments.unpack_segments(_packed(spark, rows)).collect()))) == sorted(map(str, expected))
    assert segments.unpack_segments(_packed(spark, [])).count() == 0


def test_unpack_deals_out_a_large_rule_and_shuffles_no_members(spark):
    packed = _packed(spark, [(1, 1, b, b"\xff" * 4096) for b in range(160)])  # one rule with 160 full buckets
    plan = segments.unpack_segments(packed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate")]
    members = segments.unpack_segments(packed.coalesce(1))
    per_task = [r["count"] for r in members.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 160 * 32768 and max(per_task) < 0.7 * sum(per_task)


def test_rule_tree_and_or_and_empty(spark):
    labels = spark.createDataFrame(
        [(1, "m", 5.0, "20260331"), (2, "m", 50.0, "20260331"), (3, "n", 1.0, "20260331"), (1, "n", 1.0, "20260331")],
        "goods_id BIGINT, label_name STRING, label_value DOUBLE, the_date_cd STRING")
    leaf_m = '{"ruleType":"SQL","sql":"SELECT goods_id FROM goods_label WHERE label_name = \'m\'"}'
    leaf_n = '{"ruleType":"SQL","sql":"SELECT goods_id FROM goods_label WHERE label_name = \'n\'"}'
    rules = spark.createDataFrame([
        (1, 9, "and", "A", '{"ruleType":"RELATION","relationType":"AND","rules":[%s,%s]}' % (leaf_m, leaf_n), 1),
        (2, 9, "or", "B", '{"ruleType":"RELATION","relationType":"OR","rules":[%s,%s]}' % (leaf_m, leaf_n), 2),
        (3, 9, "empty", "C", '{"ruleType":"RELATION","relationType":"AND","rules":[]}', 3),
        (4, 9, "null", "D", None, 4),
    ], "id BIGINT, source_id BIGINT, name STRING, code STRING, rule_content_sql_list STRING, rule_order INT")
    got = sorted((r.rule_id, r.goods_id) for r in segments.rule_segments(spark, labels, rules, ["20260331"]).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (2, 3)]


def test_unpack_messages_edge_cases(spark):
    # Made-up topic messages, some deliberately broken.
    values = ["[]", None, "[{", '[{"time":"12","Operation":"x"}]', "[null]", '{"id":1}', '[{"time":"n/a","id":"5"}]']
    msgs = spark.createDataFrame([("t", 0, i, T0, v) for i, v in enumerate(values)],
                                 "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING")
    rows = sorted((r.msg_offset, r.id, r.time, r.operation) for r in messages.unpack_log_messages(msgs).collect())
    assert rows == [(3, None, 12, None), (6, 5, None, None)]
    bad = sorted(r.msg_offset for r in messages.quarantine(msgs).collect())
    assert bad == [2, 4, 5]
