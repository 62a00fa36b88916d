"""Pattern streams over several micro-batches give what the batch jobs give."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.operators import patterns
from logloom.plans import jobs
from logloom.session import run_dir
from logloom.streaming import patterns as streams
from logloom.streaming.runner import start


def _landed(spark, rows, last):
    """A stream of ``rows`` in four files by time, then two made-up later rows that move the watermark on."""
    path = run_dir(spark, "test-landed")
    edges = [None, *rows.approxQuantile("_s", [0.3, 0.5, 0.8], 0.01), None]
    for low, high in zip(edges, edges[1:]):
        part = rows.where((F.lit(low is None) | (F.col("_s") >= (low or 0))) & (F.lit(high is None) | (F.col("_s") < (high or 0))))
        part.drop("_s").coalesce(1).write.mode("append").parquet(path)
    for i in range(2):
        spark.createDataFrame([last(i)], rows.drop("_s").schema).coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema(rows.drop("_s").schema).option("maxFilesPerTrigger", 1).parquet(path)


def _same(got, expected):
    key = lambda r: tuple(str(v) for v in r)
    return sorted(map(key, got.select(expected.columns).collect())) == sorted(map(key, expected.collect()))


def test_order_stream_equals_batch(spark, sf001):
    events = spark.read.parquet(f"{sf001}/order_events.parquet").where("user_id IS NOT NULL")
    end = dt.datetime(2027, 1, 1)
    stream = _landed(spark, events.withColumn("_s", F.unix_seconds("ts").cast("double")),
                     lambda i: (10**12 + i, "end", "other", end + dt.timedelta(days=i)))
    within = dt.timedelta(minutes=30)
    got = streams.run_order_timeouts(spark, stream, run_dir(spark, "test-orders"), within, "2 days", dt.timedelta(days=1))
    expected = patterns.match_next(events, within)
    assert expected.where("status = 'success'").count() > 0
    assert _same(got, expected)


def test_sequence_stream_equals_batch(spark, sf001):
    log = spark.read.parquet(f"{sf001}/sys_log.parquet").select("id", "user_id", "time", "gmt_create").where(
        "user_id IS NOT NULL AND gmt_create IS NOT NULL")
    end = dt.datetime(2027, 1, 1)
    stream = _landed(spark, log.withColumn("_s", F.unix_seconds("gmt_create").cast("double")),
                     lambda i: (10**12 + i, -1, 1, end + dt.timedelta(days=9 * i)))
    within = dt.timedelta(hours=48)
    got = streams.run_latency_sequences(spark, stream, run_dir(spark, "test-sequences"), within, "3 hours", dt.timedelta(days=1))
    expected = jobs.latency_sequence_match(spark, sf001, within)
    assert expected.count() > 0
    assert _same(got, expected)


def _states(spark, stream, rows):
    """How many states the pattern stream made of ``stream(rows)`` keeps while nothing is decided."""
    path = run_dir(spark, "test-states")
    rows.write.parquet(path)
    query = start(stream(spark.readStream.schema(rows.schema).parquet(path)), run_dir(spark, "test-states"),
                  path=run_dir(spark, "test-states"))
    query.awaitTermination()
    return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)


def test_sequences_of_many_users_share_states(spark):
    # Made-up calls, one per user.
    calls = spark.range(3000).selectExpr("id", "id AS user_id", "50 AS time", "timestamp_seconds(1772323200) AS gmt_create")
    assert 0 < _states(spark, streams.latency_sequences, calls) <= streams.SLOTS


def test_orders_of_many_users_share_states(spark):
    # Made-up orders, one per user.
    orders = spark.range(3000).selectExpr("id AS seq", "string(id) AS user_id", "'create' AS event_type",
                                          "timestamp_seconds(1772323200) AS ts")
    assert 0 < _states(spark, streams.order_timeouts, orders) <= streams.SLOTS
