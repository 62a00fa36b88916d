"""What the streaming jobs leave in their sinks equals plain batch queries."""

import datetime as dt

from pyspark.sql import functions as F

from logloom.functions.logcols import default_operation, default_time, trunc_div
from logloom.functions.tag_rules import METRICS
from logloom.operators.logs import operation_stats
from logloom.operators.messages import async_parse, extract_labels, unpack_log_messages
from logloom.operators.tagging import tag_latest_values, tag_rows
from logloom.plans import jobs, stream_jobs
from logloom.session import run_dir
from logloom.sinks.files import write_text_lines
from logloom.sources.tables import read_table
from logloom.streaming.stats import as_tuple_text, banded_lines, stats_documents
from logloom.streaming.streams import line_tokens
from logloom.streaming.tags import routed


def same(a, b):
    rows = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert a.columns == b.columns
    assert rows(a) == rows(b)


def records(spark, root):
    return unpack_log_messages(read_table(spark, root, "log_messages"))


def test_log_streams(spark, sf001):
    r = records(spark, sf001)
    slow = [r.where(F.coalesce("time", F.lit(0)) > t).groupBy(default_operation().alias("operation")).agg(
        F.count("*").alias("calls"), F.sum(default_time()).alias("total")).select(
        F.lit(t).alias("threshold"), "operation", "calls", trunc_div("total", "calls").cast("int").alias("avg_time")) for t in (50, 100)]
    same(stream_jobs.slow_operations_stream(spark, sf001), slow[0].unionByName(slow[1]))
    out = run_dir(spark, "test_bands")
    bands = stream_jobs.latency_bands_stream(spark, sf001, out)
    same(bands, banded_lines(r))
    same(spark.read.text(f"{out}/lines/*"), as_tuple_text(bands))
    documents = operation_stats(r).toDF("operation", "sumVisit", "avgTime")
    same(stream_jobs.stats_messages_index(spark, sf001).distinct(), documents)
    parsed = async_parse(read_table(spark, sf001, "log_messages").where("value IS NOT NULL"))
    same(stream_jobs.log_messages_async_parse_stream(spark, sf001), parsed)


def test_token_counts(spark, sf001):
    tokens = line_tokens(read_table(spark, sf001, "text_lines"))
    same(stream_jobs.token_counts_stream(spark, sf001), tokens.groupBy("token").agg(F.count("*").alias("occurrences")))


def test_label_streams(spark, sf01):
    labels = extract_labels(read_table(spark, sf01, "label_messages"), keep=["msg_ts", "kafka_partition", "msg_offset"])
    same(stream_jobs.label_route_split(spark, sf01), routed(labels))
    day = dt.date(2026, 3, 31)
    got = stream_jobs.goods_tag_rows_stream(spark, sf01)
    same(got, tag_rows(labels, day, sku="sku").select(*got.columns))
    last = labels.where("sku IS NOT NULL AND label_name IS NOT NULL").groupBy("sku", "label_name").agg(
        F.max_by(F.struct("label_value"), F.struct("msg_ts", "kafka_partition", "msg_offset", "pos")).alias("v"))
    wide = last.groupBy("sku").pivot("label_name", METRICS).agg(F.first("v.label_value"))
    same(stream_jobs.goods_tag_entities_stream(spark, sf01), tag_latest_values(wide, "sku"))


def test_label_values_are_finite_numbers(spark):
    texts = ["1.5", " 2 ", "-1e3", ".5", "1d", "2f", "0x1p3", "NaN", "Infinity", "1e999", "", "N/A"]
    value = "[" + ",".join(f'{{"lable_value": "{t}"}}' for t in texts) + "]"
    messages = spark.createDataFrame([("t", 0, 0, None, value)], "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING")
    assert [r.label_value for r in extract_labels(messages).orderBy("pos").collect()] == [1.5, 2.0, -1000.0, 0.5] + [None] * 8


def test_messages_are_parsed_once(spark, sf001):
    assert records(spark, sf001)._jdf.queryExecution().executedPlan().toString().count("from_json") == 1


def test_statistics_messages_that_are_no_objects_are_dropped(spark):
    rows = spark.createDataFrame([('{"f0":"a","f1":2,"f2":1.5}',), ("[1]",), ("{",), (None,), ("",)], "value STRING")
    assert [tuple(r) for r in stats_documents(rows).collect()] == [("a", 2, 1.5)]


def test_files(spark, sf001):
    log = read_table(spark, sf001, "sys_log").select(*jobs.SYS_LOG_COLUMNS)
    out = run_dir(spark, "test_by_day")
    written = jobs.sys_log_partitioned_write(spark, sf001, out)
    same(written.select(*log.columns), log)
    assert written.where("upload_date <> date_format(gmt_create, 'yyyyMMdd')").count() == 0
    write_text_lines(log.select(F.col("operation")).where("operation > ''"), f"{out}-lines")
    same(spark.read.text(f"{out}-lines"), log.select(F.col("operation").alias("value")).where("value > ''"))


def test_rules_by_tag(spark, sf001):
    rules = {}
    for r in read_table(spark, sf001, "compute_rule").collect():
        rules.setdefault(r.source_id, []).append((r.rule_order, r.id, r.name, r.code))
    got = {r.source_id: [tuple(x) for x in r.rules] for r in jobs.rules_by_tag(spark, sf001).collect()}
    assert got == {k: sorted(v) for k, v in rules.items()}


def test_approximate_counts_are_near_the_exact_ones(spark, sf01):
    log = read_table(spark, sf01, "sys_log")
    for got, key in ((jobs.operation_distinct_users_approx(spark, sf01), "operation"), (jobs.daily_active_users_approx(spark, sf01), "day")):
        name, users = got.columns[0], next(c for c in got.columns if "user" in c)
        named = log.withColumn("key", default_operation() if key == "operation" else F.to_date("gmt_create"))
        exact = {r.key: r.n for r in named.groupBy("key").agg(F.count_distinct("user_id").alias("n")).collect()}
        for row in got.collect():
            assert abs(row[users] - exact[row[name]]) <= max(2, 0.1 * exact[row[name]])
