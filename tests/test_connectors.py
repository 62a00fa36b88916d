"""Message frames, statistics sent to a topic or table, and scan plans."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logloom.operators import logs, running
from logloom.session import run_dir
from logloom.sinks.upsert import staged_upsert_sink, upsert_sink, upsert_statement
from logloom.sources.kafka import as_messages
from logloom.sources.tables import read_table, read_table_stream
from logloom.streaming import stats


def test_topic_records_become_messages(spark):
    raw = spark.createDataFrame(
        [(None, bytearray("[{\"operation\": \"登录\"}]", "utf-8"), "t", 2, 7, dt.datetime(2026, 3, 1), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT")
    got = as_messages(raw).first()
    assert (got.topic, got.kafka_partition, got.msg_offset, got.msg_key) == ("t", 2, 7, None)
    assert got.value == '[{"operation": "登录"}]'


def test_statistics_reach_the_sink_as_messages_of_final_totals(spark, sf001):
    out = run_dir(spark, "test-topic")
    sink = lambda batch, batch_id: batch.write.parquet(f"{out}/topic/batch_id={batch_id}")
    query = stats.stats_to(read_table_stream(spark, sf001, "log_messages"), f"{out}/checkpoint", sink,
                           as_messages=True, available_now=True)
    query.awaitTermination()
    got = {r.f0: (r.f1, r.f2) for r in stats.published_messages(spark, f"{out}/topic").collect()}
    table = stats.stats_upsert(spark, read_table_stream(spark, sf001, "log_messages"), f"{out}/table").collect()
    assert got == {r.operation: (r.sum_count, r.avg_time) for r in table} and got


class _Connection:
    """Takes down what a database connection is asked to do, in a file."""

    def __init__(self, path):
        self.file = open(path, "a", encoding="utf-8")

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.file.write("".join(f"{r}\n" for r in rows))

    def commit(self):
        self.file.write("commit\n")

    def close(self):
        self.file.close()


def test_upsert_sends_every_row_in_one_transaction_a_partition(spark, tmp_path):
    path = str(tmp_path / "sent")
    rows = spark.createDataFrame([("a", 1, 0.5), (None, 2, None), ("c", 3, 1.0)], "operation STRING, sum_count INT, avg_time DOUBLE")
    upsert_sink(lambda: _Connection(path), "stats", ["operation"], ["sum_count", "avg_time"], 2)(rows.coalesce(1), 9)
    assert open(path, encoding="utf-8").read().splitlines() == ["('a', 1, 0.5, 9)", "(None, 2, None, 9)", "('c', 3, 1.0, 9)", "commit"]


def test_upsert_statement_skips_batches_that_were_applied():
    assert upsert_statement("s", ["k"], ["v"]) == (
        "INSERT INTO `s` (`k`, `v`, `batch_id`, `version`) VALUES (%s, %s, %s, 1) ON DUPLICATE KEY UPDATE "
        "`version` = IF(VALUES(`batch_id`) > `batch_id`, `version` + 1, `version`), "
        "`v` = IF(VALUES(`batch_id`) > `batch_id`, VALUES(`v`), `v`), "
        "`batch_id` = IF(VALUES(`batch_id`) > `batch_id`, VALUES(`batch_id`), `batch_id`)")


def test_a_staged_batch_is_merged_by_one_statement(spark, tmp_path):
    path, staged = str(tmp_path / "sent"), []

    class Connection(_Connection):
        def execute(self, statement):
            self.file.write(statement + "\n")

    rows = spark.createDataFrame([("a", 1), (None, 2)], "operation STRING, sum_count INT")
    sink = staged_upsert_sink(lambda: Connection(path), lambda df, stage: staged.append((stage, sorted(map(str, df.collect())))),
                              "stats", ["operation"], ["sum_count"])
    sink(rows, 4)
    sink(rows, 4)  # a batch that runs again sends the same once more
    assert staged[0] == staged[1] == ("stats_stage", ["Row(operation='a', sum_count=1, batch_id=4)", "Row(operation=None, sum_count=2, batch_id=4)"])
    merge, commit = open(path).read().splitlines()[:2]
    assert merge.startswith("INSERT INTO `stats` (`operation`, `sum_count`, `batch_id`, `version`) SELECT `operation`, `sum_count`, `batch_id`, 1 "
                            "FROM `stats_stage` ON DUPLICATE KEY UPDATE `version` = IF(VALUES(`batch_id`) > `batch_id`") and commit == "commit"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_day_range_reaches_the_scan(spark, sf001):
    day = dt.date(2026, 3, 5)
    plan = _plan(logs.operation_daily_stats(read_table(spark, sf001, "sys_log"), day, day))
    assert "GreaterThanOrEqual(gmt_create,2026-03-05" in plan and "LessThan(gmt_create" in plan


def test_running_totals_shuffle_the_input_once(spark, sf001):
    log = read_table(spark, sf001, "sys_log").select("id", "operation", "time")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = running.running_totals(log, ["operation"], ["id"], {"total": F.col("time")}, block_rows=100)
        plan = _plan(out)
        assert out.count() == log.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the rows; the table of block totals has three of its own.
    assert plan.count("Exchange hashpartitioning") == 4
