"""Inputs that once were dropped, misread or made a job fail."""

import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.functions.records import parse_array, text_record_schema, typed
from logloom.operators import ingest, messages
from logloom.plans import jobs, stream_jobs
from logloom.session import run_dir
from logloom.sources.tables import read_table
from logloom.streaming.stats import stats_documents
from tests.compare import rows, same


def test_streams_read_tables_stored_as_folders(spark, sf001):
    root = run_dir(spark, "folder-tables")
    read_table(spark, sf001, "category_sale").repartition(3).write.parquet(f"{root}/category_sale.parquet")
    got, whole = (stream_jobs.category_totals_stream(spark, r).toPandas() for r in (root, sf001))
    assert len(got) > 0 and same(rows(got), rows(whole))


def test_text_after_an_array_and_times_out_of_range(spark):
    df = spark.createDataFrame([('[{"id":1}] xyz',), ('[{"id":1}] ',), ('[{"id":1}],[]',), ('[]',)], "value STRING")
    got = [r[0] for r in df.select(F.size(parse_array(F.col("value"), text_record_schema(["id"])))).collect()]
    assert [n if n is not None and n >= 0 else None for n in got] == [None, 1, None, 0]
    df = spark.createDataFrame([("9223372036854775807",), ("1000",)], "t STRING").select(F.unix_millis(typed(F.col("t"), "epoch_ms")))
    assert [r[0] for r in df.collect()] == [None, 1000]


def test_line_feeds_and_long_durations_are_invalid(spark):
    df = spark.createDataFrame([("7\n",), ("7",)], "t STRING").select(ingest.convert(F.col("t"), "INTEGER"))
    assert [r[0] for r in df.collect()] == [None, 7]
    ages = ["9000000000000000:0:0", "1" * 40, "1:70", "2"]
    df = spark.createDataFrame([(a,) for a in ages], "t STRING").select(ingest.hms_seconds(F.col("t")))
    assert [r[0] for r in df.collect()] == [None, None, 7800, 7200]


def test_malformed_statistics_give_no_document(spark):
    df = spark.createDataFrame([("{bad",), ('{"f0":"a","f1":2,"f2":1.5}',)], "value STRING")
    assert [tuple(r) for r in stats_documents(df).collect()] == [("a", 2, 1.5)]


def test_only_hung_calls_time_out_and_ids_stay_exact(spark):
    def call(value):
        if value == "hang":
            time.sleep(6)
        return [{"pos": 0, "id": 1234567890123456789}, {"pos": 1, "id": None}]

    df = spark.createDataFrame([("t", 0, i, "hang" if i < 2 else "quick") for i in range(6)],
                               "topic STRING, kafka_partition INT, msg_offset BIGINT, value STRING").coalesce(1)
    got = messages.async_parse(df, call, timeout_s=1.0, capacity=2).collect()
    assert sorted(r.msg_offset for r in got if r.error) == [0, 1]
    assert [r.id for r in got if r.pos == 0] == [1234567890123456789] * 4


def test_rule_tables_are_discovered(spark, sf001):
    assert {r.view for r in jobs.rule_tables_ingest(spark, sf001).collect()} == {"goods_label", "compute_rule", "tags_info"}


def test_parsed_rows_are_handed_on_in_small_parts():
    class Messages:  # gives back the function that would run on its rows
        def select(self, *columns):
            return self

        def mapInPandas(self, run, schema):
            return run

    # Made-up messages of two records each.
    rows = pd.DataFrame({"topic": "t", "kafka_partition": 0, "msg_offset": range(6000), "value": '[{"id":1},{"id":2}]'})
    parts = [len(part) for part in messages.async_parse(Messages(), capacity=4)(iter([rows]))]
    assert sum(parts) == 12000
    assert max(parts) < messages.HANDED_ON + 2 * 4
