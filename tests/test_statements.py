"""The same SQL gives the same rows over tables and over streams."""

from logloom.operators.messages import extract_labels
from logloom.operators.statements import sql_over
from logloom.plans import stream_jobs
from logloom.session import run_dir
from logloom.sources.tables import read_table, read_table_stream
from logloom.streaming.statements import METRIC_CHANGES, sql_stream


def _rows(df):
    return sorted(map(str, df.collect()))


def test_stream_equals_table_and_goes_on_after_a_restart(spark, sf01):
    keep = ["topic", "kafka_partition", "msg_offset", "msg_ts"]
    frames = {"label_records": extract_labels(read_table(spark, sf01, "label_messages"), keep=keep),
              "goods_label": read_table(spark, sf01, "goods_label")}
    expected = _rows(sql_over(spark, frames, METRIC_CHANGES))
    out = run_dir(spark, "test_changes")
    assert expected and _rows(stream_jobs.metric_change_alerts_stream(spark, sf01, out=out)) == expected
    assert _rows(stream_jobs.metric_change_alerts_stream(spark, sf01, out=out)) == expected


def test_statements_with_totals_and_several_frames(spark, sf001):
    totals = "SELECT s.category, r.n, count(*) AS sales FROM sales s JOIN rates r ON s.category = r.category GROUP BY ALL"
    rates = spark.createDataFrame([("a", 1)], "category STRING, n INT").unionByName(
        read_table(spark, sf001, "category_sale").selectExpr("category", "2 AS n").distinct())
    batch = sql_over(spark, {"sales": read_table(spark, sf001, "category_sale"), "rates": rates}, totals)
    stream = {"sales": read_table_stream(spark, sf001, "category_sale"), "rates": rates}
    assert _rows(sql_stream(spark, stream, totals, run_dir(spark, "test_totals"))) == _rows(batch)


def test_earlier_views_stay(spark):
    spark.range(3).createOrReplaceTempView("numbers")
    assert sql_over(spark, {"numbers": spark.range(5), "others": spark.range(2)}, "SELECT * FROM numbers, others").count() == 10
    assert spark.table("numbers").count() == 3
    assert not [t for t in spark.catalog.listTables() if t.name == "others"]
    spark.catalog.dropTempView("numbers")
