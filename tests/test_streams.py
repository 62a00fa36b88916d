import tempfile

from pyspark.sql import functions as F

from logloom.operators import logs, messages
from logloom.plans import stream_jobs
from logloom.session import run_dir


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_category_totals_stream_equals_batch_and_restart_changes_nothing(spark, sf001):
    out = run_dir(spark, "test_category_totals")
    first = _rows(stream_jobs.category_totals_stream(spark, sf001, out=out))
    sales = spark.read.parquet(f"{sf001}/category_sale.parquet")
    batch = sales.groupBy("category").agg(F.coalesce(F.sum(F.col("qty").cast("bigint")), F.lit(0)), F.count(F.lit(1)))
    assert first == _rows(batch)
    assert _rows(stream_jobs.category_totals_stream(spark, sf001, out=out)) == first


def test_stats_upsert_stream_equals_batch_and_is_idempotent(spark, sf001):
    out = run_dir(spark, "test_log_stats")
    got = stream_jobs.log_stats_upsert_stream(spark, sf001, out=out)
    records = messages.unpack_log_messages(spark.read.parquet(f"{sf001}/log_messages.parquet"))
    assert _rows(got.drop("version")) == _rows(logs.operation_stats(records))
    again = stream_jobs.log_stats_upsert_stream(spark, sf001, out=out)
    assert _rows(again) == _rows(got)


def test_snapshot_grand_total(spark, sf001):
    snap = stream_jobs.category_totals_snapshot(spark, sf001, out=tempfile.mkdtemp(prefix="snap-", dir="/tmp")).collect()
    sales = spark.read.parquet(f"{sf001}/category_sale.parquet").where("category IS NOT NULL")
    assert len(snap) == 1
    assert snap[0].grand_total == (sales.agg(F.sum("qty")).first()[0] or 0)


def test_archive_across_restart_adds_and_loses_nothing(spark, sf001):
    from logloom.sources.tables import SCHEMAS
    from logloom.streaming import stats

    landing, out = run_dir(spark, "test_landing"), run_dir(spark, "test_archive")
    msgs = spark.read.schema(SCHEMAS["log_messages"]).parquet(f"{sf001}/log_messages.parquet")
    msgs.where("kafka_partition = 0").write.parquet(f"{landing}/part=a")
    stream = spark.readStream.schema(SCHEMAS["log_messages"]).option("recursiveFileLookup", "true").parquet(landing)
    stats.archive(spark, stream, out)
    msgs.where("kafka_partition <> 0").write.parquet(f"{landing}/part=b")
    stream = spark.readStream.schema(SCHEMAS["log_messages"]).option("recursiveFileLookup", "true").parquet(landing)
    got = stats.archive(spark, stream, out)
    expected = messages.unpack_log_messages(msgs).withColumn("day", F.to_date("gmt_create")).select(*stats.ARCHIVE_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
