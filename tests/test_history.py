"""Running statistics of a stream equal those of one pass over all records."""

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from logloom.operators import messages
from logloom.plans import stream_jobs
from logloom.session import run_dir
from logloom.sources.tables import SCHEMAS, read_table
from logloom.streaming.history import running_stats


def expected(records):
    count, total, rows = defaultdict(int), defaultdict(int), set()
    for r in sorted(records, key=lambda r: (r.msg_ts, r.kafka_partition, r.msg_offset, r.topic, r.pos)):
        operation, time = "空操作" if r.operation is None else r.operation, r.time or 0
        count[operation] += 1
        total[operation] += time
        mean = (Decimal(total[operation]) / count[operation]).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)
        rows.add((r.topic, r.kafka_partition, r.msg_offset, r.pos, operation, time, count[operation], total[operation], float(mean)))
    return rows


def test_rows_go_on_over_micro_batches_and_restarts(spark, sf01):
    table = read_table(spark, sf01, "log_messages")
    want = expected(messages.unpack_log_messages(table, keep=["topic", "kafka_partition", "msg_offset", "msg_ts"]).collect())
    assert {tuple(r) for r in stream_jobs.operation_running_stats_stream(spark, sf01).collect()} == want

    landing, out = run_dir(spark, "test_landing"), run_dir(spark, "test_history")
    first, second = table.selectExpr("percentile(unix_micros(msg_ts), array(0.3, 0.6))").first()[0]
    sent = "unix_micros(msg_ts)"
    for part, where in enumerate([f"{sent} <= {first}", f"{sent} > {first} AND {sent} <= {second}", f"{sent} > {second}"]):
        table.where(where).coalesce(1).write.mode("append").parquet(landing)
        if part:  # the second run has one new file, the first has two, one per micro-batch
            stream = spark.readStream.schema(SCHEMAS["log_messages"]).option("maxFilesPerTrigger", 1).parquet(landing)
            got = running_stats(spark, stream, out).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
