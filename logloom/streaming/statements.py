"""SQL statements that run on streams."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logloom.operators.statements import sql_over
from logloom.sinks import table
from logloom.streaming.runner import run_to_end

# Metrics of a message that moved by more than half against the stored value
# of the day before. Days are UTC, whatever the session's time zone is.
METRIC_CHANGES = """
WITH stored AS (
    SELECT goods_sn, label_name, the_date_cd, max(label_value) AS stored_value
    FROM goods_label WHERE NOT isnan(label_value) GROUP BY ALL
)
SELECT r.topic, r.kafka_partition, r.msg_offset, r.pos, r.sku, r.label_name, r.label_value, s.stored_value
FROM label_records r JOIN stored s
  ON r.sku = s.goods_sn AND r.label_name = s.label_name
 AND s.the_date_cd = date_format(date_from_unix_date(CAST(floor(unix_seconds(r.msg_ts) / 86400) AS INT) - 1), 'yyyyMMdd')
WHERE abs(r.label_value - s.stored_value) > 0.5 * abs(s.stored_value)
"""


def sql_stream(spark: SparkSession, frames: dict[str, DataFrame], statement: str, out: str) -> DataFrame:
    """Run ``statement`` over named streams and tables to the end of the
    streams' input, and return what it has given so far.

    Rows of a statement without totals are appended under the number of
    their micro-batch. One with totals that can still change is kept whole,
    in a new version per micro-batch.
    """
    result = sql_over(spark, frames, statement)
    schema = result.schema
    write = lambda batch, batch_id: table.write_version(batch, f"{out}/rows", batch_id)
    try:
        run_to_end(result, f"{out}/checkpoint", sink=write)
        return table.read_all(spark, f"{out}/rows", schema)
    except AnalysisException as problem:
        if "output mode" not in str(problem).lower():
            raise
    run_to_end(result, f"{out}/checkpoint", output_mode="complete", sink=write)
    return table.read_version(spark, f"{out}/rows", schema)
