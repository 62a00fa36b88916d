"""Explicit schemas and readers for the tables the jobs consume.

Every table is read with a declared schema, never an inferred one, so that a
column whose type drifts fails loudly instead of silently changing results.
Only the columns a job selects reach the Parquet reader (column pruning), and
filters on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of each input table, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "sys_log": (
        "id BIGINT, user_id BIGINT, username STRING, operation STRING, time INT, "
        "method STRING, params STRING, ip STRING, gmt_create TIMESTAMP, type INT"
    ),
    "log_messages": (
        "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, "
        "msg_key STRING, value STRING"
    ),
    "label_messages": (
        "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, value STRING"
    ),
    "goods_label": (
        "goods_id BIGINT, goods_sn STRING, bu_code STRING, bu_name STRING, label_code STRING, "
        "label_name STRING, label_value DOUBLE, the_date_cd STRING"
    ),
    "compute_rule": (
        "id BIGINT, source_id BIGINT, name STRING, code STRING, "
        "rule_content_sql_list STRING, rule_order INT"
    ),
    "tags_info": "id BIGINT, bu_code STRING, tag_name STRING",
    "order_events": "seq BIGINT, user_id STRING, event_type STRING, ts TIMESTAMP",
    "category_sale": "sale_id BIGINT, category STRING, qty INT, ts TIMESTAMP",
    "text_lines": "line_id BIGINT, file_name STRING, ts TIMESTAMP, value STRING",
    "import_rows": (
        "row_no BIGINT, batch_name STRING, goods_code STRING, goods_name STRING, "
        "unit_price STRING, qty STRING, in_stock STRING, listed_at STRING, "
        "stock_age STRING, handle_ms STRING"
    ),
    "trace_paths": "path_id BIGINT, path STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of newly landed files.

    The file source tracks which files it has processed in the checkpoint, so
    each landed file is read exactly once and a rewritten file is not re-read.
    A table may be one file or a folder of part files; the source needs a
    pattern to accept either.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(f"{root.rstrip('/')}/{name}.parque[t]")
