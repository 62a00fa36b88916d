"""Streaming product-metric jobs: routing records by key, tagging metric
rows into a search index, and per-product tag sets from the latest values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.tag_rules import METRICS
from logloom.operators.messages import extract_labels
from logloom.operators.tagging import tag_latest_values, tag_rows
from logloom.sinks import table
from logloom.sinks.index import FolderIndex
from logloom.streaming.runner import run_to_end

# Route names by route key; any other key, or none, goes to DEVELOPMENT.
ROUTES = {0: "DEVELOPMENT", 1: "GLOBAL_BI_LOG", 2: "TABLEAU_LOG"}
DEFAULT_ROUTE = "DEVELOPMENT"

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def route_name(key: str = "route"):
    out = F.lit(DEFAULT_ROUTE)
    for k, name in sorted(ROUTES.items(), reverse=True):
        out = F.when(F.col(key) == F.lit(k), F.lit(name)).otherwise(out)
    return out


def routed(records: DataFrame) -> DataFrame:
    v = F.col("label_value")
    # Truncation toward zero; values outside the 32-bit range become null.
    as_int = F.when(~F.isnan(v) & (v > INT_MIN - 1) & (v < INT_MAX + 1), v.cast("int"))
    return records.select("kafka_partition", "msg_offset", "pos", "label_code", as_int.cast("int").alias("label_value"),
                          route_name().alias("route_name"))


ROUTED_SCHEMA = "kafka_partition INT, msg_offset BIGINT, pos INT, label_code STRING, label_value INT, route_name STRING"


def route_split(spark: SparkSession, messages: DataFrame, out: str, deliver: str = "TABLEAU_LOG") -> DataFrame:
    """Write every record under ``route_name=<route>/`` in one pass; the
    ``deliver`` route is the folder ``route_name=TABLEAU_LOG``."""
    run_to_end(routed(extract_labels(messages)), f"{out}/checkpoint", path=f"{out}/routes", partition_by=["route_name"])
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{out}/routes")


TAG_DOCUMENT_SCHEMA = "sku STRING, bu_code STRING, bu_name STRING, code STRING, rule_name STRING, the_date_cd STRING"


def tag_rows_index(spark: SparkSession, messages: DataFrame, out: str, as_of: dt.date) -> DataFrame:
    """Tag every metric record by the fixed rules in one pass and append
    each tag record (without the metric value) to a search index in bulk."""
    records = extract_labels(messages, keep=[])
    docs = tag_rows(records, as_of, sku="sku").select("sku", "bu_code", "bu_name", "code", "rule_name", "the_date_cd")
    index = FolderIndex(f"{out}/index")

    def send(batch: DataFrame, batch_id: int) -> None:
        index.append(batch)

    run_to_end(docs, f"{out}/checkpoint", sink=send)
    return index.read(spark, TAG_DOCUMENT_SCHEMA)


LATEST_SCHEMA = (
    "sku STRING, label_name STRING, label_value DOUBLE, "
    "ord STRUCT<msg_ts: TIMESTAMP, kafka_partition: INT, msg_offset: BIGINT, pos: INT>"
)
TAGS_SCHEMA = "sku STRING, rule_no INT, code STRING"


def tag_entities_stream(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """Per product, the tags that hold on the latest value of each metric
    (by msg_ts, partition, offset, position); a product's whole tag set is
    replaced whenever one of its metrics changes, so tags can be withdrawn.

    Both tables are versioned per micro-batch: the latest-value table by
    (sku, label_name), and the tag table by sku. Only products touched by
    the batch are re-evaluated."""
    records = extract_labels(messages, keep=["msg_ts", "kafka_partition", "msg_offset"])
    latest_path, tags_path = f"{out}/latest", f"{out}/tags"

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        ord_ = F.struct("msg_ts", "kafka_partition", "msg_offset", "pos").alias("ord")
        fresh = batch.where(F.col("sku").isNotNull() & F.col("label_name").isNotNull()).select(
            "sku", "label_name", "label_value", ord_)
        old = table.read_version(s, latest_path, LATEST_SCHEMA, before=batch_id)
        latest = old.unionByName(fresh).groupBy("sku", "label_name").agg(
            F.max_by(F.struct("label_value", "ord"), "ord").alias("_v")).select("sku", "label_name", "_v.label_value", "_v.ord")
        table.write_version(latest, latest_path, batch_id)
        latest = table.read_version(s, latest_path, LATEST_SCHEMA)
        touched = fresh.select("sku").distinct()
        wide = (latest.join(touched, "sku", "left_semi").groupBy("sku")
                .agg(*[F.max(F.when(F.col("label_name") == m, F.col("label_value"))).alias(m) for m in METRICS]))
        old_tags = table.read_version(s, tags_path, TAGS_SCHEMA, before=batch_id)
        new_tags = old_tags.join(touched, "sku", "left_anti").unionByName(tag_latest_values(wide, "sku"))
        table.write_version(new_tags, tags_path, batch_id)

    run_to_end(records, f"{out}/checkpoint", sink=merge)
    return table.read_version(spark, tags_path, TAGS_SCHEMA)
