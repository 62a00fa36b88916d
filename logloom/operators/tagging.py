"""Product tagging by the fixed rules, and reshaping of the long metric table.

``goods_label`` is long: one row per product, metric and day. Tagging runs
in a single scan: every rule is evaluated in one projection, so adding rules
adds expressions, not passes over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.tag_rules import (
    METRICS,
    TAG_RULES,
    entity_condition,
    entity_flags,
    row_condition,
    value_condition,
)


def date_cd(day: dt.date) -> str:
    """Day as the yyyyMMdd text used by the ``the_date_cd`` partition column."""
    return day.strftime("%Y%m%d")


def tag_rows(labels: DataFrame, as_of: dt.date, sku: str = "goods_sn") -> DataFrame:
    """One tag record per (metric row, rule that holds on that row).

    Rules are applied literally to each row, so rules that compare two
    different metrics never match a single row; no de-duplication or
    priority is applied.
    """
    hits = F.array_compact(F.array(*[
        F.when(row_condition(r), F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.code).alias("code")))
        for r in TAG_RULES
    ]))
    return (
        labels.select(F.col(sku).alias("sku"), "bu_code", "bu_name", "label_value", F.explode(hits).alias("_hit"))
        .select("sku", "bu_code", "bu_name", "_hit.rule_name", "_hit.code",
                F.lit(date_cd(as_of)).alias("the_date_cd"), "label_value")
    )


def tag_entities(labels: DataFrame, key: str = "goods_id") -> DataFrame:
    """One row per (product, rule) whose condition holds for the product,
    where a comparison on a metric holds if any of the product's rows with
    that metric satisfies it."""
    flags = labels.groupBy(key).agg(*entity_flags())
    hits = F.array_compact(F.array(*[
        F.when(entity_condition(r), F.struct(F.lit(r.no).alias("rule_no"), F.lit(r.code).alias("code")))
        for r in TAG_RULES
    ]))
    return flags.select(key, F.explode(hits).alias("_h")).select(key, "_h.rule_no", "_h.code")


def tag_latest_values(wide: DataFrame, key: str = "sku") -> DataFrame:
    """Rules over one column per metric holding each product's latest value."""
    hits = F.array_compact(F.array(*[
        F.when(value_condition(r), F.struct(F.lit(r.no).alias("rule_no"), F.lit(r.code).alias("code")))
        for r in TAG_RULES
    ]))
    return wide.select(key, F.explode(hits).alias("_h")).select(key, "_h.rule_no", "_h.code")


def pivot_metrics(labels: DataFrame) -> DataFrame:
    """One wide row per (goods_id, the_date_cd): the largest value of each
    known metric, the row count and the count of rows with unknown metric
    names. The metric list is fixed, so no pass is spent discovering it."""
    known = F.col("label_name").isin(*METRICS)
    return labels.groupBy("goods_id", "the_date_cd").agg(
        *[F.max(F.when(F.col("label_name") == m, F.col("label_value"))).alias(m) for m in METRICS],
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(1)).cast("bigint").alias("unknown_rows"),
    )
