"""Care of the product metric table: the daily refresh from messages and the
quality report that is read before tags are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["sales_rank_pct", "sales_amt_30d", "sales_qty_30d", "stock_qty", "days_listed", "avg_stock_age", "turnover_days"]


def latest_updates(records: DataFrame) -> DataFrame:
    """The last record per product code and metric, by message and position."""
    order = F.struct("msg_ts", "kafka_partition", "msg_offset", "topic", "pos")
    fields = F.struct("bu_code", "bu_name", "label_code", "label_value")
    return (
        records.where(F.col("sku").isNotNull() & F.col("label_name").isNotNull())
        .groupBy(F.col("sku").alias("goods_sn"), "label_name").agg(F.max_by(fields, order).alias("last"))
        .select("goods_sn", "label_name", "last.*")
    )


def refreshed(base: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``base`` with each update in place of all its rows of that product code
    and metric, and apart from it the updates whose code ``base`` doesn't know."""
    codes = base.where(F.col("goods_sn").isNotNull()).groupBy("goods_sn").agg(F.min("goods_id").alias("goods_id"))
    changed = updates.join(codes, "goods_sn")
    same = base.join(updates.select("goods_sn", "label_name"), ["goods_sn", "label_name"], "left_anti")
    columns = [c for c in base.columns if c != "the_date_cd"]
    return same.select(columns).unionByName(changed.select(columns)), updates.join(codes, "goods_sn", "left_anti")


def quality_report(labels: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """Missing, null, repeated, conflicting and misnamed entries per day and metric.

    Equal rows are counted first, then products, then days. Each step reduces
    map-side, so neither a common row nor a busy product gathers in one task.
    """
    distinct = labels.groupBy(*labels.columns).agg(F.count(F.lit(1)).alias("n"))
    tidy = F.translate(F.trim("label_name"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    by_product, by_day, out = [], [], []
    for i, name in enumerate(metrics):
        own, value = F.col("label_name") == name, F.col("label_value")
        total = lambda where, what, n=F.col("n"): F.sum(F.when(where, n).otherwise(0)).alias(f"{what}_{i}")
        by_product += [
            total(own, "rows"), total(own & value.isNull(), "null_values"), total(own, "repeated", F.col("n") - 1),
            total((tidy == name) & ~own, "misnamed"),
            F.min(F.when(own, value)).alias(f"least_{i}"), F.max(F.when(own, value)).alias(f"most_{i}"),
        ]
        by_day += [F.sum(f"{c}_{i}").alias(f"{c}_{i}") for c in ("rows", "null_values", "repeated", "misnamed")]
        by_day += [F.count_if(F.col("goods_id").isNotNull() & (F.col(f"rows_{i}") == 0)).alias(f"missing_{i}"),
                   F.count_if(F.col(f"least_{i}") < F.col(f"most_{i}")).alias(f"conflicting_{i}")]
        out.append(F.struct(F.lit(name).alias("metric"), *[
            F.col(f"{c}_{i}").alias(c) for c in ("rows", "missing", "null_values", "repeated", "conflicting", "misnamed")]))
    days = distinct.groupBy("the_date_cd", "goods_id").agg(*by_product).groupBy("the_date_cd").agg(*by_day)
    return days.select("the_date_cd", F.inline(F.array(*out)))
