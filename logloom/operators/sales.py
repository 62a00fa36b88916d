"""Daily sales calendars and the outcomes of orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.days import on_days
from logloom.functions.logcols import utc_day


def sales_calendar(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sales, quantity and quantity to date of every category on every day
    from ``first`` to ``last``, also on days without sales.

    Sales are added up per category and day before the shuffle. Missing days
    are filled in from one list of days per category. A null category is one
    of its own; a null quantity counts as a sale of nothing.
    """
    empty = "day DATE, category STRING, sales BIGINT, qty BIGINT, qty_to_date BIGINT"
    if last < first:
        return sales.sparkSession.createDataFrame([], empty)
    daily = sales.where(on_days("ts", first, last)).groupBy("category", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
    found = daily.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("day", F.struct("sales", "qty")))).alias("found"))
    dense = found.select("category", "found", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    on_day = F.try_element_at("found", "day")
    to_date = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dense.select("day", "category", F.coalesce(on_day["sales"], F.lit(0)).alias("sales"), F.coalesce(on_day["qty"], F.lit(0)).alias("qty"))
        .withColumn("qty_to_date", F.sum("qty").over(to_date))
    )


def order_outcomes(events: DataFrame) -> DataFrame:
    """How the orders created on each UTC day ended: by the same user's next
    payment, cancellation or new order, however much later.

    Events are put in order per user and hour, so that a busy user's events
    are spread over tasks. Only the last order of an hour can depend on a later
    one; it is settled by the first event of the user's next hour with events.
    Rows repeated with the same ``seq`` count once.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    rows = (
        events.where(F.col("event_type").isin("create", "pay", "cancel")).select("user_id", hour, "seq", "ts", "event_type")
        .repartition("user_id", "hour").dropDuplicates(["user_id", "hour", "seq"])
    )
    event = F.struct(F.unix_micros("ts").alias("at"), "seq", F.col("event_type").alias("type"))
    created = F.col("event.type") == "create"
    rows = rows.select("user_id", "hour", event.alias("event")).withColumn("next", F.lead("event").over(
        Window.partitionBy("user_id", "hour").orderBy("event.at", "event.seq")))

    def ended(by: str):
        return F.count_if(created & (F.col("next.type") == by))

    wait = lambda start: (F.col("next.at") - start).cast("decimal(20,0)")
    hours = rows.groupBy("user_id", "hour").agg(
        F.count_if(created).alias("created"), ended("pay").alias("pay"), ended("cancel").alias("cancel"), ended("create").alias("create"),
        F.sum(F.when(created & (F.col("next.type") == "pay"), wait(F.col("event.at")))).alias("waited"),
        F.min("event").alias("first"), F.max(F.when(created & F.col("next").isNull(), F.col("event.at"))).alias("pending"))
    hours = hours.withColumn("next", F.lead("first").over(Window.partitionBy("user_id").orderBy("hour")))
    later = lambda by: F.sum(F.col(by) + (F.col("pending").isNotNull() & (F.col("next.type") == by)).cast("int"))
    settled = F.when(F.col("next.type") == "pay", wait(F.col("pending")))
    days = hours.where("created > 0").withColumn("next", F.coalesce("next", F.struct(
        F.lit(None).cast("bigint").alias("at"), F.lit(None).cast("bigint").alias("seq"), F.lit("none").alias("type"))))
    return (
        days.groupBy(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"))
        .agg(F.sum("created").alias("created"), later("pay").alias("paid"), later("cancel").alias("cancelled"), later("create").alias("replaced"),
             F.count_if(F.col("pending").isNotNull() & (F.col("next.type") == "none")).alias("open"),
             F.sum(F.coalesce("waited", F.lit(0)) + F.coalesce(settled, F.lit(0))).alias("waited"))
        .select("day", "created", "paid", "cancelled", "replaced", "open",
                F.when(F.col("paid") > 0, F.col("waited").cast("double") / (F.col("paid") * 1e6)).alias("avg_pay_seconds"))
    )
