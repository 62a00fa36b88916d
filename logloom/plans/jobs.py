"""Batch jobs over a folder of input tables.

Each function takes ``(spark, root)`` and returns a DataFrame. Parameters
that a scheduler would pass (days, thresholds, rule ids) are keyword
arguments with the defaults the jobs run with day to day.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.days import closed_days, month_days
from logloom.operators import (bitmaps, ingest, logs, messages, metrics, patterns, rule_audit, running, sales, segments,
                               tagging)
from logloom.session import run_dir
from logloom.sinks.files import with_upload_partitions, write_partitioned
from logloom.sinks.index import FolderIndex
from logloom.sources import catalog, warehouse
from logloom.streaming import streams
from logloom.sources.splits import plan_splits
from logloom.sources.tables import read_table

log = logging.getLogger("logloom.jobs")

SYS_LOG_COLUMNS = ["id", "user_id", "operation", "time", "gmt_create", "type"]


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sys_log")


# --- access-log statistics -------------------------------------------------

def log_fields_default(spark: SparkSession, root: str) -> DataFrame:
    """Each log row with '空操作' for a missing operation and 0 for a missing time."""
    return logs.default_log_fields(_log(spark, root))


def log_stats_batch(spark: SparkSession, root: str) -> DataFrame:
    """Visits and half-even mean duration per operation over the whole log."""
    return logs.operation_stats(_log(spark, root))


def log_sql_totals_batch(spark: SparkSession, root: str) -> DataFrame:
    """Summed duration and visits per named operation, as batch SQL."""
    _log(spark, root).createOrReplaceTempView("sys_log")
    return spark.sql(
        "SELECT operation, CAST(sum(coalesce(time, 0)) AS BIGINT) AS total_time, count(*) AS visit_count "
        "FROM sys_log WHERE operation IS NOT NULL GROUP BY operation"
    )


def log_sql_int_avg_batch(spark: SparkSession, root: str) -> DataFrame:
    """Integer mean duration (truncated toward zero) and visits per named operation."""
    return logs.operation_int_avg(_log(spark, root))


def latency_bands(spark: SparkSession, root: str) -> DataFrame:
    """Latency band of every log row; rows of exactly 100 ms are dropped."""
    return logs.latency_bands(_log(spark, root))


def operation_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly latency-band mix per operation."""
    return logs.operation_band_counts(_log(spark, root))


def operation_daily_stats(
    spark: SparkSession, root: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Dense daily visits and mean duration per operation."""
    return logs.operation_daily_stats(_log(spark, root), start_date, end_date)


def user_daily_calendar(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 3, 31), n_days: int = 7
) -> DataFrame:
    """Calls per user on each of the last ``n_days`` days up to ``as_of``."""
    return logs.user_daily_calendar(_log(spark, root), as_of, n_days)


def user_recency_report(
    spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """How long ago each user was last seen, with Chinese 'ago' texts."""
    return logs.user_recency_report(_log(spark, root), as_of)


def operation_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Calls and approximate distinct users per operation."""
    return logs.operation_distinct_users_approx(_log(spark, root))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct users per UTC day."""
    return logs.daily_active_users_approx(_log(spark, root))


def operation_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 duration per operation."""
    return logs.operation_time_quantiles_approx(_log(spark, root))


def operation_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running visits, total and mean per operation, one row per log row."""
    return logs.running_operation_stats(_log(spark, root))


def operation_slowest_calls_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The slowest calls of every operation and day, for incident reviews."""
    return logs.slowest_calls(_log(spark, root), k)


def user_session_stats(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Calls and duration of each user's sessions, which end at a pause over ``gap``."""
    return logs.user_sessions(_log(spark, root), gap)


def operation_latency_alerts(
    spark: SparkSession, root: str, factor: float = 2, days: int = 7, min_calls: int = 5
) -> DataFrame:
    """Hours in which an operation was much slower than in the days before."""
    return logs.latency_alerts(_log(spark, root), factor, days, min_calls)


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    return logs.retention_cohorts(_log(spark, root))


# --- topic messages --------------------------------------------------------

def _write_quarantine(spark: SparkSession, bad: DataFrame, name: str) -> str:
    """Land unreadable messages in a side table and log how many there were."""
    path = run_dir(spark, name)
    bad.write.mode("error").parquet(path)
    count = spark.read.parquet(path).count()
    log.info("%s: %d unreadable messages quarantined in %s", name, count, path)
    return path


def log_messages_unpack(spark: SparkSession, root: str, write_quarantine: bool = True) -> DataFrame:
    """Typed access-log rows from JSON-array messages; unreadable messages
    go to a quarantine side table."""
    msgs = read_table(spark, root, "log_messages")
    if write_quarantine:
        _write_quarantine(spark, messages.quarantine(msgs), "log_messages_quarantine")
    return messages.unpack_log_messages(msgs)


def log_messages_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Unpacked access-log records with redeliveries removed, one per id."""
    msgs = read_table(spark, root, "log_messages")
    keep = ["kafka_partition", "msg_offset", "msg_ts"]
    records = messages.unpack_log_messages(msgs, keep=keep)
    return messages.dedup_records(records).drop("msg_ts")


def log_lateness_report(spark: SparkSession, root: str, delays: tuple[int, ...] = (1, 10, 60, 180)) -> DataFrame:
    """Records that a stream would drop as late under each watermark delay, in minutes."""
    return messages.lateness(read_table(spark, root, "log_messages"), list(delays))


def label_messages_extract(spark: SparkSession, root: str, write_quarantine: bool = True) -> DataFrame:
    """Typed product-metric rows from messages in either key spelling."""
    msgs = read_table(spark, root, "label_messages")
    if write_quarantine:
        _write_quarantine(spark, messages.label_quarantine(msgs), "label_messages_quarantine")
    return messages.extract_labels(msgs)


def log_messages_async_parse(
    spark: SparkSession, root: str, timeout_s: float = 600.0, capacity: int = 16
) -> DataFrame:
    """Access-log messages parsed by a bounded number of concurrent calls per
    task; failures and timeouts come back as rows with an error text."""
    msgs = read_table(spark, root, "log_messages").where(F.col("value").isNotNull())
    return messages.async_parse(msgs, timeout_s=timeout_s, capacity=capacity)


# --- product metrics and tagging ------------------------------------------

AS_OF = dt.date(2026, 3, 31)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "goods_label")


def goods_label_filter(
    spark: SparkSession, root: str,
    predicate: str = "label_value <= 90 AND label_value > -1 AND label_name = 'days_listed'",
) -> DataFrame:
    """Metric rows selected by a SQL predicate (pushed into the scan)."""
    return _labels(spark, root).where(F.expr(predicate))


def goods_label_partition_scan(spark: SparkSession, root: str, date_cd: str = "20260331") -> DataFrame:
    """Selected columns of one daily partition of the metric table."""
    cols = ["goods_id", "goods_sn", "bu_code", "label_name", "label_value", "the_date_cd"]
    return warehouse.partition_scan(_labels(spark, root), cols, "the_date_cd", date_cd)


def goods_label_macro_load(
    spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 4, 1),
    predicate: str = "the_date_cd = '#{now(),yyyyMMdd,-,1}'",
) -> DataFrame:
    """Metric rows chosen by a predicate with date or number macros."""
    return warehouse.macro_load(_labels(spark, root), predicate, as_of)


def goods_label_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per product and day with a column per metric."""
    return tagging.pivot_metrics(_labels(spark, root))


def goods_tag_rows(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tag records per metric row of the as-of day, rules applied row by row."""
    day = _labels(spark, root).where(F.col("the_date_cd") == tagging.date_cd(as_of))
    return tagging.tag_rows(day, as_of)


def goods_tag_entities(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tags per product, combining the product's metric rows of the as-of day."""
    day = _labels(spark, root).where(F.col("the_date_cd") == tagging.date_cd(as_of))
    return tagging.tag_entities(day)


def goods_label_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Faulty entries per day and metric, to be looked at before tagging."""
    return metrics.quality_report(_labels(spark, root))


def goods_label_refresh(
    spark: SparkSession, root: str, base_day: dt.date = dt.date(2026, 3, 25), as_of: dt.date = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Today's partition of the metric table: that of ``base_day`` with the
    messages of the days since applied.

    Only the partition of ``as_of`` is replaced in ``out_dir``. Unreadable
    messages and updates for unknown product codes go to side tables.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_ts") / 86400).cast("int"))
    news = read_table(spark, root, "label_messages").where((day > F.lit(base_day)) & (day <= F.lit(as_of)))
    _write_quarantine(spark, messages.label_quarantine(news), "goods_label_refresh_quarantine")
    records = messages.extract_labels(news, keep=["msg_ts", "kafka_partition", "msg_offset", "topic"])
    base = _labels(spark, root).where(F.col("the_date_cd") == tagging.date_cd(base_day))
    rows, unknown = metrics.refreshed(base, metrics.latest_updates(records))
    unknown.write.parquet(run_dir(spark, "goods_label_refresh_unknown"))
    path = f"{out_dir or run_dir(spark, 'goods_label')}/the_date_cd={tagging.date_cd(as_of)}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).withColumn("the_date_cd", F.lit(tagging.date_cd(as_of)))


def rule_catalog_join(spark: SparkSession, root: str, tag_id: int | None = 101) -> DataFrame:
    """A tag's rules with its business unit, in priority order."""
    return segments.rule_catalog(read_table(spark, root, "compute_rule"), read_table(spark, root, "tags_info"), tag_id)


def rule_catalog_audit(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Faults of the rule catalog, and the products of every rule, before the tag build."""
    return rule_audit.audit_rules(spark, _labels(spark, root), read_table(spark, root, "compute_rule"),
                                  read_table(spark, root, "tags_info"), tagging.date_cd(as_of))


def rules_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's rules gathered into one ordered list."""
    return segments.rules_by_tag(read_table(spark, root, "compute_rule"), read_table(spark, root, "tags_info"))


def _segments(spark, root, days, rule_ids=None):
    return segments.rule_segments(spark, _labels(spark, root), read_table(spark, root, "compute_rule"),
                                  days, rule_ids)


def rule_tree_segments(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Members of every rule's tree of SQL leaves on the as-of day."""
    return _segments(spark, root, [tagging.date_cd(as_of)]).select("rule_id", "source_id", "goods_id")


def _tiers(spark, root, as_of):
    return segments.exclusive_tiers(_segments(spark, root, [tagging.date_cd(as_of)]))


def exclusive_tiers(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each product in the first rule of its tag, by priority, that holds it."""
    return _tiers(spark, root, as_of).select("source_id", "goods_id", "rule_id")


def segment_sizes(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exclusive member count of every rule."""
    return segments.segment_sizes(_tiers(spark, root, as_of), read_table(spark, root, "compute_rule"))


def tag_tier_performance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Products, 30-day sales and stock of every rule's exclusive tier."""
    day = _labels(spark, root).where(F.col("the_date_cd") == tagging.date_cd(as_of))
    return segments.tier_performance(_tiers(spark, root, as_of), day, read_table(spark, root, "compute_rule"),
                                     read_table(spark, root, "tags_info"))


def segment_pack(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Exclusive members of each rule packed as 4096-byte bitmaps per bucket."""
    packed = segments.pack_segments(_tiers(spark, root, as_of))
    return packed.select("source_id", "rule_id", "bucket", "bitmap", "members")


def segment_unpack(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Packed member bitmaps read back into one row per rule and product."""
    path = run_dir(spark, "segment_pack")
    segment_pack(spark, root, as_of).write.parquet(path)
    return segments.unpack_segments(spark.read.parquet(path))


def _pair(spark, root, as_of, rule_a, rule_b):
    segs = _segments(spark, root, [tagging.date_cd(as_of)], [rule_a, rule_b])
    return segments.segment_pair(segs, rule_a, rule_b)


def segment_union(spark: SparkSession, root: str, as_of: dt.date = AS_OF, rule_a: int = 1001, rule_b: int = 1002) -> DataFrame:
    """Products in either of two rule segments."""
    return _pair(spark, root, as_of, rule_a, rule_b).select("goods_id")


def segment_intersect(spark: SparkSession, root: str, as_of: dt.date = AS_OF, rule_a: int = 1001, rule_b: int = 1002) -> DataFrame:
    """Products in both of two rule segments."""
    return _pair(spark, root, as_of, rule_a, rule_b).where("in_a AND in_b").select("goods_id")


def segment_except(spark: SparkSession, root: str, as_of: dt.date = AS_OF, rule_a: int = 1001, rule_b: int = 1002) -> DataFrame:
    """Products in the first rule segment but not the second."""
    return _pair(spark, root, as_of, rule_a, rule_b).where("in_a AND NOT in_b").select("goods_id")


def tag_overlap_matrix(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Products shared by each pair of rules of a tag, before tiers."""
    return segments.overlap_matrix(_segments(spark, root, [tagging.date_cd(as_of)]))


def tag_segment_changes(
    spark: SparkSession, root: str, day_old: dt.date = dt.date(2026, 3, 30), day_new: dt.date = dt.date(2026, 3, 31)
) -> DataFrame:
    """Products that entered or left each rule between two days."""
    old, new = tagging.date_cd(day_old), tagging.date_cd(day_new)
    return segments.segment_changes(_segments(spark, root, [old, new]), old, new)


# --- event patterns --------------------------------------------------------

def order_pay_timeout(spark: SparkSession, root: str, within: dt.timedelta = dt.timedelta(seconds=1)) -> DataFrame:
    """Each order creation as paid in time ('success') or 'timeout'."""
    return patterns.match_next(read_table(spark, root, "order_events"), within)


def latency_sequence_match(spark: SparkSession, root: str, within: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Per user, a start followed by green, yellow, red and danger calls within the bound."""
    return patterns.match_sequence(_log(spark, root), within)


def tag_snapshot_build(spark: SparkSession, root: str, as_of: dt.date = AS_OF, index_path: str | None = None) -> DataFrame:
    """Evaluate every tag's rule trees, make tiers exclusive, pack members
    and upsert one snapshot document per rule and day into the index."""
    rules = read_table(spark, root, "compute_rule")
    tags = read_table(spark, root, "tags_info")
    create_date = as_of.isoformat()
    docs = segments.snapshot_documents(_tiers(spark, root, as_of), rules, tags, create_date)
    store = FolderIndex(index_path or run_dir(spark, "tag_snapshots"))
    store.upsert_partitions(docs, "create_date")
    saved = store.read(spark, SNAPSHOT_SCHEMA).where(F.col("create_date") == create_date)
    for r in saved.select("rule_id", "members").collect():
        log.info("tag snapshot %s: rule %s has %s members", create_date, r["rule_id"], r["members"])
    return saved.select(*SNAPSHOT_COLUMNS)


SNAPSHOT_COLUMNS = ["doc_id", "tag_id", "rule_id", "rule_name", "code", "bu_code", "rule_order", "create_date",
                    "members", "buckets"]
SNAPSHOT_SCHEMA = (
    "doc_id STRING, tag_id BIGINT, rule_id BIGINT, rule_name STRING, code STRING, bu_code STRING, "
    "rule_order INT, create_date STRING, members BIGINT, "
    "buckets ARRAY<STRUCT<bucket: BIGINT, bitmap_hex: STRING>>"
)


def tag_segment_history(
    spark: SparkSession, root: str, start_day: dt.date = dt.date(2026, 3, 25), end_day: dt.date = AS_OF,
    index_path: str | None = None,
) -> DataFrame:
    """Daily member count of every rule, from the snapshot documents that are
    built for each day of the range."""
    index = index_path or run_dir(spark, "tag_snapshots")
    days = [start_day + dt.timedelta(days=i) for i in range((end_day - start_day).days + 1)]
    for day in days:
        tag_snapshot_build(spark, root, day, index)
    stored = FolderIndex(index).read(spark, SNAPSHOT_SCHEMA) if days else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return segments.snapshot_counts(stored.where(F.col("create_date").between(start_day.isoformat(), end_day.isoformat())))


def tag_audience_build(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, any_of: tuple[int, ...] = (1011, 1012),
    all_of: tuple[int, ...] = (1023,), none_of: tuple[int, ...] = (1031,), index_path: str | None = None,
) -> DataFrame:
    """Products of a campaign, from the packed segments in the day's snapshot
    documents: in any, in all and in none of the given rules."""
    index = index_path or run_dir(spark, "tag_snapshots")
    tag_snapshot_build(spark, root, as_of, index)
    stored = FolderIndex(index).read(spark, SNAPSHOT_SCHEMA).where(F.col("create_date") == as_of.isoformat())
    return bitmaps.combine(bitmaps.stored_segments(stored), list(any_of), list(all_of), list(none_of))


# --- staged rows, paths and files -----------------------------------------

def import_rows_conform(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Type staged text columns by the column spec; write valid rows to a
    typed table, invalid rows with reasons to a reject table, and log the
    reject count per column."""
    conformed = ingest.conform(read_table(spark, root, "import_rows"))
    out = out_dir or run_dir(spark, "import_rows")
    conformed.write.mode("overwrite").parquet(f"{out}/conformed")
    saved = spark.read.parquet(f"{out}/conformed")
    saved.where(F.size("bad_columns") == 0).drop("bad_columns").write.mode("overwrite").parquet(f"{out}/typed")
    (read_table(spark, root, "import_rows").join(saved.where(F.size("bad_columns") > 0).select("row_no", "bad_columns"), "row_no")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    for r in ingest.reject_counts(saved).collect():
        log.info("import_rows: %s rejected values in %s", r["count"], r["column"])
    return saved


def import_spec_load(
    spark: SparkSession, root: str, spec: list[ingest.ColumnSpec] = ingest.LOAD_SPEC, out_dir: str | None = None
) -> DataFrame:
    """Load the staged rows that fit ``spec`` into a typed table. Other rows go
    to a reject table with the names of their failing columns, which are counted."""
    out = out_dir or run_dir(spark, "spec_load")
    rows = ingest.typed_and_staged(read_table(spark, root, "import_rows"), spec)
    rows.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.schema(rows.schema).parquet(f"{out}/checked")
    good = F.size("bad_columns") == 0
    checked.where(good).select("typed.*").write.mode("overwrite").parquet(f"{out}/typed")
    checked.where(~good).select("staged.*", "bad_columns").write.mode("overwrite").parquet(f"{out}/rejects")
    for r in ingest.reject_counts(checked).collect():
        log.info("import_spec_load: %s rejected values in %s", r["count"], r["column"])
    return spark.read.parquet(f"{out}/typed")


def log_scan_splits(spark: SparkSession, root: str, column: str = "user_id", splits: int = 16) -> DataFrame:
    """Ranges of ``column`` by which parallel connections can read the log in
    parts of similar size."""
    return spark.createDataFrame(plan_splits(_log(spark, root), column, splits), "split INT, lower BIGINT, upper BIGINT, rows BIGINT")


def import_rows_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with camel-case names, trimmed text and padded codes."""
    return ingest.standardize(read_table(spark, root, "import_rows"))


def import_duration_totals(spark: SparkSession, root: str, separator: str = ":") -> DataFrame:
    """Per staging batch, summed stock ages and handling times as text."""
    return ingest.duration_totals(read_table(spark, root, "import_rows"), separator)


def trace_path_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vertex ids in traversal paths and how many paths touch each."""
    return ingest.path_vertices(read_table(spark, root, "trace_paths"))


PARTITIONED_LOG_SCHEMA = (
    "id BIGINT, user_id BIGINT, operation STRING, time INT, gmt_create TIMESTAMP, type INT, "
    "upload_month STRING, upload_date STRING"
)


def sys_log_partitioned_write(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the access log under upload_month=/upload_date= folders and read
    it back; partition values stay strings."""
    out = out_dir or run_dir(spark, "sys_log_by_day")
    rows = _log(spark, root).select(*SYS_LOG_COLUMNS)
    write_partitioned(with_upload_partitions(rows), out, ["upload_month", "upload_date"])
    return spark.read.schema(PARTITIONED_LOG_SCHEMA).parquet(out)


def category_sales_calendar(
    spark: SparkSession, root: str, month: str = "2026-03", days: tuple[dt.date, dt.date] | None = None, closed: bool = True
) -> DataFrame:
    """Sales of every category and day of a ``month``, or of a range of
    ``days`` that holds both its ends (``closed``) or neither."""
    first, last = closed_days(*days, closed) if days else month_days(month)
    return sales.sales_calendar(read_table(spark, root, "category_sale"), first, last)


def order_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day of creation that were paid, cancelled, replaced or left open."""
    return sales.order_outcomes(read_table(spark, root, "order_events"))


def category_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running quantity total per category, one row per sale in sale_id order."""
    return running.running_totals(
        read_table(spark, root, "category_sale").select("sale_id", "category", "qty"),
        ["category"], ["sale_id"], {"running_total": F.col("qty")}, "running_rows",
    ).select("sale_id", "category", "running_total", "running_rows")


def token_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count per token, one row per token occurrence in line order."""
    tokens = streams.line_tokens(read_table(spark, root, "text_lines"))
    return running.running_totals(tokens, ["token"], ["line_id", "pos"], {}, "running_count").select(
        "line_id", "pos", "token", "running_count")


def rule_tables_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Register the rule tables under their bare names for rule SQL and
    report each table's columns and row count."""
    found = [name for name in catalog.discover_folder_tables(root) if name in catalog.RULE_TABLES]
    return catalog.register_folder_tables(spark, root, found)
