"""Unpacking of topic messages into typed records, with quarantine,
de-duplication of redelivered records and a bounded-concurrency parse path.

The message frame has the columns of a Kafka record as Spark exposes it:
``topic, kafka_partition, msg_offset, msg_ts, value`` (text). Everything here
works on batch and streaming frames alike, except ``dedup_records``, which a
stream would express with ``dropDuplicatesWithinWatermark``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.records import (
    LABEL_RECORD_KEYS,
    LOG_RECORD_FIELDS,
    TEXT_ARRAY_OF_MAPS,
    is_unreadable,
    number,
    only_element,
    parse_outer,
    text_record_schema,
    typed,
    unreadable_reason,
)

COORDINATES = ["topic", "kafka_partition", "msg_offset"]
LOG_RECORD_COLUMNS = [out for _, out, _ in LOG_RECORD_FIELDS]


def _parsed(messages: DataFrame, schema) -> DataFrame:
    """``messages`` with their parsed value. The optimizer copies a plain
    column into every expression that uses it; one that comes out of a
    generator is worked out once per message."""
    outer = F.explode(F.array(parse_outer(F.col("value"), schema))).alias("_outer")
    return messages.select("*", outer).withColumn("_parsed", only_element(F.col("_outer")))


def quarantine(messages: DataFrame, schema=None) -> DataFrame:
    """Messages that cannot be unpacked, with their raw text and a reason."""
    schema = schema or text_record_schema([k for k, _, _ in LOG_RECORD_FIELDS])
    p = _parsed(messages, schema)
    bad = is_unreadable(F.col("value"), F.col("_parsed"))
    return p.where(bad).select(*COORDINATES, "msg_ts", F.col("value").alias("raw_value"),
                               unreadable_reason(F.col("value"), F.col("_parsed")).alias("reason"))


def unpack_log_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed access-log row per element of each readable message.

    ``pos`` is the element's 0-based index. Null and empty messages give no
    rows; unreadable ones give none here and appear in ``quarantine``.
    """
    keep = keep if keep is not None else COORDINATES
    schema = text_record_schema([k for k, _, _ in LOG_RECORD_FIELDS])
    p = _parsed(messages, schema).where(~is_unreadable(F.col("value"), F.col("_parsed")))
    rows = p.select(*keep, F.posexplode("_parsed").alias("pos", "_r"))
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[typed(F.col("_r")[key], kind).alias(out) for key, out, kind in LOG_RECORD_FIELDS],
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """Keep one copy per non-null record id: the one from the earliest
    message by (msg_ts, kafka_partition, msg_offset, pos). Records without an
    id are all kept. Ids are spread by hash, and each is reduced map-side
    before the shuffle."""
    order = F.struct("msg_ts", "kafka_partition", "msg_offset", "pos")
    cols = [c for c in records.columns if c not in ("id",)]
    first = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*cols), order).alias("_k"))
        .select("id", "_k.*")
        .select(*records.columns)
    )
    return first.unionByName(records.where(F.col("id").isNull()))


def lateness(messages: DataFrame, delays: list[int]) -> DataFrame:
    """Records that come more than each delay (minutes) behind the newest
    record of all earlier messages, as a watermark would see them.

    The newest record so far is found in two steps, over the minutes and then
    within each minute, so that no task has to go through all messages.
    """
    order = ["msg_ts", "kafka_partition", "msg_offset", "topic"]
    records = unpack_log_messages(messages, keep=order).where(F.col("gmt_create").isNotNull())
    at = F.unix_micros("gmt_create")
    by_message = records.groupBy(*order).agg(F.max(at).alias("newest"), F.collect_list(at).alias("times")).withColumn(
        "minute", F.floor(F.unix_seconds("msg_ts") / 60))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    minutes = by_message.groupBy("minute").agg(F.max("newest").alias("newest")).select(
        "minute", F.max("newest").over(earlier(Window.orderBy("minute"))).alias("before"))
    seen = F.greatest("before", F.max("newest").over(earlier(Window.partitionBy("minute").orderBy(*order))))
    # The window has to come before the explode, or it would run over records.
    behind = by_message.join(minutes, "minute").select("times", seen.alias("seen")).select(F.explode("times").alias("at"), "seen")
    late = {d: F.col("seen") - F.col("at") > d * 60_000_000 for d in delays}
    hours = behind.groupBy(F.floor(F.col("at") / 3_600_000_000).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(where).alias(f"late_{d}") for d, where in late.items()])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    rows = [F.struct(F.lit(d).cast("int").alias("delay_minutes"), total("records").alias("records"),
                     total(f"late_{d}").alias("late_records"), F.count_if(F.col(f"late_{d}") > 0).alias("late_hours")) for d in late]
    return hours.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def extract_labels(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed product-metric row per element of each readable message.

    Both key spellings are accepted: ``lable_*`` when the key is present,
    else ``label_*``. ``label_value`` takes numbers and numeric text;
    ``route`` is the integer ``type`` key.
    """
    keep = keep if keep is not None else ["kafka_partition", "msg_offset"]
    p = _parsed(messages, TEXT_ARRAY_OF_MAPS).where(~is_unreadable(F.col("value"), F.col("_parsed")))
    rows = p.select(*keep, F.posexplode("_parsed").alias("pos", "_m"))
    m = F.col("_m")

    def either(suffix: str) -> Column:
        old, new = f"lable_{suffix}", f"label_{suffix}"
        return F.when(F.map_contains_key(m, old), m[old]).otherwise(m[new])

    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        m["goods_sn"].alias("sku"),
        m["bu_code"].alias("bu_code"),
        m["bu_name"].alias("bu_name"),
        either("code").alias("label_code"),
        either("name").alias("label_name"),
        number(either("value")).alias("label_value"),
        m["type"].try_cast("int").alias("route"),
    )


def label_quarantine(messages: DataFrame) -> DataFrame:
    return quarantine(messages, TEXT_ARRAY_OF_MAPS)


# --- bounded-concurrency per-message calls ---------------------------------

_INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _as_int(v, bits: int):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and _INT.match(v):
        n = int(v)
    else:
        return None
    return n if -(1 << (bits - 1)) <= n < (1 << (bits - 1)) else None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse_log_message(value: str | None) -> list[dict]:
    """Parse one message into record dicts (the per-message call of
    ``async_parse``). Raises ``ValueError`` for an unreadable message."""
    if value is None:
        return []
    data = json.loads(value)
    if not isinstance(data, list) or any(not isinstance(e, dict) for e in data):
        raise ValueError("not a JSON array of objects")
    out = []
    for pos, e in enumerate(data):
        ms = _as_int(e.get("gmtCreate"), 64)
        out.append({
            "pos": pos,
            "id": _as_int(e.get("id"), 64),
            "user_id": _as_int(e.get("userId"), 64),
            "username": _as_text(e.get("username")),
            "operation": _as_text(e.get("operation")),
            "time": _as_int(e.get("time"), 32),
            "method": _as_text(e.get("method")),
            "params": _as_text(e.get("params")),
            "ip": _as_text(e.get("ip")),
            "gmt_create": None if ms is None else pd.Timestamp(ms, unit="ms", tz="UTC"),
            "type": _as_int(e.get("type"), 32),
        })
    return out


ASYNC_PARSE_SCHEMA = (
    "topic STRING, kafka_partition INT, msg_offset BIGINT, pos INT, id BIGINT, user_id BIGINT, "
    "username STRING, operation STRING, time INT, method STRING, params STRING, ip STRING, "
    "gmt_create TIMESTAMP, type INT, error STRING"
)


# Rows that a task gathers before it hands them on. Their number, not that of
# the messages it was given, sets the memory that a task takes.
HANDED_ON = 2000


def async_parse(
    messages: DataFrame,
    call: Callable[[str | None], list[dict]] = parse_log_message,
    timeout_s: float = 600.0,
    capacity: int = 16,
) -> DataFrame:
    """Run ``call`` on every message with at most ``capacity`` calls in
    flight per task. Results come back in completion order. A call that
    raises gives one row with ``error`` set; a call still running after
    ``timeout_s`` gives one error row and its late result is discarded."""
    fields = [f.strip().split(" ")[0] for f in ASYNC_PARSE_SCHEMA.split(",")]
    record_fields = [f for f in fields if f not in COORDINATES + ["error"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time

        pool = ThreadPoolExecutor(max_workers=capacity)
        try:
            for pdf in batches:
                rows: list[dict] = []
                pending: dict = {}
                items = iter(pdf[COORDINATES + ["value"]].itertuples(index=False))

                def emit(meta, result=None, error=None):
                    if error is not None:
                        rows.append({**meta, **{f: None for f in record_fields}, "error": error})
                    else:
                        rows.extend({**meta, **{f: None for f in record_fields}, **r, "error": None} for r in result)

                def submit_next() -> bool:
                    item = next(items, None)
                    if item is None:
                        return False
                    meta = {"topic": item[0], "kafka_partition": item[1], "msg_offset": item[2]}
                    submit(meta, item[3])
                    return True

                def submit(meta, value) -> None:
                    begun: list[float] = []  # filled when a thread takes the call

                    def timed():
                        begun.append(time.monotonic())
                        return call(value)

                    pending[pool.submit(timed)] = (meta, value, begun)

                more = True
                while more and len(pending) < capacity:
                    more = submit_next()
                while pending:
                    now = time.monotonic()
                    deadline = min((b[0] if b else now) for _, _, b in pending.values()) + timeout_s
                    done, _ = wait(list(pending), timeout=max(0.0, deadline - now), return_when=FIRST_COMPLETED)
                    for fut in done:
                        meta, _, _ = pending.pop(fut)
                        try:
                            emit(meta, result=fut.result())
                        except Exception as exc:  # an unreadable message becomes an error row
                            emit(meta, error=f"{type(exc).__name__}: {exc}" or "error")
                    now = time.monotonic()
                    hung = [f for f, (_, _, b) in pending.items() if b and now - b[0] >= timeout_s and not f.done()]
                    for fut in hung:
                        emit(pending.pop(fut)[0], error=f"timeout after {timeout_s}s")
                    if hung:  # their threads are lost: waiting calls move to new ones
                        pool.shutdown(wait=False)
                        pool = ThreadPoolExecutor(max_workers=capacity)
                        for fut in [f for f in pending if f.cancel()]:
                            submit(*pending.pop(fut)[:2])
                    while more and len(pending) < capacity:
                        more = submit_next()
                    if len(rows) >= HANDED_ON or not pending:
                        yield pd.DataFrame(rows, columns=fields, dtype=object)  # floats would round long ids
                        rows.clear()
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return messages.select(*COORDINATES, "value").mapInPandas(run, ASYNC_PARSE_SCHEMA)
