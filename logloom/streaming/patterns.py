"""Streaming pattern matching per key on event time.

Rows come unsorted and in any micro-batch. A start event is decided only once
the watermark has passed its deadline (start + bound), because from then on no
row that could change the decision can still arrive. Decided starts are
emitted once and are final; state keeps only rows that later starts can need.

A busy key is split by time into buckets. Every row goes to its own bucket,
where it may start a pattern. Rows within the bound of the bucket's start also
go to the one before, where they may only end a pattern.

A call of the state function costs far more than a row does, so the buckets of
all keys are dealt to a fixed number of slots. Each slot keeps the rows of its
buckets in one state and matches them together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from logloom.operators.patterns import latency_stage

ORDER_OUTPUT = "create_seq BIGINT, user_id STRING, status STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, pay_seq BIGINT"
SEQUENCE_OUTPUT = (
    "start_id BIGINT, user_id BIGINT, green_id BIGINT, yellow_id BIGINT, red_id BIGINT, danger_id BIGINT, "
    "start_ts TIMESTAMP, end_ts TIMESTAMP"
)

BUCKET = dt.timedelta(days=1)
SLOTS = 256


def _micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def _time(us: np.ndarray) -> pd.Series:
    return pd.Series(pd.to_datetime(us, unit="us", utc=True))


def _ids(frame: pd.DataFrame, at: np.ndarray) -> pd.Series:
    """The ids of the rows ``at``; null where a row has none."""
    ids = frame["id"].to_numpy()[at]
    return pd.Series(ids, dtype="Int64").mask(frame["no_id"].to_numpy()[at])


def _packed(rows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(rows, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(state: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(state).read_pandas()


def _matched(rows: DataFrame, ts: str, width: int, bucket: dt.timedelta, output: str,
             match: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Decide every start in ``rows`` (user_id, id, kind and the event time
    ``ts``) once its deadline, ``width`` microseconds later, has passed.

    ``match`` gets whole buckets, numbered in ``lane``, with their rows in order
    of time and id. It returns the matches of the starts that are ``due``.
    """
    size = max(width, _micros(bucket))
    at = F.unix_micros(ts)
    past = F.pmod(at, F.lit(size))
    starts = F.when(past < width, F.array(at - past, at - past - size)).otherwise(F.array(at - past))
    dealt = rows.select(
        "user_id", F.coalesce("id", F.lit(0)).alias("id"), F.isnull("id").alias("no_id"), "kind", ts, at.alias("at"),
        F.explode(starts).alias("bucket"),
    ).withColumn("slot", F.pmod(F.xxhash64("user_id", "bucket"), F.lit(SLOTS)))
    columns = ["user_id", "id", "no_id", "kind", "at", "bucket"]

    def step(key: tuple, new: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        saved = [_unpacked(state.get[0])] if state.exists else []
        seen = pd.concat([*saved, *(part[columns] for part in new if len(part))], ignore_index=True)
        passed = seen["at"] + width <= watermark * 1000
        found = None
        if passed.any():
            lane = seen.groupby(["user_id", "bucket"], dropna=False, sort=False).ngroup()
            ordered = seen.assign(lane=lane, due=passed & (seen["at"] < seen["bucket"] + size))
            found = match(ordered.sort_values(["lane", "at", "no_id", "id"], ignore_index=True))
        later = seen[~passed]
        if len(later):
            state.update((_packed(later),))
            state.setTimeoutTimestamp(max((int(later["at"].min()) + width) // 1000, watermark) + 1)
        else:
            state.remove()
        if found is not None and len(found):
            yield found

    return dealt.groupBy("slot").applyInPandasWithState(
        step, output, "rows BINARY", "append", GroupStateTimeout.EventTimeTimeout)


def order_timeouts(events: DataFrame, within: dt.timedelta = dt.timedelta(seconds=1),
                   delay: str = "20 minutes", first: str = "create", second: str = "pay",
                   bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Streaming form of ``patterns.match_next`` with a watermark ``delay``."""
    width = _micros(within)
    is_kind = lambda kind: F.coalesce((F.col("event_type") == kind).cast("int"), F.lit(0))
    rows = (events.where("ts IS NOT NULL").withWatermark("ts", delay)
            .select("user_id", F.col("seq").alias("id"), (is_kind(first) + 2 * is_kind(second)).alias("kind"), "ts"))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[~rows.duplicated(["lane", "id", "no_id"])]
        lane, at, kind = (rows[c].to_numpy() for c in ("lane", "at", "kind"))
        start = np.flatnonzero(rows["due"].to_numpy() & (kind & 1 > 0))
        after = np.minimum(start + 1, len(rows) - 1)
        soon = (after > start) & (lane[after] == lane[start]) & (at[after] < at[start] + width)
        paid = soon & (kind[after] & 2 > 0)
        decided = paid | ~soon
        start, after, paid = start[decided], after[decided], paid[decided]
        return pd.DataFrame({
            "create_seq": _ids(rows, start),
            "user_id": rows["user_id"].to_numpy()[start],
            "status": np.where(paid, "success", "timeout"),
            "start_ts": _time(at[start]),
            "end_ts": _time(np.where(paid, at[after], at[start] + width)),
            "pay_seq": _ids(rows, after).where(paid),
        })

    return _matched(rows, "ts", width, bucket, ORDER_OUTPUT, match)


def latency_sequences(records: DataFrame, within: dt.timedelta = dt.timedelta(minutes=10),
                      delay: str = "3 hours", bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Streaming form of ``patterns.match_sequence`` over access-log records."""
    width = _micros(within)
    rows = (records.where("user_id IS NOT NULL AND gmt_create IS NOT NULL").withWatermark("gmt_create", delay)
            .select("user_id", "id", latency_stage(F.col("time")).alias("kind"), "gmt_create"))

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[~rows.duplicated(["lane", "id"]) | rows["no_id"]]
        lane, at, kind = (rows[c].to_numpy() for c in ("lane", "at", "kind"))
        end = len(rows)
        found = [np.flatnonzero(rows["due"].to_numpy())]
        for stage in (1, 2, 3, 4):
            # For each row, the next one of this stage; ``end`` if there is none.
            here = np.where(kind == stage, np.arange(end), end)
            following = np.append(np.minimum.accumulate(here[::-1])[::-1][1:], [end, end])
            found.append(following[found[-1]])
        start, danger = found[0], np.minimum(found[-1], end - 1)
        whole = (found[-1] < end) & (lane[danger] == lane[start]) & (at[danger] < at[start] + width)
        start, *stages = (at_stage[whole] for at_stage in found)
        names = ["green_id", "yellow_id", "red_id", "danger_id"]
        return pd.DataFrame({
            "start_id": _ids(rows, start),
            "user_id": rows["user_id"].to_numpy()[start],
            **{name: _ids(rows, at_stage) for name, at_stage in zip(names, stages)},
            "start_ts": _time(at[start]),
            "end_ts": _time(at[stages[-1]]),
        })

    return _matched(rows, "gmt_create", width, bucket, SEQUENCE_OUTPUT, match)


def run_order_timeouts(spark, events: DataFrame, out: str, within: dt.timedelta = dt.timedelta(seconds=1),
                       delay: str = "20 minutes", bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Run the create-then-pay stream into files and return every decided
    create (successes and timeouts in one output, with a status column)."""
    from logloom.streaming.runner import run_to_end

    run_to_end(order_timeouts(events, within, delay, bucket=bucket), f"{out}/checkpoint", path=f"{out}/rows")
    return spark.read.schema(ORDER_OUTPUT).parquet(f"{out}/rows")


def run_latency_sequences(spark, records: DataFrame, out: str, within: dt.timedelta = dt.timedelta(minutes=10),
                          delay: str = "3 hours", bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Run the latency sequence stream into files and return every match."""
    from logloom.streaming.runner import run_to_end

    run_to_end(latency_sequences(records, within, delay, bucket), f"{out}/checkpoint", path=f"{out}/rows")
    return spark.read.schema(SEQUENCE_OUTPUT).parquet(f"{out}/rows")
