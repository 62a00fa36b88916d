"""Event patterns per key with a time bound: create-then-pay with timeout,
and the green -> yellow -> red -> danger latency sequence.

Both patterns only look ``within`` ahead of an event, so the work is split
by (key, time bucket of width ``within``) instead of by key alone: a key
that holds a third of all rows still spreads over many tasks. Each row is
placed in its own bucket and, as look-ahead context, in the previous one;
a start in bucket k then sees every row up to the end of bucket k + 1,
which covers its whole window. The input is shuffled once. Where a bucket
spans several windows, only rows of its first window are context for the
bucket before, so few rows are shuffled twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Windows in a bucket of the latency sequence: one row in six is copied. More
# windows would save little and make the largest parts of a busy key larger.
SEQUENCE_WINDOWS = 6
MAX_BIGINT = (1 << 63) - 1


def _micros(within: dt.timedelta) -> int:
    return int(within / dt.timedelta(microseconds=1))


def _bucketed(df: DataFrame, key: str, ts: str, width_us: int, windows: int = 1) -> DataFrame:
    """Each row in its own bucket of ``windows`` times ``width_us`` (``_own``
    true) and, if it is in the first window there, in the bucket before."""
    span = min(width_us * windows, MAX_BIGINT)
    since = F.pmod(F.unix_micros(ts), F.lit(span))
    copies = F.when(since >= width_us, F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    return (
        df.withColumn("_home", F.call_function("div", F.unix_micros(ts) - since, F.lit(span)))
        .withColumn("_own", F.explode(copies))
        .withColumn("_b", F.when(F.col("_own"), F.col("_home")).otherwise(F.col("_home") - 1))
        .repartition(key, "_b")
    )


def match_next(
    events: DataFrame,
    within: dt.timedelta = dt.timedelta(seconds=1),
    first: str = "create",
    second: str = "pay",
    key: str = "user_id",
    ts: str = "ts",
    seq: str = "seq",
    kind: str = "event_type",
) -> DataFrame:
    """For every ``first`` event, look at the key's next event by (ts, seq):

    * ``second`` less than ``within`` later -> status 'success';
    * another event less than ``within`` later -> no row;
    * no next event, or one at least ``within`` later -> 'timeout' at
      ``ts + within``.

    Rows repeated with the same ``seq`` count once.
    """
    width = max(1, _micros(within))
    rows = _bucketed(events.select(seq, key, kind, ts), key, ts, width).dropDuplicates([key, "_b", seq, "_own"])
    w = Window.partitionBy(key, "_b").orderBy(ts, seq)
    nxt = rows.select(
        "*",
        F.lead(kind).over(w).alias("_n_kind"),
        F.lead(ts).over(w).alias("_n_ts"),
        F.lead(seq).over(w).alias("_n_seq"),
        F.lead(F.lit(1)).over(w).alias("_n_exists"),
    ).where(F.col("_own") & (F.col(kind) == F.lit(first)))
    deadline = F.timestamp_micros(F.unix_micros(ts) + F.lit(width))
    soon = F.col("_n_exists").isNotNull() & (F.col("_n_ts") < deadline)
    status = (
        F.when(soon & (F.col("_n_kind") == F.lit(second)), F.lit("success"))
        .when(~soon, F.lit("timeout"))
    )
    return nxt.select(
        F.col(seq).alias("create_seq"),
        F.col(key).alias("user_id"),
        status.alias("status"),
        F.col(ts).alias("start_ts"),
        F.when(status == "success", F.col("_n_ts")).otherwise(deadline).alias("end_ts"),
        F.when(status == "success", F.col("_n_seq")).alias("pay_seq"),
    ).where(F.col("status").isNotNull())


# Stage predicates of the latency sequence, on the raw duration t (ms):
# green t is null or below 100, yellow (100, 500], red (500, 1000], danger above 1000.
def _green(t: Column) -> Column:
    return t.isNull() | (t < 100)


def _yellow(t: Column) -> Column:
    return (t > 100) & (t <= 500)


def _red(t: Column) -> Column:
    return (t > 500) & (t <= 1000)


def _danger(t: Column) -> Column:
    return t > 1000


def latency_stage(t: Column) -> Column:
    """The stage that a call of duration ``t`` can take: 1 green, 2 yellow, 3 red, 4 danger, 0 none."""
    return F.when(_green(t), 1).when(_yellow(t), 2).when(_red(t), 3).when(_danger(t), 4).otherwise(0)


def match_sequence(
    log: DataFrame,
    within: dt.timedelta = dt.timedelta(minutes=10),
    key: str = "user_id",
    ts: str = "gmt_create",
    tie: str = "id",
    value: str = "time",
) -> DataFrame:
    """For every row s, the first later green row, then the first yellow
    after it, the first red after that and the first danger after that
    (other rows may come between); a row when all four are earlier than
    ``s.ts + within``.

    Built backwards: a descending window gives every row its nearest later
    danger row, then its nearest later red row carrying that red row's
    danger, and so on, so each stage is one running ``last(ignorenulls)``.
    """
    width = max(1, _micros(within))
    base = log.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        tie, key, ts, latency_stage(F.col(value)).cast("tinyint").alias("_stage"))
    rows = _bucketed(base, key, ts, width, SEQUENCE_WINDOWS)
    later = Window.partitionBy(key, "_b").orderBy(F.col(ts).desc(), F.col(tie).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    stage = F.col("_stage")  # as latency_stage numbers them; it shuffles in fewer bytes than the duration
    step = rows.withColumn("_d", F.last(F.when(stage == 4, F.struct(F.col(tie).alias("id"), F.col(ts).alias("ts"))), True).over(later))
    step = step.withColumn("_r", F.last(F.when(stage == 3, F.struct(F.col(tie).alias("id"), F.col("_d").alias("next"))), True).over(later))
    step = step.withColumn("_y", F.last(F.when(stage == 2, F.struct(F.col(tie).alias("id"), F.col("_r").alias("next"))), True).over(later))
    step = step.withColumn("_g", F.last(F.when(stage == 1, F.struct(F.col(tie).alias("id"), F.col("_y").alias("next"))), True).over(later))
    g = F.col("_g")
    y = g["next"]
    r = y["next"]
    d = r["next"]
    deadline = F.timestamp_micros(F.unix_micros(ts) + F.lit(width))
    return step.where(F.col("_own") & d.isNotNull() & (d["ts"] < deadline)).select(
        F.col(tie).alias("start_id"),
        F.col(key).alias("user_id"),
        g["id"].alias("green_id"),
        y["id"].alias("yellow_id"),
        r["id"].alias("red_id"),
        d["id"].alias("danger_id"),
        F.col(ts).alias("start_ts"),
        d["ts"].alias("end_ts"),
    )
