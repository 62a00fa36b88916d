"""Running totals per key in arrival order, without one task per key.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to a
single task, so one hot key (a third of all rows, say) stalls the job. Here
the order column is cut into blocks of about ``block_rows`` rows and the
running totals are computed in two levels:

1. per (block, key) totals, reduced map-side;
2. an exclusive prefix of those totals over the blocks of each key (a table
   of blocks x keys, tiny next to the input);
3. a window over (block, key) adds the local running totals to the prefix.

The big input is shuffled once, on (block, key); both the join with the
prefix table and the window reuse that partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def _block_width(df: DataFrame, order: str, block_rows: int) -> tuple[int, int]:
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if not n:
        return 0, 1
    blocks = max(1, math.ceil(n / block_rows))
    return int(lo), max(1, math.ceil((int(hi) - int(lo) + 1) / blocks))


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column],
    count_name: str = "running_rows",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add running sums and a running row count per ``keys``.

    ``order`` lists the ordering columns; the first must be numeric, and the
    whole list must order rows uniquely. Sums of null add nothing; null keys
    form their own group.
    """
    lo, width = _block_width(df, order[0], block_rows)
    # A struct is never null, so the join and the window can use the same plain
    # keys and with them the same partitioning.
    base = df.withColumn("_block", F.floor((F.col(order[0]) - F.lit(lo)) / F.lit(width))).withColumn("_key", F.struct(*keys))
    for name, value in sums.items():
        base = base.withColumn(f"_v_{name}", F.coalesce(value.cast("bigint"), F.lit(0)))

    part_keys = ["_block", "_key"]
    per_block = base.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{s}").alias(f"_s_{s}") for s in sums]
    )
    before = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *part_keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
    )
    joined = base.join(offsets, part_keys)
    upto = Window.partitionBy(*part_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumn(count_name, F.col("_off_n") + F.count(F.lit(1)).over(upto))
    for s in sums:
        out = out.withColumn(s, F.col(f"_off_{s}") + F.sum(f"_v_{s}").over(upto))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)
