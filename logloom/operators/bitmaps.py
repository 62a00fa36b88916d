"""Set algebra on packed segments, without unpacking them.

Segments are rows of (rule_id, bucket, bitmap), as ``segments.pack_segments``
makes them. A bucket that a segment lacks is empty there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_DIGITS, THEIR_COMPLEMENTS = "0123456789ABCDEF", "FEDCBA9876543210"


def complement(bitmap: Column) -> Column:
    """``bitmap`` with every bit turned over."""
    return F.unhex(F.translate(F.hex(bitmap), HEX_DIGITS, THEIR_COMPLEMENTS))


def combine(packed: DataFrame, any_of: list[int] | None = None, all_of: list[int] | None = None,
            none_of: list[int] | None = None, key: str = "rule_id") -> DataFrame:
    """Ids that are in a segment of ``any_of``, in all of ``all_of`` and in
    none of ``none_of``, as (bucket, bitmap, members) without empty buckets.

    Without ``any_of`` every segment of ``packed`` counts for it; the other
    lists then set no condition. All conditions of a bucket are worked out in
    one shuffle, reduced before it to one row per task and bucket.
    """
    any_of, all_of, none_of = (sorted(set(ids or [])) for ids in (any_of, all_of, none_of))
    within = lambda ids: F.col(key).isin(*ids) if ids else F.lit(False)
    if any_of:
        packed = packed.where(within(any_of + all_of + none_of))
    chosen = lambda ids: F.when(within(ids), F.col("bitmap"))
    per_bucket = packed.groupBy("bucket").agg(
        F.bitmap_or_agg(chosen(any_of) if any_of else F.col("bitmap")).alias("some"),
        F.bitmap_and_agg(chosen(all_of)).alias("every"),
        F.count_distinct(F.when(within(all_of), F.col(key))).alias("present"),
        F.bitmap_or_agg(chosen(none_of)).alias("never"),
    )
    conditions = F.array("some", "every", complement(F.col("never")))
    met = per_bucket.where(F.col("present") == len(all_of)).select("bucket", F.explode(conditions).alias("bitmap"))
    return met.groupBy("bucket").agg(F.bitmap_and_agg("bitmap").alias("bitmap")).withColumn(
        "members", F.bitmap_count("bitmap")).where("members > 0")


def union(packed: DataFrame, a: int, b: int) -> DataFrame:
    return combine(packed, any_of=[a, b])


def intersection(packed: DataFrame, a: int, b: int) -> DataFrame:
    return combine(packed, any_of=[a], all_of=[b])


def difference(packed: DataFrame, a: int, b: int) -> DataFrame:
    return combine(packed, any_of=[a], none_of=[b])


def stored_segments(documents: DataFrame) -> DataFrame:
    """The packed segments that snapshot documents hold."""
    return documents.select("rule_id", F.inline("buckets")).select("rule_id", "bucket", F.unhex("bitmap_hex").alias("bitmap"))
