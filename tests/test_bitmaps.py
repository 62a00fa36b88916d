"""Set algebra on packed segments equals plain sets."""

import random

from logloom.operators import bitmaps, segments
from logloom.plans import jobs


def _ids(packed):
    rows = packed.selectExpr("0 AS rule_id", "bucket", "bitmap")
    return {r.goods_id for r in segments.unpack_segments(rows, ["rule_id"]).collect()}


def test_packed_algebra_equals_sets(spark):
    rnd = random.Random(1)
    # Some buckets have ids of one rule only, and rule 4 has none at all.
    sets = {1: {rnd.randrange(40_000) for _ in range(500)} | {-5, 99_999}, 2: {rnd.randrange(40_000) for _ in range(20_000)} | {200_000},
            3: set(range(0, 70_000, 2))}
    members = spark.createDataFrame([(r, i) for r, ids in sets.items() for i in ids], "rule_id BIGINT, goods_id BIGINT")
    packed = segments.pack_segments(members, ["rule_id"])
    assert _ids(bitmaps.union(packed, 1, 2)) == sets[1] | sets[2]
    assert _ids(bitmaps.intersection(packed, 1, 2)) == sets[1] & sets[2]
    assert _ids(bitmaps.difference(packed, 1, 2)) == sets[1] - sets[2]
    some = bitmaps.combine(packed, [1, 2, 2], [3, 3], [1])
    assert _ids(some) == (sets[2] & sets[3]) - sets[1]
    assert sum(r.members for r in some.collect()) == len(_ids(some))
    assert _ids(bitmaps.combine(packed, none_of=[3])) == (sets[1] | sets[2]) - sets[3]
    assert bitmaps.combine(packed, [1], [4]).count() == 0


def test_audience_equals_the_tiers_it_is_built_from(spark, sf01):
    tiers = {}
    for row in jobs.exclusive_tiers(spark, sf01).collect():
        tiers.setdefault(row.rule_id, set()).add(row.goods_id)
    got = jobs.tag_audience_build(spark, sf01, any_of=(1011, 1012, 1013), all_of=(1023,), none_of=(1031,))
    sets = {r: tiers.get(r, set()) for r in (1011, 1012, 1013, 1023, 1031)}
    assert _ids(got) == ((sets[1011] | sets[1012] | sets[1013]) & sets[1023]) - sets[1031]
    everyone = jobs.tag_audience_build(spark, sf01, any_of=(), all_of=(), none_of=())
    assert _ids(everyone) == set().union(*tiers.values())
