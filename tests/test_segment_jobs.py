"""Segment reports against sets computed in plain Python from the rule members."""

import datetime as dt
from collections import defaultdict

from logloom.plans import jobs


def _members(spark, root):
    sets, tags = defaultdict(set), {}
    for r in jobs.rule_tree_segments(spark, root).collect():
        sets[r.rule_id].add(r.goods_id)
        tags[r.rule_id] = r.source_id
    return sets, tags


def test_set_algebra_and_overlaps(spark, sf001):
    sets, tags = _members(spark, sf001)
    a, b = sorted(sets, key=lambda r: -len(sets[r]))[:2]
    for job, expected in ((jobs.segment_union, sets[a] | sets[b]), (jobs.segment_intersect, sets[a] & sets[b]),
                          (jobs.segment_except, sets[a] - sets[b]), (jobs.segment_union, sets[a] | sets[b])):
        got = [r.goods_id for r in job(spark, sf001, rule_a=a, rule_b=b).collect()]
        assert sorted(got) == sorted(expected)
    assert jobs.segment_except(spark, sf001, rule_a=a, rule_b=a).count() == 0
    overlaps = {(r.rule_a, r.rule_b): r.shared for r in jobs.tag_overlap_matrix(spark, sf001).collect() if r.shared}
    assert overlaps == {(x, y): len(sets[x] & sets[y]) for x in sets for y in sets
                        if x < y and tags[x] == tags[y] and sets[x] & sets[y]}


def test_tiers_sizes_and_packing_agree(spark, sf001):
    sets, tags = _members(spark, sf001)
    order = {r.id: (r.rule_order, r.id) for r in spark.read.parquet(f"{sf001}/compute_rule.parquet").collect()}
    taken, expected = defaultdict(set), {}
    for rule in sorted(order, key=order.get):
        own = sets.get(rule, set()) - taken[tags.get(rule)]
        taken[tags.get(rule)] |= own
        expected[rule] = own
    assert {r.rule_id: r.members for r in jobs.segment_sizes(spark, sf001).collect()} == {k: len(v) for k, v in expected.items()}
    unpacked = {(r.rule_id, r.goods_id) for r in jobs.segment_unpack(spark, sf001).collect()}
    assert unpacked == {(rule, g) for rule, own in expected.items() for g in own}


def test_changes_are_the_difference_of_two_days(spark, sf001):
    days = dt.date(2026, 3, 30), dt.date(2026, 3, 31)
    old, new = ({(r.rule_id, r.goods_id) for r in jobs.rule_tree_segments(spark, sf001, day).collect()} for day in days)
    got = {tuple(r) for r in jobs.tag_segment_changes(spark, sf001, *days).collect()}
    assert got == {(*m, "entered") for m in new - old} | {(*m, "left") for m in old - new}
    assert got
