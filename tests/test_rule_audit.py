"""Faults of made-up rules are found, and the figures of sound ones are right."""

import datetime as dt
import json

from logloom.operators.rule_audit import audit_rules
from logloom.plans import jobs
from logloom.sources.tables import SCHEMAS


def leaf(where, columns="goods_id"):
    return {"ruleType": "SQL", "sql": f"SELECT {columns} FROM goods_label WHERE {where}"}


def node(kind, *rules):
    return {"ruleType": "RELATION", "relationType": kind, "rules": list(rules)}


def test_names_each_problem(spark):
    labels = spark.createDataFrame([(i, f"g{i}", "b", None, "c", "m", float(i), "20260331") for i in range(10)], SCHEMAS["goods_label"])
    trees = {
        1: (1, 1, node("AND", leaf("label_value < 5"))),
        2: (1, 2, node("OR", leaf("label_value < 3"))),
        3: (1, 3, node("XOR", leaf("nothing = 1"), node("AND"))),
        4: (9, 1, None),
        5: (2, 7, node("OR", leaf("label_value > 4", "goods_id, goods_sn"), leaf("label_value = 8"))),
        6: (2, 7, node("OR", leaf("CAST(goods_sn AS INT) = 1"), leaf("label_value >= 8"))),  # fails only on rows
        7: (2, 8, node("AND", {"ruleType": "SQL"})),
        8: (2, 9, [1]),
        9: (2, 10, node("OR", {"ruleType": "SQL", "sql": "DROP VIEW goods_label"}, leaf("label_value = 0"))),
    }
    rules = spark.createDataFrame([(i, tag, "n", "c", tree and json.dumps(tree), order) for i, (tag, order, tree) in trees.items()],
                                  SCHEMAS["compute_rule"])
    tags = spark.createDataFrame([(1, "b", "t"), (2, "b", "u")], SCHEMAS["tags_info"])
    got = {r.rule_id: (r.matched, r.claimed, r.problems) for r in audit_rules(spark, labels, rules, tags, "20260331").collect()}
    assert got == {
        1: (5, 5, []),
        2: (3, 0, ["shadowed"]),
        3: (0, 0, ["empty_node", "bad_relation", "bad_sql", "no_match"]),
        4: (0, 0, ["no_tag", "no_tree", "no_match"]),
        5: (1, 1, ["bad_sql", "tied_order"]),
        6: (2, 1, ["bad_sql", "tied_order"]),
        7: (0, 0, ["bad_sql", "no_match"]),
        8: (0, 0, ["no_tree", "no_match"]),
        9: (1, 1, ["bad_sql"]),
    }
    assert audit_rules(spark, labels, rules.limit(0), tags, "20260331").count() == 0


def test_agrees_with_the_segment_jobs(spark, sf001):
    got = {r.rule_id: r for r in jobs.rule_catalog_audit(spark, sf001).collect()}
    sizes = {r.rule_id: r.members for r in jobs.segment_sizes(spark, sf001).collect()}
    assert {i: r.claimed for i, r in got.items()} == sizes
    matched = {r["rule_id"]: r["count"] for r in jobs.rule_tree_segments(spark, sf001).groupBy("rule_id").count().collect()}
    assert {i: r.matched for i, r in got.items() if r.matched} == matched


def test_calendar_ranges(spark, sf001):
    day = dt.date(2026, 3, 5)
    rows = lambda *days, closed: jobs.category_sales_calendar(spark, sf001, days=days, closed=closed)
    days = lambda df: sorted({r.day.day for r in df.select("day").collect()})
    assert days(rows(day, day, closed=True)) == [5]
    assert days(rows(day, day.replace(day=8), closed=False)) == [6, 7]
    assert days(rows(day, day.replace(day=6), closed=False)) == days(rows(day, day.replace(day=4), closed=True)) == []
    assert len(days(jobs.category_sales_calendar(spark, sf001, month="2026-02"))) in (0, 28)
