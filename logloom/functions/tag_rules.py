"""The eight fixed product tag rules and evaluators for them.

A rule is a small Boolean tree over comparisons ``(metric, op, value)``. The
same tree is evaluated three ways:

* ``row_condition``   - on a single metric row (label_name, label_value); rules
  that need two different metrics on one row can never hold this way;
* ``entity_flags`` / ``entity_condition`` - per product, where a comparison
  holds if any of the product's rows satisfies it;
* ``value_condition`` - over one column per metric (wide rows, latest values).
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric names (label_name values) the rules use.
METRICS = [
    "sales_rank_pct",
    "sales_amt_30d",
    "sales_qty_30d",
    "stock_qty",
    "days_listed",
    "avg_stock_age",
    "turnover_days",
]

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "=": operator.eq}


@dataclass(frozen=True)
class Rule:
    no: int
    name: str
    code: str
    tree: tuple


def cmp(metric: str, op: str, value: float) -> tuple:
    return ("cmp", metric, op, value)


def all_of(*xs) -> tuple:
    return ("and", *xs)


def any_of(*xs) -> tuple:
    return ("or", *xs)


# The rules in priority order: number, name, code, condition.
# Names: key product, hot seller, not listed, new, slow seller, dead stock,
# steady seller, no movement.
TAG_RULES: list[Rule] = [
    Rule(0, "重点款", "WAFGMSDB", any_of(all_of(cmp("sales_rank_pct", ">", 0), cmp("sales_rank_pct", "<=", 0.30)),
                                       cmp("sales_amt_30d", ">=", 10000))),
    Rule(1, "热销款", "8TRIMPID", any_of(all_of(cmp("sales_rank_pct", ">", 0.30), cmp("sales_rank_pct", "<=", 0.50)),
                                       cmp("sales_amt_30d", ">=", 4000))),
    Rule(2, "未上架", "XTFVYNY9", all_of(any_of(cmp("stock_qty", ">", 0), cmp("sales_amt_30d", ">", 0)),
                                       cmp("days_listed", "=", -1))),
    Rule(3, "新品", "AEH0SUJT", all_of(cmp("days_listed", ">", -1), cmp("days_listed", "<=", 90))),
    Rule(4, "滞销款", "0QL6ZII4", all_of(cmp("avg_stock_age", ">", 30), cmp("sales_qty_30d", ">", 0),
                                       cmp("turnover_days", ">", 90), cmp("days_listed", ">", 90))),
    Rule(5, "呆滞款", "7NIALQDC", all_of(cmp("avg_stock_age", ">", 30), cmp("sales_qty_30d", "=", 0),
                                       cmp("days_listed", ">", 90))),
    Rule(6, "平销款", "U3AASTBF", all_of(cmp("days_listed", ">", 90),
                                       any_of(cmp("sales_amt_30d", ">", 0), cmp("stock_qty", ">", 0)))),
    Rule(7, "无动销", "QETC8DOT", all_of(cmp("sales_qty_30d", "=", 0), cmp("stock_qty", "=", 0))),
]


def _fold(tree: tuple, leaf) -> Column:
    kind = tree[0]
    if kind == "cmp":
        return leaf(tree)
    parts = [_fold(t, leaf) for t in tree[1:]]
    out = parts[0]
    for p in parts[1:]:
        out = (out & p) if kind == "and" else (out | p)
    return out


def comparisons(rules: list[Rule] = TAG_RULES) -> list[tuple]:
    seen: list[tuple] = []

    def walk(t):
        if t[0] == "cmp":
            if t not in seen:
                seen.append(t)
        else:
            for c in t[1:]:
                walk(c)

    for r in rules:
        walk(r.tree)
    return seen


def _cmp_on(value: Column, op: str, bound: float) -> Column:
    return _OPS[op](value, F.lit(bound))


def row_condition(rule: Rule, name: str = "label_name", value: str = "label_value") -> Column:
    """The rule on one metric row: each comparison needs label_name = metric
    (exact text) and a value that satisfies it; null values match nothing."""
    return _fold(rule.tree, lambda t: (F.col(name) == F.lit(t[1])) & _cmp_on(F.col(value), t[2], t[3]))


def flag_name(t: tuple) -> str:
    return f"_f{comparisons().index(t)}"


def entity_flags(name: str = "label_name", value: str = "label_value") -> list[Column]:
    """Aggregates (one per distinct comparison): does any row satisfy it?"""
    return [
        F.coalesce(F.bool_or((F.col(name) == F.lit(t[1])) & _cmp_on(F.col(value), t[2], t[3])), F.lit(False)).alias(flag_name(t))
        for t in comparisons()
    ]


def entity_condition(rule: Rule) -> Column:
    return _fold(rule.tree, lambda t: F.col(flag_name(t)))


def value_condition(rule: Rule, prefix: str = "") -> Column:
    """The rule over one column per metric (null means no value)."""
    return _fold(rule.tree, lambda t: F.coalesce(_cmp_on(F.col(prefix + t[1]), t[2], t[3]), F.lit(False)))
