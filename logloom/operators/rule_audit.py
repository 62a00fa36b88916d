"""Checks of the rule catalog, to be run before tags are built from it."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.segments import rule_segments
from logloom.operators.statements import sql_over

PROBLEMS = ["no_tag", "no_tree", "empty_node", "bad_relation", "bad_sql", "tied_order", "no_match", "shadowed"]
AUDIT_SCHEMA = "rule_id BIGINT, source_id BIGINT, matched BIGINT, claimed BIGINT, problems ARRAY<STRING>"


def _nodes(node) -> Iterator[dict]:
    """All nodes of a tree. What isn't an object counts as a leaf without SQL."""
    node = node if isinstance(node, dict) else {}
    yield node
    if node.get("ruleType") == "RELATION" and isinstance(node.get("rules"), list):
        for child in node["rules"]:
            yield from _nodes(child)


def _tree(text: str | None) -> dict | None:
    try:
        tree = json.loads(text or "null")
    except ValueError:
        return None
    return tree if isinstance(tree, dict) else None


def _query(spark: SparkSession, labels: DataFrame, sql: str) -> DataFrame | None:
    """The query in ``sql``, or None if it can't be analysed or hasn't one
    column. As a subquery it can't be a statement that changes anything."""
    try:
        query = sql_over(spark, {"goods_label": labels}, f"SELECT * FROM ({sql.strip().rstrip(';')}\n)")
    except PySparkException:
        return None
    return query if len(query.columns) == 1 else None


def _runs(query: DataFrame) -> bool:
    try:
        query.select(F.col(query.columns[0]).cast("bigint")).write.format("noop").mode("overwrite").save()
    except PySparkException:
        return False
    return True


def _sizes(segments: DataFrame) -> dict[int, tuple[int, int]]:
    """Products that each rule matches, and those it keeps in its tag's
    exclusive tiers, in one pass."""
    products = segments.groupBy("source_id", "goods_id").agg(
        F.collect_set("rule_id").alias("rules"), F.min_by("rule_id", F.struct("rule_order", "rule_id")).alias("first"))
    sizes = products.select(F.explode("rules").alias("rule_id"), "first").groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(F.col("rule_id") == F.col("first")).alias("claimed"))
    return {r.rule_id: (r.matched, r.claimed) for r in sizes.collect()}


def audit_rules(spark: SparkSession, labels: DataFrame, rules: DataFrame, tags: DataFrame, day: str) -> DataFrame:
    """Members and problems of every rule in the catalog on ``day`` (yyyyMMdd).

    ``matched`` counts the products in a rule's set, ``claimed`` those that no
    earlier rule of its tag takes. ``problems`` lists, in the order of
    ``PROBLEMS``: a tag that doesn't exist, a missing or unreadable tree, a
    relation without children or of an unknown kind, SQL that is missing,
    fails or hasn't one column, a priority shared within the tag, no products,
    and products that are all taken by earlier rules.

    Failing SQL counts as an empty set. Some of it fails only on certain rows;
    leaves are run one by one to find it, but only after a run of all has failed.
    The catalog is configuration and is read to the driver, the products aren't.
    """
    catalog = rules.select("id", "source_id", "rule_order", "rule_content_sql_list").orderBy("id").collect()
    known = {r.id for r in tags.select("id").collect()}
    orders = Counter((r.source_id, r.rule_order) for r in catalog)
    trees = {r.id: _tree(r.rule_content_sql_list) for r in catalog}
    nodes = {rule: list(_nodes(tree)) if tree is not None else [] for rule, tree in trees.items()}
    leaves = {rule: [n.get("sql") for n in found if n.get("ruleType") != "RELATION"] for rule, found in nodes.items()}

    labels = labels.where(F.col("the_date_cd") == day)
    texts = {sql for found in leaves.values() for sql in found if isinstance(sql, str) and sql.strip()}
    queries = {sql: _query(spark, labels, sql) for sql in texts}
    bad = frozenset(sql for sql, query in queries.items() if query is None)
    try:
        sizes = _sizes(rule_segments(spark, labels, rules, [day], skipped=bad))
    except PySparkException:
        bad |= {sql for sql, query in queries.items() if query is not None and not _runs(query)}
        sizes = _sizes(rule_segments(spark, labels, rules, [day], skipped=bad))

    out = []
    for r in catalog:
        matched, claimed = sizes.get(r.id, (0, 0))
        relations = [n for n in nodes[r.id] if n.get("ruleType") == "RELATION"]
        found = {
            "no_tag": r.source_id not in known,
            "no_tree": trees[r.id] is None,
            "empty_node": any(not n.get("rules") for n in relations),
            "bad_relation": any(n.get("relationType") not in ("AND", "OR") for n in relations),
            "bad_sql": any(not isinstance(sql, str) or sql not in texts or sql in bad for sql in leaves[r.id]),
            "tied_order": orders[r.source_id, r.rule_order] > 1,
            "no_match": matched == 0,
            "shadowed": matched > 0 and claimed == 0,
        }
        out.append((r.id, r.source_id, matched, claimed, [name for name in PROBLEMS if found[name]]))
    return spark.createDataFrame(out, AUDIT_SCHEMA)
