"""Rule-tree segments: which products each catalog rule selects, exclusive
tiers within a tag, packed bitmaps, set algebra and change reports.

A rule's tree (JSON) combines SQL leaves with AND / OR. The catalog is small
configuration and is read on the driver; the goods data never is. Leaves of
the common form ``SELECT <column> FROM <table> WHERE <predicate>`` are all
evaluated in one scan of the metric table; any other leaf runs as its own
Spark SQL query. Membership is then reduced to one row per product holding
the set of leaves it satisfies (bounded by the number of leaves), and every
rule's tree becomes a Boolean expression over that set.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bitmap layout: ids are cut into buckets of 32768 = 2^15 positions.
BUCKET_BITS = 15
BUCKET_SIZE = 1 << BUCKET_BITS
BITMAP_BYTES = BUCKET_SIZE // 8

# Bytes and members of bitmaps that a task unpacks, about.
STEPS_PER_TASK = 1 << 21

_SIMPLE_LEAF = re.compile(r"^\s*select\s+([A-Za-z_]\w*)\s+from\s+([A-Za-z_]\w*)\s+where\s+(.+?)\s*;?\s*$",
                          re.IGNORECASE | re.DOTALL)


@dataclass
class Catalog:
    """Parsed rule catalog: rule rows plus the distinct leaf SQL texts.
    Leaves with a text in ``skipped`` have no members."""

    rules: list[dict]
    leaves: list[str] = field(default_factory=list)
    skipped: frozenset[str] = frozenset()

    def leaf_id(self, sql: str) -> int:
        if sql not in self.leaves:
            self.leaves.append(sql)
        return self.leaves.index(sql)


def _tree(node, cat: Catalog):
    """Parsed node: ("leaf", id) | ("and"|"or", children) | ("empty",)."""
    if not isinstance(node, dict):
        return ("empty",)
    if node.get("ruleType") == "RELATION":
        kind = node.get("relationType")
        children = node.get("rules") or []
        if kind not in ("AND", "OR") or not children:
            return ("empty",)
        return (kind.lower(), [_tree(c, cat) for c in children])
    sql = node.get("sql")
    if not isinstance(sql, str) or not sql.strip() or sql in cat.skipped:
        return ("empty",)
    return ("leaf", cat.leaf_id(sql))


def load_catalog(rules: DataFrame, rule_ids: list[int] | None = None, skipped: frozenset[str] = frozenset()) -> Catalog:
    """Read the rule catalog (configuration, a few rows) to the driver."""
    if rule_ids is not None:
        rules = rules.where(F.col("id").isin(*rule_ids))
    rows = rules.select("id", "source_id", "name", "code", "rule_content_sql_list", "rule_order").collect()
    cat = Catalog(rules=[], skipped=skipped)
    for r in sorted(rows, key=lambda r: r["id"]):
        try:
            tree = json.loads(r["rule_content_sql_list"]) if r["rule_content_sql_list"] else None
        except (TypeError, ValueError):
            tree = None
        cat.rules.append({**r.asDict(), "tree": _tree(tree, cat)})
    return cat


def _formula(node, leaves: Column) -> Column:
    kind = node[0]
    if kind == "empty":
        return F.lit(False)
    if kind == "leaf":
        return F.array_contains(leaves, F.lit(node[1]))
    parts = [_formula(c, leaves) for c in node[1]]
    out = parts[0]
    for p in parts[1:]:
        out = (out & p) if kind == "and" else (out | p)
    return out


def _leaf_members(spark: SparkSession, cat: Catalog, table: DataFrame, view: str, day_col: str) -> DataFrame | None:
    """Rows (day, leaf, goods_id), distinct, for every leaf of the catalog."""
    fast, slow = [], []
    for i, sql in enumerate(cat.leaves):
        m = _SIMPLE_LEAF.match(sql)
        if m and m.group(2).lower() == view.lower() and "select" not in m.group(3).lower():
            try:
                table.select(F.expr(m.group(1)), F.expr(m.group(3)))
                fast.append((i, m.group(1), m.group(3)))
                continue
            except Exception:  # not a plain column predicate: run the leaf as SQL
                pass
        slow.append(i)
    parts = []
    if fast:
        hits = F.array_compact(F.array(*[
            F.when(F.expr(pred), F.struct(F.lit(i).alias("leaf"), F.expr(col).cast("bigint").alias("goods_id")))
            for i, col, pred in fast
        ]))
        parts.append(table.select(day_col, F.explode(hits).alias("_h")).select(day_col, "_h.leaf", "_h.goods_id"))
    if slow:
        days = [r[0] for r in table.select(day_col).distinct().collect()]
        shadowed = spark.table(view) if any(t.name == view and t.isTemporary for t in spark.catalog.listTables()) else None
        for d in days:
            table.where(F.col(day_col) == F.lit(d)).createOrReplaceTempView(view)
            for i in slow:
                q = spark.sql(cat.leaves[i])
                parts.append(q.select(F.lit(d).alias(day_col), F.lit(i).alias("leaf"),
                                      F.col(q.columns[0]).cast("bigint").alias("goods_id")))
        if shadowed is None:
            spark.catalog.dropTempView(view)
        else:
            shadowed.createOrReplaceTempView(view)
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("goods_id").isNotNull()).distinct()


def rule_segments(
    spark: SparkSession,
    labels: DataFrame,
    rules: DataFrame,
    days: list[str],
    rule_ids: list[int] | None = None,
    view: str = "goods_label",
    skipped: frozenset[str] = frozenset(),
) -> DataFrame:
    """Members of every catalog rule, for each day in ``days`` (yyyyMMdd).
    Leaves whose SQL is in ``skipped`` aren't run and have no members.

    Leaves run against ``view``, which holds only that day's rows. Returns
    (the_date_cd, rule_id, source_id, rule_order, goods_id), one row per member.
    """
    cat = load_catalog(rules, rule_ids, skipped)
    table = labels.where(F.col("the_date_cd").isin(*days))
    empty = spark.createDataFrame([], "the_date_cd string, rule_id bigint, source_id bigint, rule_order int, goods_id bigint")
    leaf_rows = _leaf_members(spark, cat, table, view, "the_date_cd") if cat.leaves else None
    if leaf_rows is None or not cat.rules:
        return empty
    per_goods = leaf_rows.groupBy("the_date_cd", "goods_id").agg(F.collect_set("leaf").alias("_leaves"))
    hits = F.array_compact(F.array(*[
        F.when(_formula(r["tree"], F.col("_leaves")),
               F.struct(F.lit(r["id"]).cast("bigint").alias("rule_id"),
                        F.lit(r["source_id"]).cast("bigint").alias("source_id"),
                        F.lit(r["rule_order"]).cast("int").alias("rule_order")))
        for r in cat.rules
    ]))
    return (
        per_goods.select("the_date_cd", "goods_id", F.explode(hits).alias("_r"))
        .select("the_date_cd", "_r.rule_id", "_r.source_id", "_r.rule_order", "goods_id")
    )


def exclusive_tiers(segments: DataFrame) -> DataFrame:
    """Within each tag, a product belongs to its first rule by (rule_order,
    rule_id). One shuffle on (source_id, goods_id), reduced map-side."""
    return (
        segments.groupBy("source_id", "goods_id")
        .agg(F.min_by("rule_id", F.struct("rule_order", "rule_id")).alias("rule_id"))
    )


def segment_sizes(tiers: DataFrame, rules: DataFrame) -> DataFrame:
    """Exclusive member count for every catalog rule, zero included."""
    counts = tiers.groupBy("rule_id").agg(F.count(F.lit(1)).alias("members"))
    return (
        rules.select(F.col("id").alias("rule_id"), "source_id")
        .join(counts, "rule_id", "left")
        .select("source_id", "rule_id", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))
    )


def tier_performance(tiers: DataFrame, metrics: DataFrame, rules: DataFrame, tags: DataFrame) -> DataFrame:
    """What the exclusive members of every rule sell and have in stock.

    ``metrics`` holds the metric rows of one day. A product counts with its
    largest value of a metric, so restated rows don't add up.
    """
    names = {"sales_amt": "sales_amt_30d", "sales_qty": "sales_qty_30d", "stock_qty": "stock_qty"}
    values = (
        metrics.where(F.col("label_name").isin(*names.values()) & ~F.isnan("label_value"))
        .groupBy("goods_id")
        .agg(*[F.max(F.when(F.col("label_name") == name, F.col("label_value"))).alias(out) for out, name in names.items()])
    )
    per_rule = (
        tiers.join(values, "goods_id", "left").groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("members"), *[F.sum(out).alias(out) for out in names])
    )
    return (
        rules.select(F.col("source_id").alias("tag_id"), F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
        .join(tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id", "left")
        .join(per_rule, "rule_id", "left")
        .select("tag_id", "tag_name", "rule_id", "rule_name", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                *[F.coalesce(out, F.lit(0.0)).alias(out) for out in names])
    )


def pack_segments(members: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Pack member ids into 4096-byte bitmaps, one per (keys, bucket).

    bucket = floor(id / 32768) (an arithmetic shift, so negative ids work)
    and bit ``id - 32768 * bucket`` is set, least significant bit first.
    """
    keys = keys or ["source_id", "rule_id"]
    return (
        members.select(*keys, F.shiftright("goods_id", BUCKET_BITS).alias("bucket"),
                       F.col("goods_id").bitwiseAND(BUCKET_SIZE - 1).alias("_p"))
        .groupBy(*keys, "bucket")
        .agg(F.bitmap_construct_agg("_p").alias("bitmap"))
        .withColumn("members", F.bitmap_count("bitmap"))
    )


def _merged_bitmaps(packed: DataFrame, keys: list[str]) -> DataFrame:
    """Each (keys, bucket) once, with the bits of all its rows.

    Rows are dealt to tasks by the work of unpacking them, which is a step per
    byte and member. Their compressed size doesn't tell: full bitmaps shrink to
    almost nothing.
    """
    work = packed.agg(F.sum(F.bitmap_count("bitmap") + BITMAP_BYTES)).first()[0] or 0
    # Bytes beyond the length of a bitmap belong to the next bucket.
    part = F.sequence(F.lit(0), F.ceil(F.octet_length("bitmap") / BITMAP_BYTES).cast("int") - 1)
    merged = (
        packed.where(F.octet_length("bitmap") > 0).withColumn("_part", F.explode(part))
        .select(*keys, (F.col("bucket") + F.col("_part")).alias("bucket"),
                F.substring("bitmap", F.col("_part") * BITMAP_BYTES + 1, F.lit(BITMAP_BYTES)).alias("bitmap"))
        .repartition(math.ceil(work / STEPS_PER_TASK) or 1, *keys, "bucket")
        .groupBy(*keys, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    )
    # Members without a bucket have no id to tell them apart, so one bit stands for all.
    one_bit = F.col("bucket").isNull() & (F.bitmap_count("bitmap") > 0)
    return merged.withColumn("bitmap", F.when(one_bit, F.lit(b"\x01")).otherwise(F.col("bitmap")))


def unpack_segments(packed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per set bit of each bitmap: goods_id = bucket * 32768 + bit.
    Repeated rows are merged while packed, so members aren't shuffled. Only
    non-zero bytes are expanded into bits."""
    keys = keys or ["source_id", "rule_id"]
    byte = F.conv(F.hex(F.substring("bitmap", F.col("_i") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        _merged_bitmaps(packed, keys).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(BITMAP_BYTES - 1))))
        .select(*keys, "bucket", "_i", byte.alias("_byte")).where("_byte != 0")
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .where("getbit(_byte, _bit) = 1")
        .select(*keys, (F.col("bucket") * BUCKET_SIZE + F.col("_i") * 8 + F.col("_bit")).cast("bigint").alias("goods_id"))
    )


def segment_pair(segments: DataFrame, rule_a: int, rule_b: int) -> DataFrame:
    """Products of two rules with a flag for each, from a single pass."""
    return segments.where(F.col("rule_id").isin(rule_a, rule_b)).groupBy("goods_id").agg(
        F.bool_or(F.col("rule_id") == rule_a).alias("in_a"), F.bool_or(F.col("rule_id") == rule_b).alias("in_b"))


def overlap_matrix(segments: DataFrame) -> DataFrame:
    """Products shared by each pair of rules of a tag.

    Products are first reduced to their membership pattern (the sorted set of
    the tag's rules containing them, bounded by the tag's rule count); pairs
    are expanded per distinct pattern, weighted by its product count, so no
    pair is ever emitted per product.
    """
    patterns = (
        segments.groupBy("source_id", "goods_id")
        .agg(F.array_sort(F.collect_set("rule_id")).alias("rules"))
        .groupBy("source_id", "rules")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = patterns.select(
        "source_id", "n",
        F.explode(F.flatten(F.transform(
            F.col("rules"),
            lambda a: F.transform(F.filter(F.col("rules"), lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        ))).alias("_p"),
    )
    return pairs.groupBy("source_id", F.col("_p.a").alias("rule_a"), F.col("_p.b").alias("rule_b")).agg(
        F.sum("n").cast("bigint").alias("shared")
    )


def segment_changes(segments: DataFrame, day_old: str, day_new: str) -> DataFrame:
    """Members that entered or left each rule between two days (one shuffle)."""
    g = segments.groupBy("rule_id", "goods_id").agg(
        F.max((F.col("the_date_cd") == day_old).cast("int")).alias("_old"),
        F.max((F.col("the_date_cd") == day_new).cast("int")).alias("_new"),
    )
    return g.where(F.col("_old") != F.col("_new")).select(
        "rule_id", "goods_id", F.when(F.col("_new") == 1, "entered").otherwise("left").alias("change")
    )


def rule_catalog(rules: DataFrame, tags: DataFrame, tag_id: int | None = None) -> DataFrame:
    """Rules of one tag (or all) with the tag's business unit and their
    1-based position by (rule_order, id). The tag filter is pushed into the
    catalog scan; the tag table is small configuration and is broadcast."""
    if tag_id is not None:
        rules = rules.where(F.col("source_id") == F.lit(tag_id))
    w = Window.partitionBy("source_id").orderBy("rule_order", "id")
    return (
        rules.join(F.broadcast(tags.select(F.col("id").alias("_tag"), "bu_code")), F.col("source_id") == F.col("_tag"), "left")
        .select(F.col("id").alias("rule_id"), "source_id", "name", "code", "bu_code", "rule_content_sql_list",
                "rule_order", F.row_number().over(w).cast("int").alias("position"))
    )


def rules_by_tag(rules: DataFrame, tags: DataFrame) -> DataFrame:
    """Each tag's rules as one list sorted by (rule_order, rule_id)."""
    lists = rules.groupBy("source_id").agg(
        F.array_sort(F.collect_list(F.struct("rule_order", F.col("id").alias("rule_id"), "name", "code"))).alias("rules")
    )
    return lists.join(F.broadcast(tags.select(F.col("id").alias("_tag"), "bu_code")),
                      F.col("source_id") == F.col("_tag"), "left").select("source_id", "bu_code", "rules")


def snapshot_documents(tiers: DataFrame, rules: DataFrame, tags: DataFrame, create_date: str) -> DataFrame:
    """One snapshot document per catalog rule: exclusive member count and the
    packed bitmaps (lower-case hex, sorted by bucket), keyed by
    ``tag_id-rule_id-create_date`` so that a rerun for the day replaces it.
    The bitmap list of a rule holds one entry per occupied bucket of 32768
    ids, which bounds it by the id range, not by the row count."""
    packed = pack_segments(tiers, ["rule_id"])
    per_rule = packed.groupBy("rule_id").agg(
        F.sum("members").cast("bigint").alias("members"),
        F.array_sort(F.collect_list(F.struct(F.col("bucket"), F.lower(F.hex("bitmap")).alias("bitmap_hex")))).alias("buckets"),
    )
    empty = F.array().cast("array<struct<bucket:bigint,bitmap_hex:string>>")
    return (
        rules.join(F.broadcast(tags.select(F.col("id").alias("_tag"), "bu_code")), F.col("source_id") == F.col("_tag"), "left")
        .join(per_rule, rules["id"] == per_rule["rule_id"], "left")
        .select(
            F.concat_ws("-", F.col("source_id").cast("string"), F.col("id").cast("string"), F.lit(create_date)).alias("doc_id"),
            F.col("source_id").alias("tag_id"),
            F.col("id").alias("rule_id"),
            F.col("name").alias("rule_name"),
            "code",
            "bu_code",
            "rule_order",
            F.lit(create_date).alias("create_date"),
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("buckets", empty).alias("buckets"),
        )
    )


def snapshot_counts(documents: DataFrame) -> DataFrame:
    """Products per stored snapshot document, counted in its bitmaps."""
    members = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda n, b: n + F.bitmap_count(F.unhex(b["bitmap_hex"])))
    return documents.select(F.to_date("create_date").alias("day"), "tag_id", "rule_id", "rule_name", members.alias("members"))
