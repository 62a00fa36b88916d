"""Mixing sources to target weights by hierarchical budgeting.

Sources form a tree: domain, then language, then source. The token budget
flows down from the root. At each node it is shared among the children in
proportion to their weights, but no child gets more than its subtree can
supply. What a child can't use goes to its siblings first; only when a whole
subtree is used up does its parent's level, and so on upwards, take the rest.

A leaf with a budget beyond its own tokens repeats them in epochs. The last,
partial epoch takes a prefix of the leaf's documents in an order drawn from
the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.common import SPACES, corpus_table, kept, text_of

LEVELS = ["domain", "language", "source"]

# Weights by path from the root; a node that is not listed weighs 1.
DEFAULT_WEIGHTS = {
    "long": 3.0, "short": 2.0,
    "long/en": 4.0, "short/en": 4.0,
}
LONG_WORDS = 500  # a document of so many words belongs to the domain "long"


def _share(nodes: DataFrame, budgets: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Split each parent's budget among ``nodes`` (parent, path, supply).

    A child is used up when its supply is at most its share of what is left
    after all children with less supply per weight are used up.
    """
    weight = F.lit(1.0)
    for path, value in weights.items():
        weight = F.when(F.col("path") == path, F.lit(float(value))).otherwise(weight)
    order = Window.partitionBy("parent").orderBy("per_weight", "path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = Window.partitionBy("parent")
    df = (nodes.withColumn("weight", weight).where("weight > 0")
          .withColumn("per_weight", F.col("supply") / F.col("weight"))
          .withColumn("used_before", F.coalesce(F.sum("supply").over(before), F.lit(0)))
          .withColumn("weight_left", F.sum("weight").over(onward))
          .join(budgets, "parent")
          .withColumn("used_up", F.col("per_weight") * F.col("weight_left") + F.col("used_before") <= F.col("budget")))
    used = F.coalesce(F.sum(F.when(F.col("used_up"), F.col("supply"))).over(level), F.lit(0))
    open_weight = F.sum(F.when(~F.col("used_up"), F.col("weight"))).over(level)
    rest = F.col("weight") * (F.col("budget") - used) / open_weight
    return df.withColumn("share", F.when(F.col("used_up"), F.col("supply").cast("double")).otherwise(rest)).select(
        "path", F.col("share").alias("budget"))


def mix(docs: DataFrame, domain: Column, tokens: Column, budget_tokens: float | None, fraction: float = 0.5,
        weights: dict[str, float] | None = None, max_epochs: int = 1, seed: int = 17, slots: int = 4096) -> DataFrame:
    """Select documents so that the tree's nodes get tokens by their weights.

    ``budget_tokens`` is the size of the mix; None takes ``fraction`` of all
    tokens. No document is used more than ``max_epochs`` times. Returns the
    columns of ``docs`` and ``mix_path``, ``mix_tokens`` and ``mix_epoch``
    (from 0), a row per use. Null levels form a node "-" of their own;
    documents without tokens cost nothing and stay in once. The prefix of a
    leaf may pass its budget by the last document; rows with the same doc_id,
    or without one, are taken together. Other columns
    of ``docs`` mustn't be named like those that this function adds.
    """
    spark = docs.sparkSession
    part = lambda c: F.regexp_replace(F.coalesce(c.cast("string"), F.lit("-")), "/", "_")
    path = F.concat_ws("/", part(domain), part(docs["lang"]), part(docs["source"]))
    rank = F.xxhash64(F.lit(seed), docs["doc_id"])
    slot = F.pmod(F.shiftright(rank, 40), F.lit(slots))
    marked = docs.withColumns({"mix_path": path, "mix_tokens": tokens.cast("long"), "mix_rank": rank, "mix_slot": slot})
    sizes = kept(marked.select("mix_path", "mix_tokens", "mix_rank", "mix_slot").where("mix_tokens > 0"), "mix-sizes")
    by_slot = kept(sizes.groupBy("mix_path", "mix_slot").agg(F.sum("mix_tokens").alias("n")), "mix-slots")

    leaves = by_slot.groupBy(F.col("mix_path").alias("path")).agg(F.sum("n").alias("n")).withColumn(
        "supply", F.col("n") * max_epochs)
    total = F.sum("supply") / max_epochs * fraction if budget_tokens is None else F.lit(float(budget_tokens))
    budgets = leaves.agg(F.least(total, F.sum("supply").cast("double")).alias("budget")).select(F.lit("").alias("parent"), "budget")
    for depth in range(1, len(LEVELS) + 1):
        nodes = (leaves.groupBy(F.substring_index("path", "/", depth).alias("path")).agg(F.sum("supply").alias("supply"))
                 .withColumn("parent", F.lit("") if depth == 1 else F.substring_index("path", "/", depth - 1)))
        budgets = kept(_share(nodes, budgets, DEFAULT_WEIGHTS if weights is None else weights), "mix-budgets")
        budgets = budgets if depth == len(LEVELS) else budgets.withColumnRenamed("path", "parent")

    # The documents of the last, partial epoch: whole slots, then a prefix within the slot where the budget ends.
    leaf = kept(leaves.join(budgets, "path").select(
        F.col("path").alias("mix_path"), F.floor(F.col("budget") / F.col("n")).alias("epochs"),
        (F.col("budget") - F.floor(F.col("budget") / F.col("n")) * F.col("n")).alias("rest")), "mix-leaves")
    run = Window.partitionBy("mix_path").orderBy("mix_slot").rowsBetween(Window.unboundedPreceding, -1)
    last = (by_slot.withColumn("before", F.coalesce(F.sum("n").over(run), F.lit(0))).join(leaf, "mix_path")
            .where("before < rest AND before + n >= rest").select("mix_path", "mix_slot", "before", "rest"))
    inner = Window.partitionBy("mix_path", "mix_slot").orderBy("mix_rank").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sizes.join(last, ["mix_path", "mix_slot"])
           .withColumn("before", F.col("before") + F.coalesce(F.sum("mix_tokens").over(inner), F.lit(0)))
           .where("before < rest").groupBy("mix_path").agg(F.max("mix_slot").alias("cut_slot"), F.max("mix_rank").alias("cut_rank")))
    leaf = kept(leaf.join(cut, "mix_path", "left").select("mix_path", "epochs", "cut_slot", "cut_rank"), "mix-cuts")

    in_prefix = (F.col("mix_slot") < F.col("cut_slot")) | (
        (F.col("mix_slot") == F.col("cut_slot")) & (F.col("mix_rank") <= F.col("cut_rank")))
    uses = F.when(F.coalesce(F.col("mix_tokens"), F.lit(0)) == 0, F.lit(1)).otherwise(
        F.coalesce(F.col("epochs"), F.lit(0)) + F.when(in_prefix, F.lit(1)).otherwise(F.lit(0)))
    return (marked.join(leaf, "mix_path", "left").withColumn("mix_uses", uses.cast("int")).where("mix_uses > 0")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("mix_uses") - 1)))
            .select(*[F.col(c) for c in docs.columns], "mix_path", "mix_tokens", "mix_epoch"))


def _words(docs: DataFrame) -> Column:
    return F.regexp_count(text_of(docs), F.lit("[^" + SPACES[1:] + "+"))


def _domain(words: Column) -> Column:
    return F.when(words >= LONG_WORDS, F.lit("long")).otherwise(F.lit("short"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of half the corpus by words, up to two epochs of scarce sources:
    doc_id, mix_path, mix_tokens and mix_epoch of every use of a document."""
    docs = corpus_table(spark, root, "documents")
    sized = kept(docs.select("doc_id", "lang", "source", _words(docs).alias("words")), "mix-words")
    return mix(sized, _domain(sized["words"]), sized["words"], None, max_epochs=2).drop("lang", "source", "words")


def mixed_documents(docs: DataFrame, fraction: float = 0.9) -> DataFrame:
    """The rows of ``docs`` that make up a mix of ``fraction`` of its words,
    no document twice."""
    # Packed, the columns can't clash with those of the mix.
    rows = docs.select("doc_id", "lang", "source", _words(docs).alias("words"), F.struct("*").alias("document"))
    return mix(rows, _domain(rows["words"]), rows["words"], None, fraction=fraction).select("document.*")
