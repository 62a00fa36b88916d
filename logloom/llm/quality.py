"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root
to a node is a rule, a conjunction of comparisons such as "symbols > 0.1 and
mean_word <= 6". A logistic regression with a lasso penalty gives most rules
weight zero. What is left is compiled into one Spark column expression, so
scoring needs nothing but the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import by_ids, corpus_table, kept, text_of

STATISTICS = [
    "words", "mean_word", "uppercase", "symbols", "bars", "digits", "punctuation",
    "distinct_words", "common_words", "repeated_lines", "mean_line",
]
# Frequent function words of English, Spanish, French and German.
COMMON = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with "
    "al como con de del el en es la las los no para por que se su un una y "
    "au avec ce dans des du elle est et il je le les ne pas pour qui sur une "
    "auf das dem den der die ein eine für ich im ist mit nicht sich sie und von zu".split()
)
HELD_OUT_FOLDS = 5  # one fold of so many is never learned from
KEEP_FROM = 0.3  # a score from which a document counts as good

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in ".,;:?'\"()-"]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{}~"]] = True


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of STATISTICS for one whole text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [x for x in text.split("\n") if x]
    n, size = len(words), len(raw)
    return (
        float(n), size / n, counts[_UPPER].sum() / size, counts[_SYMBOL].sum() / size, counts[124] / size,
        counts[_DIGIT].sum() / size, counts[_PUNCTUATION].sum() / size, len(set(words)) / n,
        sum(map(COMMON.__contains__, words)) / n, 1 - len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
    )


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [text_statistics(t) for t in batch["text"]]
        out = pd.DataFrame(rows, columns=STATISTICS, dtype="float64")
        out.insert(0, "doc_id", batch["doc_id"].values)
        yield out


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text (null: empty)."""
    schema = "doc_id BIGINT, " + ", ".join(f"{c} DOUBLE" for c in STATISTICS)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(_measure, schema)


def tree_rules(description: str) -> list[str]:
    """The rules in a printed tree model: SQL for the path to every node."""
    rules, path = [], []
    for line in description.split("\n"):
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), f"{STATISTICS[int(m[2])]} {m[3]} {float(m[4])!r}D"))
            rules.append(" AND ".join(dict.fromkeys(sorted(c for _, c in path))))
        elif "Tree " in line:
            path = []
    return list(dict.fromkeys(rules))


def fit(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> Column:
    """Learn the score of ``labelled`` (the statistics and label 0 or 1).

    Returns an expression over the statistics with values from 0 to 1. With
    one kind of label only, or none, it is constant: that label, or 1.
    """
    seen = {int(r["label"]) for r in labelled.select("label").distinct().collect()}
    if len(seen) < 2:
        return F.lit(float(min(seen, default=1)))
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(labelled)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="0.5", seed=seed).fit(rows)
    rules = tree_rules(forest.toDebugString)
    hits = labelled.select("label", *[F.expr(f"CAST({r} AS DOUBLE)").alias(f"r{i}") for i, r in enumerate(rules)])
    hits = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="x").transform(hits)
    lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(hits)
    total = repr(float(lasso.intercept)) + "D"
    for rule, weight in zip(rules, lasso.coefficients):
        if weight:
            total += f" + IF({rule}, {float(weight)!r}D, 0D)"
    return F.expr(f"1 / (1 + exp(-({total})))")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _known(labels: DataFrame) -> DataFrame:
    return labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: doc_id, held_out, score and predicted.

    ``labels`` (doc_id, quality) teaches the score, except for the fold whose
    crc32 of the doc_id as text is divisible by 5. Null labels and labels of
    unknown documents teach nothing. Null and empty texts are scored too, by
    statistics that are all 0. Rows stay as they are, repeated ones included.
    """
    rows = kept(measure(docs).withColumn("held_out", _held_out()), "text-statistics")
    score = fit(kept(rows.where(~F.col("held_out")).join(_known(labels), "doc_id"), "labelled-statistics"))
    return rows.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return scored(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier doesn't reject.

    Learns as ``scored`` does, then judges each row by its own text while it
    passes by, so rows without an id or with a repeated one are no exception.
    """
    known = kept(_known(labels), "known-labels")
    taught = measure(by_ids(docs.where(~_held_out()), known.select("doc_id").distinct(), "left_semi"))
    score = fit(kept(taught.join(known, "doc_id"), "labelled-statistics"))

    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="float64")

    measured = F.pandas_udf(statistics, ", ".join(f"{c} DOUBLE" for c in STATISTICS))(text_of(docs))
    return (docs.select(F.struct("*").alias("doc"), measured.alias("statistics")).select("doc", "statistics.*")
            .where(score >= KEEP_FROM).select("doc.*"))
