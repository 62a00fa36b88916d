"""Exact top-k search by inner product with MaxScore.

A vector's dimensions are its terms. In each shard of vectors, a dimension
can raise a query's score by at most the spread of its products there. The
dimensions with the smallest bounds, which together can't lift a vector over
the k-th best score so far, are non-essential: scores are first summed over
the essential dimensions for all vectors, and the others are probed only for
vectors that can still get among the best. The shards' results are merged.

Queries and vectors meet in blocks, so no task sees all of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.llm.common import corpus_table, kept

SCALE = 1024
EXACT = 2.0 ** 53  # integers up to here are exact as doubles


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def max_score(query: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``shard`` that can be among the ``k`` best, and their scores.

    ``low`` and ``high`` are the smallest and largest values of each column.
    All scores that tie with the k-th best are returned.
    """
    least = np.minimum(query * low, query * high)
    bound = np.maximum(query * low, query * high) - least
    first = shard[:max(4 * k, 64)] @ query  # a first guess of the k-th best
    kth = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    order = np.argsort(bound, kind="stable")
    reach = np.cumsum(bound[order]) + least.sum()
    essential = order[np.searchsorted(reach, kth):]
    others = order[:len(order) - len(essential)][::-1]

    most, fewest = (bound + least)[others].sum(), least[others].sum()  # that the others can add
    rows = np.arange(len(shard))
    scores = shard[:, essential] @ query[essential] if len(others) else shard @ query
    for dims in np.array_split(others, max(1, len(others) // 8)) if len(others) else ():
        stay = scores + most >= kth
        rows, scores = rows[stay], scores[stay]
        scores = scores + shard[np.ix_(rows, dims)] @ query[dims]
        most, fewest = most - (bound + least)[dims].sum(), fewest - least[dims].sum()
        if len(scores) >= k:
            kth = max(kth, np.partition(scores, -k)[-k] + fewest)
    if len(scores) > k:
        stay = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[stay], scores[stay]
    return rows, scores


def _search(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(shard):
            width = max(queries["v"].map(len).max(), shard["v"].map(len).max())
            q, x, ids = _matrix(queries["v"], width), _matrix(shard["v"], width), shard["vec_id"].to_numpy()
            if width * np.abs(q).max(initial=1) * np.abs(x).max(initial=1) >= EXACT:
                q, x = (np.array([[int(c) for c in row] for row in m], object) for m in (q, x))
            low, high = x.min(axis=0, initial=None) if len(x) else 0, x.max(axis=0, initial=None) if len(x) else 0
            for query_id, query in zip(queries["vec_id"], q):
                # One more than k, as the query itself may be in the shard.
                rows, scores = (max_score(query, x, low, high, k + 1) if x.dtype != object
                                else (np.arange(len(x)), x @ query))
                other = ids[rows] != query_id
                rows, scores = rows[other], scores[other]
                best = np.lexsort((ids[rows], -scores))[:k]
                found += zip([query_id] * len(best), ids[rows][best].tolist(), map(int, scores[best]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query, k: int = 10, query_block: int = 2048, shard: int = 4096) -> DataFrame:
    """The ``k`` best other vectors for every query: query_id, rank (from 1),
    vec_id and score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on them.
    Components x count as floor(1024 * x); the score is their integer inner
    product, and ties go to the smaller vec_id. Vectors that are null or hold
    a null or non-finite component take no part. A shorter vector counts as
    filled up with zeros. Queries with no other vector to find give no rows.
    """
    parts = F.transform("embedding", lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")).cast("double"))
    limit = F.lit(float("inf"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = kept(vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(sound)
                .select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("v"), is_query.alias("asks")), "vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = 1 + n // shard, 1 + n_queries // query_block
    # Each side goes once to every block of the other: the work of an exhaustive search, in even pieces.
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(int(count - 1))))
    left = rows.where("asks").select("vec_id", "v", part(blocks).alias("block"), every(shards).alias("shard"))
    right = rows.select("vec_id", "v", every(blocks).alias("block"), part(shards).alias("shard"))
    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        _search(k), "query_id BIGINT, vec_id BIGINT, score BIGINT")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The ten best matches for each vector whose id is divisible by ``every``."""
    return top_k(corpus_table(spark, root, "embeddings"), F.col("vec_id") % every == 0)
