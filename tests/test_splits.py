"""Scan splits cover every row once and are of similar size."""

import random
from collections import Counter

from logloom.sources.splits import plan_splits, split_predicates


def test_splits_of_skewed_columns(spark):
    rnd = random.Random(3)
    columns = {
        "busy": [1] * 900 + [2] * 300 + [rnd.randrange(3, 500) for _ in range(800)] + [None] * 70,
        "last": [rnd.randrange(1000) for _ in range(1000)] + [5000] * 1000 + [None] * 70,
        "one": [7] * 2000 + [None] * 70, "none": [None] * 2070, "negative": list(range(-1000, 1070)),
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} BIGINT" for c in columns)).cache()
    for name, values in columns.items():
        for wanted in (1, 3, 16):
            splits = plan_splits(table, name, wanted)
            found = [v for v in values if v is not None]
            share = -(-len(found) // wanted)
            assert len(splits) - 1 <= wanted and [s.split for s in splits] == list(range(len(splits)))
            assert sum(s.rows for s in splits) == len(values) and splits[0].rows == len(values) - len(found)
            for split, where in zip(splits, split_predicates(name, splits)):
                assert table.where(where).count() == split.rows
                if split.split:
                    counts = Counter(v for v in found if (split.lower is None or v >= split.lower) and (split.upper is None or v < split.upper))
                    assert split.rows > 0 and (len(counts) == 1 or split.rows <= 2 * share), (name, wanted, split)
    assert plan_splits(table.limit(0), "busy") == [(0, None, None, 0)]
