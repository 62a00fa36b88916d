"""Near-duplicate detection with MinHash bands and odd sketches.

A document is the set of its five-word shingles. MinHash samples of a set go
into bands; documents that agree in a whole band are candidates. The samples
are also folded into an odd sketch, a bitmap that holds for each place whether
an odd number of samples fell there. The set bits in the XOR of two sketches
tell how many samples differ, precisely so for very similar sets. A second
bitmap folds all shingles of the set in the same way. The set bits in the XOR
of two of these are never more than the shingles that only one set has, so a
pair with too many is certainly no link. Candidates that neither bitmap rules
out are confirmed on the full sets.

Documents with equal sets are one candidate. In each band's bucket, all
members are first compared with the smallest one only, which joins most groups.
Only pairs that are in different components after that are looked at again, in
blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import by_ids, corpus_table, kept, text_of
from logloom.llm.components import components

SHINGLE = 5  # words
PERCENT = 75  # of the union that two sets share at least
BANDS, ROWS = 32, 4  # a pair at the threshold is missed once in 190,000 times
SKETCH_BITS = 512
# XOR bits up to which a pair stays a candidate: 57 are expected at the threshold, with a deviation of 7.
MOST_BITS = 94
FOLD_BITS = 2048  # of the bitmap of all shingles
BLOCK = 2048  # members of a bucket compared at once
_WORDS = SKETCH_BITS // 64

_random = np.random.default_rng(20240607)
_odd = lambda n: _random.integers(0, 2**64, n, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER = _odd(256)
_LETTER[65:91] = _LETTER[97:123]  # A to Z count as a to z
_BASE = int(_odd(1)[0])
_PLACE, _PERMUTE, _SAMPLE = _odd(SHINGLE), _odd(BANDS * ROWS), _odd(BANDS * ROWS)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, from 0 to ``n`` at least."""
    if len(_powers[0]) <= n:
        size = 2 * n + 1024
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    Words are what stands between ASCII white space, A to Z lower-cased. A
    text of fewer than five words is one shingle; one without words has none.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(raw))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTER[raw] * power[:len(raw)], out=total[1:])
    words = _mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    sets = np.full(n, width, np.uint64)
    for i in range(width):
        sets += words[i:i + n] * _PLACE[i]
    return np.unique(_mixed(sets))


def _parities(hashes: np.ndarray, size: int) -> np.ndarray:
    """A bitmap, as 64-bit words, of the places that an odd number of hashes fall on."""
    places = (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(np.uint8)).view(np.int64)


def signature(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes of a set of shingle hashes, and the bitmaps of its samples and of all its shingles."""
    least = np.full(len(_PERMUTE), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(sets), 1024):
        np.minimum(least, (sets[None, at:at + 1024] * _PERMUTE[:, None]).min(axis=1), out=least)
    samples = _mixed(least + _SAMPLE)
    bands = _mixed((samples.reshape(BANDS, ROWS) * _PLACE[:ROWS]).sum(axis=1, dtype=np.uint64))
    return bands.view(np.int64), np.concatenate([_parities(samples, SKETCH_BITS), _parities(sets, FOLD_BITS)])


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            sets = shingles(text)
            bands, sketch = signature(sets) if len(sets) else (None, None)
            rows.append((doc_id, len(sets), hashlib.blake2b(sets.tobytes(), digest_size=16).digest(), bands, sketch))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "sketch"])


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of unlike components that the sketches allow, from rows sorted by block."""
    def pairs(block: pd.DataFrame) -> pd.DataFrame:
        bits = np.stack(block["sketch"].to_list()).view(np.uint64)
        samples, folds = np.ascontiguousarray(bits[:, :_WORDS]), bits[:, _WORDS:]
        ids, comp, n, side = (block[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "side"))
        across, found = side.any(), []
        for i in range(len(block) - 1):
            fits = np.bitwise_count(samples[i + 1:] ^ samples[i]).sum(axis=1) <= MOST_BITS
            fits &= (comp[i + 1:] != comp[i]) & (100 * np.minimum(n[i + 1:], n[i]) >= PERCENT * np.maximum(n[i + 1:], n[i]))
            if across:
                fits &= side[i + 1:] != side[i]
            at = i + 1 + np.flatnonzero(fits)
            apart = np.bitwise_count(folds[at] ^ folds[i]).sum(axis=1, dtype=np.int64)
            at = at[(100 + PERCENT) * apart <= (100 - PERCENT) * (n[at] + n[i])]
            found += [(min(ids[i], b), max(ids[i], b)) for b in ids[at]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = held[["band", "i", "j"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield pairs(held[start:end])
        held = held[cuts[-1]:] if len(cuts) else held
    if held is not None and len(held):
        yield pairs(held)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough of their full sets."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(b, "b").join(a, "a").withColumn("shared", shared)
            .where(100 * F.col("shared") >= PERCENT * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets share 75 % of their union.

    Returns a row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that can be reached over such links) and kept (whether
    that is its own). Null and empty texts have no shingles and no links.
    """
    signed = kept(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(
        _sign, "doc_id BIGINT, n_shingles BIGINT, set_id BINARY, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"), "signatures")
    classes = kept(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    single = kept(signed.join(classes.select("doc_id"), "doc_id", "left_semi").drop("set_id"), "distinct-sets")

    # Buckets of more than one set, and the members' links to the smallest.
    banded = single.select("doc_id", F.explode("bands").alias("band"))
    buckets = kept(banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("members"))
                   .where("members > 1"), "buckets")
    members = kept(banded.join(buckets, "band"), "bucket-members")
    sketches = single.select("doc_id", "n_shingles", "sketch")
    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"s_{side}"))
    apart = _xor_bits("s_a", "s_b", _WORDS, _WORDS + FOLD_BITS // 64)
    likely = (_xor_bits("s_a", "s_b", 0, _WORDS) <= MOST_BITS) & (
        (100 + PERCENT) * apart <= (100 - PERCENT) * (F.col("n_a") + F.col("n_b")))
    fits = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    first = kept(members.select("a", F.col("doc_id").alias("b")).where("a < b").distinct()
                 .join(of("b"), "b").join(of("a"), "a").where(fits & likely).select("a", "b"), "first-pairs")

    candidates = kept(members.select("doc_id").distinct(), "candidates")
    sets = kept(by_ids(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")), candidates, "left_semi")
                .mapInPandas(_full_sets, "doc_id BIGINT, shingles ARRAY<BIGINT>"), "full-sets")
    links = kept(_confirmed(first, sets), "first-links")
    joined = kept(components(links), "first-components")

    # Buckets that still hold several components, in blocks that meet each other once.
    known = members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "members", F.coalesce("component", "doc_id").alias("component"))
    known = kept(known, "member-components")
    mixed = kept(known.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band"), "mixed-buckets")
    blocks = F.ceil(F.col("members") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    met = (known.join(mixed, "band").join(sketches, "doc_id").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                   (F.col("own") > F.col("other")).alias("side"), "doc_id", "component", "n_shingles", "sketch"))
    second = kept(met.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
                  .mapInPandas(_alike, "a BIGINT, b BIGINT").distinct(), "second-pairs")
    labels = components(links.unionByName(_confirmed(second, sets)))

    classes = kept(classes.join(labels, classes["doc_id"] == labels["node"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")), "set-components")
    return signed.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _xor_bits(a: str, b: str, start: int, end: int):
    """Set bits in the XOR of two sketches' words from ``start`` to before ``end``."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(start, end)), F.lit(0))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(corpus_table(spark, root, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: the one with
    the smallest doc_id. Rows are told apart by doc_id and text, since ids can
    be shared or missing."""
    keyed = docs.withColumn("_row_key", F.xxhash64(docs["doc_id"], text_of(docs)))
    groups = kept(near_duplicates(keyed.select(F.col("_row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row_key"), "component_id", F.col("kept").alias("first")), "near-groups")
    members = kept(groups.join(groups.where(~F.col("first")).select("component_id").distinct(), "component_id", "left_semi")
                   .select("_row_key", "component_id").distinct(), "near-members")
    stays = (by_ids(keyed, members.select("_row_key"), "left_semi", "_row_key").select("doc_id", "_row_key").join(members, "_row_key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row_key"))["_row_key"].alias("stays")))
    copies = kept(members.join(stays, "component_id").where(F.col("_row_key") != F.col("stays")).select("_row_key"), "near-copies")
    return by_ids(keyed, copies, "left_anti", "_row_key").select(docs.columns)
