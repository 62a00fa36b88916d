"""Exact, near and passage deduplication against brute force."""

import hashlib
import random
import re

import pytest

from logloom.llm import exact_dedup, near_dedup, substring_dedup
from logloom.session import run_dir
from tests.llm.rows import documents

ODD_TEXTS = [None, "", " \t\n", "one", "ONE", "a  b", "a\tb", "a b", "x" * 5000, "é ñ ü", "x" * 5000]


def _texts(seed, n):
    """Made-up texts that share passages and differ in a few words."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    passages = [" ".join(word() for _ in range(rnd.randint(10, 60))) for _ in range(6)]
    out = []
    for _ in range(n):
        words = " ".join(rnd.choice(passages) for _ in range(rnd.randint(1, 3))).split()
        for _ in range(rnd.choice([0, 0, 1, 3, 9])):
            words[rnd.randrange(len(words))] = word()
        out.append(" ".join(words))
    return ODD_TEXTS + out


def test_exact_copies_keep_the_smallest_id_across_batches(spark):
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "test-index"), buckets=3)
    first = {r.doc_id: r for r in exact_dedup.deduplicate(documents(spark, ODD_TEXTS), index).collect()}
    assert len(first) == len(ODD_TEXTS)
    assert [first[i].keep_id for i in range(11)] == [0, 0, 2, 3, 4, 5, 5, 5, 8, 9, 8]
    assert first[5].group_size == 3 and first[5].kept and not first[6].kept
    assert first[6].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    again = exact_dedup.deduplicate(documents(spark, ["a b", "new"], first=100), index).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in again} == {100: (5, False), 101: (101, True)}
    assert index.rows().count() == 8


@pytest.mark.parametrize("shard_bytes", [16 << 20])
def test_repeated_passages_match_brute_force(spark, shard_bytes):
    texts = _texts(1, 60)
    got = {r.doc_id: r for r in substring_dedup.without_repeats(documents(spark, texts)).collect()}
    seen = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if seen.setdefault(raw[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept_text)) == (len(raw), sum(gone), rest)
        assert got[i].kept_sha256 == hashlib.sha256(rest).hexdigest()
        assert got[i].n_spans == len(re.findall(rb"\x01+", bytes(gone)))


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark):
    texts = _texts(2, 80)
    sets = [_sets(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_copies_go_by_row_where_ids_are_shared_or_missing(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long), (5, long + " more"), (5, "another text that has nothing to do with it"), (None, long + " other"), (None, "no id")]
    left = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert {tuple(r) for r in left.collect()} == {rows[0], rows[2], rows[4]}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "test-index"))
    for found in (exact_dedup.deduplicate(none, index), substring_dedup.without_repeats(none), near_dedup.near_duplicates(none)):
        assert found.count() == 0


def test_the_bitmap_of_all_shingles_never_hides_a_difference_that_is_not_there():
    rnd = random.Random(4)
    for size in (1, 40, 400, 4000):
        words = [str(rnd.random()) for _ in range(size)]
        for changes in (0, 1, size // 20):
            other = list(words)
            for at in rnd.sample(range(size), min(changes, size)):
                other[at] = "new"
            a, b = (near_dedup.shingles(" ".join(t)) for t in (words, other))
            (_, x), (_, y) = near_dedup.signature(a), near_dedup.signature(b)
            samples = near_dedup.SKETCH_BITS // 64
            bits = sum(int(w).bit_count() for w in (x ^ y).view("uint64")[samples:])
            assert bits <= len(set(a.tolist()) ^ set(b.tolist()))
            assert changes == 0 or bits > 0
