"""Removal of passages that repeat an earlier document.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller doc_id. Such strings are found by merging Burrows-Wheeler
transforms, spread over the cluster like this:

1. Each 50-byte window has an anchor, the 24 bytes in it with the smallest
   hash. Equal windows have equal anchors, so windows whose anchor occurs once
   in the whole corpus are done with.
2. Neighbouring windows with the same anchor form one short string. The others
   are sent to the bucket of their anchor, equal ones of a shard only once.
3. Each bucket merges the transforms of its strings up to 50 characters. The
   intervals give the smallest document of each window.

Anchors with very many strings, as at the edge of a passage that a third of
all documents share, are sent window by window, so no bucket gets them all.
Documents stay in shards of bounded size, which are shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.bwt_merge import shared_intervals
from logloom.llm.common import corpus_table, text_of

LENGTH = 50  # bytes of a repeated string
ANCHOR = 24
SHARD_BYTES = 16 << 20
CHUNK_BYTES = 1 << 17  # of a shard that are hashed at once, in a core's cache
MOST_WINDOWS = 32  # in a string, one bit each
MERGED = 1 << 18  # characters whose transforms are merged at once, which fit a core's cache
HOT = 4096  # strings of an anchor from which its windows travel alone
NO_ID = 2**63 - 1  # stands for a null doc_id

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
RETURNED = "shard INT, bucket INT, kind INT, payload BINARY"
SENT = "shard INT, bucket INT, kind INT, strings BINARY, sizes BINARY, docs BINARY"
ALONE, SHARED, SPLIT = 0, 1, 2  # states of an anchor
STATES, STRINGS, WINDOWS = 0, 1, 2  # kinds of rows


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> np.uint64(32))


def _words(raw: bytes) -> np.ndarray:
    """The eight bytes from each place on, as one integer."""
    return np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,))


def runs(raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same anchor: first place, number, anchor.

    ``raw`` holds texts one after the other, which end at ``ends``; no window
    reaches from one into the next.
    """
    starts, counts, anchors = [], [], []
    first = 0
    while first < len(ends):  # whole texts, about CHUNK_BYTES of them
        at = int(ends[first - 1]) if first else 0
        last = max(first, int(np.searchsorted(ends, at + CHUNK_BYTES)) - 1)
        chunk, stops = raw[at:int(ends[last])], ends[first:last + 1] - at
        first = last + 1
        n = len(chunk) - LENGTH + 1
        if n < 1:
            continue
        words = _words(chunk)
        least = words[:-16] * _A
        least += words[8:-8] * _C
        least += words[16:] * _B
        least ^= least >> np.uint64(32)
        least *= _A
        width = 1
        while 2 * width <= LENGTH - ANCHOR + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - ANCHOR + 1 - width
        least = np.minimum(least[:-rest], least[rest:]) if rest else least
        inside = np.zeros(len(chunk) + 1, np.int32)
        begins = np.concatenate([[0], stops[:-1]])
        fits = stops - begins >= LENGTH
        np.add.at(inside, begins[fits], 1)
        np.add.at(inside, stops[fits] - LENGTH + 1, -1)
        inside = np.cumsum(inside[:n]) > 0
        change = np.ones(n + 1, bool)
        change[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        change[begins[(begins < n) & fits]] = True
        borders = np.flatnonzero(change)
        start, count = borders[:-1], np.diff(borders)
        start, count = start[inside[start]], count[inside[start]]
        pieces = -(-count // MOST_WINDOWS)  # only periodic text has longer runs
        if len(pieces) and pieces.max() > 1:
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, count = np.repeat(start, pieces) + nth * MOST_WINDOWS, np.repeat(count, pieces) - nth * MOST_WINDOWS
            count = np.minimum(count, MOST_WINDOWS)
        starts.append(start + at)
        counts.append(count)
        anchors.append(_mixed(least[start] + _C))
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(anchors)


def _names(raw: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the content of each string of at least 8 bytes."""
    words, name = _words(raw), size.astype(np.uint64)
    for at in range(0, int(size.max(initial=0)), 8):
        here = np.minimum(at, size - 8)  # the last word may overlap the one before
        name = np.where(at < size, _mixed(name * _B + words[start + here]), name)
    return name


def _cut(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The strings at ``start``, one after the other."""
    into = np.cumsum(size) - size
    return raw[np.arange(int(size.sum())) + np.repeat(start - into, size)]


class Shard:
    """The texts of a shard by doc_id, and the runs of their windows."""

    def __init__(self, docs: pd.DataFrame):
        docs = docs.sort_values("doc_id", kind="stable")
        texts = [t.encode("utf-8", "replace") for t in docs["text"]]
        self.ids = docs["doc_id"].to_numpy()
        self.ends = np.cumsum([len(t) for t in texts])
        self.raw = b"".join(texts)
        self.start, self.count, anchors = runs(self.raw, self.ends)
        self.anchors, self.of_run, self.seen = np.unique(anchors, return_inverse=True, return_counts=True)

    def doc(self, place: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, place, side="right")]

    def strings(self, states: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Strings to look up, by kind: their places and numbers of windows,
        and the distinct ones (first occurrence, name) with the number of each."""
        state = states[self.of_run]
        for kind, wanted in ((STRINGS, state == SHARED), (WINDOWS, state == SPLIT)):
            start, count = self.start[wanted], self.count[wanted]
            if kind == WINDOWS:
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start, count = np.repeat(start, count) + nth, np.ones(count.sum(), np.int64)
            if len(start):
                names = _names(self.raw, start, count + LENGTH - 1)
                if kind == STRINGS:  # strings of an anchor have to meet in its bucket
                    keys = self.anchors[self.of_run[wanted]]
                else:
                    keys = names
                _, first, number = np.unique(np.stack([keys, names], 1), axis=0, return_index=True, return_inverse=True) \
                    if kind == STRINGS else np.unique(names, return_index=True, return_inverse=True)
                yield kind, start, count, keys[first], first, number.ravel()


def _slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted ``keys`` and where they lie."""
    of = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(of)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(of)]):
        if b > a:
            yield int(of[a]), slice(a, b)


def _list_anchors(bits: int):
    def run(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(docs)
        rows = [(key[0], bucket, shard.anchors[s].tobytes(), shard.seen[s].clip(max=255).astype(np.uint8).tobytes())
                for bucket, s in _slices(shard.anchors, bits)]
        return pd.DataFrame(rows, columns=["shard", "bucket", "anchors", "seen"])

    return run


def _judge_anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """ALONE, SHARED or SPLIT for every anchor that a shard listed."""
    anchors = np.frombuffer(b"".join(rows["anchors"]), np.uint64)
    seen = np.frombuffer(b"".join(rows["seen"]), np.uint8)
    _, number = np.unique(anchors, return_inverse=True)
    total = np.bincount(number, seen)[number]
    state = ((total > 1).astype(np.uint8) + (total > HOT)).tobytes()
    ends = np.cumsum([len(x) for x in rows["seen"]])
    return pd.DataFrame({"shard": rows["shard"], "bucket": rows["bucket"], "kind": STATES,
                         "payload": [state[a:b] for a, b in zip([0, *ends[:-1]], ends)]})


def _states(rows: pd.DataFrame) -> np.ndarray:
    rows = rows[rows["kind"] == STATES].sort_values("bucket")
    return np.frombuffer(b"".join(rows["payload"]), np.uint8)


def _send_strings(bits: int):
    def run(key: tuple, docs: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(docs) and len(judged):
            shard, states = Shard(docs), _states(judged)
            out.append((key[0], -1 - key[0], STATES, states.tobytes(), b"", b""))  # comes back with the answers
            raw = np.frombuffer(shard.raw, np.uint8)
            for kind, start, count, keys, first, _ in shard.strings(states):
                size = count[first] + LENGTH - 1
                for bucket, s in _slices(keys, bits):
                    at = start[first[s]]
                    out.append((key[0], bucket, kind, _cut(raw, at, size[s]).tobytes(),
                                size[s].astype(np.uint8).tobytes(), shard.doc(at).tobytes()))
        return pd.DataFrame(out, columns=["shard", "bucket", "kind", "strings", "sizes", "docs"])

    return run


def _smallest_docs(raw: np.ndarray, start: np.ndarray, size: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every window of the strings, the smallest of ``docs`` that has it."""
    windows = size - LENGTH + 1
    text = np.zeros(int(size.sum()) + len(size), np.uint8)  # characters count from 1, a 0 ends each string
    into = np.cumsum(size + 1) - size - 1
    text[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = _cut(raw, start, size) + np.uint8(1)
    left = np.repeat(into + size + 1, size + 1) - np.arange(len(text))
    place, border = shared_intervals(text, left, LENGTH)
    owner = np.where(left > LENGTH, np.repeat(docs, size + 1), NO_ID)
    borders = np.flatnonzero(border)
    least = np.empty(len(text), np.int64)
    least[place] = np.repeat(np.minimum.reduceat(owner[place], borders), np.diff(np.append(borders, len(text))))
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return least[np.repeat(into, windows) + nth]


def _merge_strings(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For every string that a shard sent, the windows an earlier document has."""
    out = []
    for kind, part in rows.groupby("kind"):
        if kind == STATES:
            out += [(s, b, STATES, x) for s, b, x in zip(part["shard"], part["bucket"], part["strings"])]
            continue
        joined = b"".join(part["strings"])
        size = np.frombuffer(b"".join(part["sizes"]), np.uint8).astype(np.int64)
        docs = np.frombuffer(b"".join(part["docs"]), np.int64)
        start = np.cumsum(size) - size
        # Equal strings of different shards are merged as one, with the smallest document.
        names, first, number = np.unique(_names(joined, start, size), return_index=True, return_inverse=True)
        owner = np.full(len(names), NO_ID)
        np.minimum.at(owner, number, docs)
        windows = size[first] - LENGTH + 1
        least = np.repeat(owner, windows)
        if kind == STRINGS:
            # An anchor with one string has nothing to merge: no other string can hold its windows.
            anchor = runs(joined, np.cumsum(size))[2][first]
            _, which, strings = np.unique(anchor, return_inverse=True, return_counts=True)
            several = strings[which] > 1
            raw, begin = np.frombuffer(joined, np.uint8), np.cumsum(windows) - windows
            todo = np.flatnonzero(several)[np.argsort(which[several], kind="stable")]
            borders = np.flatnonzero(np.diff(which[todo], prepend=-1))  # the strings of an anchor stay together
            batch = np.cumsum(size[first[todo]])[borders] // MERGED if len(todo) else borders
            cuts = [*borders[np.flatnonzero(np.diff(batch, prepend=-1))], len(todo)]
            for some in (todo[a:b] for a, b in zip(cuts, cuts[1:])):
                found = _smallest_docs(raw, start[first[some]], size[first[some]], owner[some])
                nth = np.arange(len(found)) - np.repeat(np.cumsum(windows[some]) - windows[some], windows[some])
                least[np.repeat(begin[some], windows[some]) + nth] = found
        # A bit for each window that has a smaller document than the shard's own.
        count, begin = size - LENGTH + 1, np.cumsum(windows) - windows
        bits = np.zeros(len(size), np.uint32)
        for nth in range(int(count.max())):
            has = np.flatnonzero(count > nth)
            bits[has] |= (least[begin[number[has]] + nth] < docs[has]).astype(np.uint32) << np.uint32(nth)
        ends = np.cumsum([len(x) for x in part["sizes"]])
        out += [(s, b, kind, bits[x:y].tobytes()) for s, b, x, y in zip(part["shard"], part["bucket"], [0, *ends[:-1]], ends)]
    return pd.DataFrame(out, columns=["shard", "bucket", "kind", "payload"])


RESULT = "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, kept_text BINARY"


def _remove(texts: bool):
    return lambda key, docs, answers: _without(docs, answers, texts)


def _without(docs: pd.DataFrame, answers: pd.DataFrame, texts: bool) -> pd.DataFrame:
    columns = [c.split()[0] for c in RESULT.split(", ")]
    if not len(docs):
        return pd.DataFrame([], columns=columns)
    shard = Shard(docs)
    repeat = np.zeros(len(shard.raw) + 1, bool)  # whether a repeated window starts here
    for kind, start, count, _, first, number in shard.strings(_states(answers)):
        rows = answers[answers["kind"] == kind].sort_values("bucket")
        bits = np.frombuffer(b"".join(rows["payload"]), np.uint32)[number]
        # After the shard's first document with the string, all of its windows are repeats.
        bits = np.where(shard.doc(start) > shard.doc(start[first])[number], np.uint32(2**32 - 1), bits)
        for nth in range(int(count.max())):
            repeat[start[(count > nth) & (bits >> np.uint32(nth) & np.uint32(1) > 0)] + nth] = True
    so_far = np.cumsum(repeat[:-1], dtype=np.int32)
    gone = so_far > 0
    gone[LENGTH:] = so_far[LENGTH:] > so_far[:-LENGTH]
    raw, out, begin = np.frombuffer(shard.raw, np.uint8), [], 0
    for doc_id, end in zip(shard.ids, shard.ends):
        mask = gone[begin:end]
        rest = raw[begin:end][~mask].tobytes() if mask.any() else shard.raw[begin:end]
        spans = int(mask[:1].sum() + np.count_nonzero(mask[1:] & ~mask[:-1]))
        out.append((doc_id, end - begin, int(mask.sum()), spans, hashlib.sha256(rest).hexdigest(), rest if texts else None))
        begin = end
    return pd.DataFrame(out, columns=columns)


def without_repeats(docs: DataFrame, texts: bool = True) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) what repeats an earlier document.

    Texts count as UTF-8 bytes, null as empty. Returns a row per input row:
    doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept_text, the remaining bytes (null without ``texts``); a cut can fall
    inside a character. Rows equal doc_id don't repeat each other; a null doc_id is the largest.
    """
    text = text_of(docs)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    bits = int(shards).bit_length() + 1
    doc_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))
    dealt = docs.select(doc_id.alias("doc_id"), text.alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    by_shard = dealt.groupBy("shard")
    judged = (by_shard.applyInPandas(_list_anchors(bits), "shard INT, bucket INT, anchors BINARY, seen BINARY")
              .groupBy("bucket").applyInPandas(_judge_anchors, RETURNED))
    sent = by_shard.cogroup(judged.groupBy("shard")).applyInPandas(_send_strings(bits), SENT)
    answers = sent.groupBy("bucket").applyInPandas(_merge_strings, RETURNED)
    return by_shard.cogroup(answers.groupBy("shard")).applyInPandas(_remove(texts), RESULT).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document repeats of earlier ones, without the texts."""
    return without_repeats(corpus_table(spark, root, "documents"), texts=False).drop("kept_text")
