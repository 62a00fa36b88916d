"""Repeated strings by merging Burrows-Wheeler transforms.

The transform of a collection lists, for its sorted suffixes, the characters
before them. Two or more transforms are merged without sorting all suffixes
again: the interleave of their rows starts in any order and is refined by two
characters at a time. After n refinements, the rows are in the order of their
suffixes' first 2n characters, and the borders where that order changed mark
the intervals of suffixes that share them.
"""

from __future__ import annotations

import numpy as np

PART = 1 << 16  # characters of the collections that are sorted directly


def transform(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and its transform for strings that each end in a 0.

    ``left`` is the number of characters from each place to its string's end,
    the 0 included. Ranks of 8 characters are doubled until whole strings
    are ranked.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    word = np.ndarray((n,), ">u8", padded.tobytes(), 0, (1,)).astype(np.uint64)
    cut = (8 * np.maximum(8 - left, 0)).clip(max=56).astype(np.uint64)
    rank = np.unique(word >> cut << cut, return_inverse=True)[1].astype(np.int64)
    width = 8
    while width < left.max(initial=0):
        later = np.zeros(n, np.int64)
        more = np.flatnonzero(left > width)
        later[more] = rank[more + width] + 1
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        width *= 2
    order = np.argsort(rank, kind="stable")
    return order, text[order - 1]


def _rows_before(order: np.ndarray, bwt: np.ndarray) -> np.ndarray:
    """The row of the suffix that is longer by the transform's character."""
    before = np.empty(len(bwt), np.int64)
    before[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return before


def shared_intervals(text: np.ndarray, left: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in an order by their first ``depth`` characters, an even number.

    Returns their places in ``text`` and, for each, whether an interval of
    suffixes with equal first characters starts there.
    """
    ends = np.flatnonzero(left == 1) + 1
    cuts = [0, *np.unique(ends[np.searchsorted(ends, np.arange(PART, len(text), PART))]), len(text)]
    places, bwts, steps = [], [], []
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            order, bwt = transform(text[start:end], left[start:end])
            places.append(order + start)
            bwts.append(bwt)
            steps.append(_rows_before(order, bwt) + start)
    place, bwt, step = np.concatenate(places), np.concatenate(bwts), np.concatenate(steps).astype(np.int32)
    rows = np.arange(len(text), dtype=np.int32)  # the interleave: first one transform, then the next
    group = np.zeros(len(text), np.int32)
    border = np.zeros(len(text), bool)
    pair, leap = bwt[step].astype(np.uint16) << 8 | bwt, step[step]
    for _ in range(depth // 2):
        chars = pair[rows]
        by_chars = np.argsort(chars, kind="stable")
        rows, chars, group = leap[rows[by_chars]], chars[by_chars], group[by_chars]
        border[1:] = (chars[1:] != chars[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(border, dtype=np.int32)
    border[:1] = True
    return place[rows], border
