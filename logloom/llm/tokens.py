"""Fast token ids for BPE vocabularies with word ends.

Such a tokenizer treats every word by itself, so each distinct word is
encoded once per Python worker and looked up afterwards. New words are
encoded with tiktoken over the same merges, which is several times faster;
words and texts that need the tokenizer's full rules are given to it.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Separators for Python's split() that the tokenizer takes for ordinary characters.
_ODD_SPACES = regex.compile(r"[\x1c-\x1f]")
# Words of the letters up to U+024F need no Unicode normalisation and lower-case one by one.
_PLAIN = regex.compile(r"[!-~¡-įı-ɏ]+")
_WORD_END = b"\xff"  # occurs in no UTF-8 text
_CACHE_WORDS = 1_000_000


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of, ranks = _byte_of(), {}
        special = {t["content"] for t in spec["added_tokens"]}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                end = token.endswith("</w>")
                ranks[bytes(byte_of[c] for c in (token[:-4] if end else token)) + _WORD_END * end] = i
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bpe = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _by_rules(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word) or self.special.search(word):
            return self._by_rules(word)
        ids: list[int] = []
        for piece in self.pieces.findall(word.lower()):
            ids += self.bpe._encode_single_piece(piece.encode() + _WORD_END)
        return np.array(ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _ODD_SPACES.search(text):
            return self._by_rules(text)
        words = text.split()
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > _CACHE_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join([known[w] for w in words])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per path and Python process."""
    return WordTokenizer(path)
