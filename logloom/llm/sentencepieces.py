"""SentencePiece encoding and decoding with BPE models.

BPE has one token at the end of every prefix of a text. A token that ends
there is the right one if it is compatible with the last token of the shorter
prefix before it, that is if no merge would ever have crossed their border.
An automaton finds the tokens that end at each place, so a table of last
tokens is filled in one pass, and the ids are read from it backwards.

No token of a usual vocabulary has a space after other characters. Texts then
fall into words with their leading spaces, and each Python worker encodes a
word once.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logloom.llm.common import corpus_table, text_of

SPACE = "▁"  # stands for a space in the pieces
UNKNOWN = " ⁇ "  # text of the id for unknown characters
_CACHE_WORDS = 1_000_000
_CACHE_LENGTH = 64  # longer words hardly come again
_ROWS = 500  # documents whose ids are held at once

# Every byte that belongs to no character becomes one replacement character.
codecs.register_error("each_byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceTokenizer:
    """Encodes and decodes like the library does with the BPE model at ``path``."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        self.pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.control = [self.model.is_control(i) for i in range(size)]
        self.byte_value = {i: int(self.pieces[i][3:-1], 16) for i in range(size) if self.model.is_byte(i)}
        self.byte_id = {value: i for i, value in self.byte_value.items()}
        other = {self.model.unk_id(), *self.byte_value}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not self.control[i] and i not in other}
        self.score = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.parts = cache(self._parts)
        self.compatible = cache(self._compatible)
        self.ending = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.parts(piece):
                self.ending.add_word(piece, piece)
        self.ending.make_automaton()
        # Merges cross neither the start of a word nor a line end that is in no longer piece.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        lines = "\n" if not any("\n" in p and len(p) > 1 for p in self.ids) else ""
        self.words = re.compile(rf"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+|\n" if apart else r"(?s).+")
        self.surface = ["" if control else p.replace(SPACE, " ") for p, control in zip(self.pieces, self.control)]
        self.surface[self.model.unk_id()] = UNKNOWN
        self.begin, self.end = _packed([self.model.bos_id()]), _packed([self.model.eos_id()])
        self.known: dict[str, tuple[bytes, str]] = {}

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never makes it."""
        symbols = list(piece)
        while len(symbols) > 1:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.score]
            if not pairs:
                return None
            _, i = min(pairs)
            last = symbols[i], symbols[i + 1]
            symbols[i:i + 2] = ["".join(last)]
        return last

    def _compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two tokens side by side.

        Takes back the merges next to the border, the latest first. A merge
        across the border that comes before the one taken back wins over it.
        """
        taken_back, from_right = float("-inf"), True  # score of that merge, and its side
        while True:
            crossing = self.score.get(left + right)
            # Of equal scores the leftmost merge comes first.
            if crossing is not None and (crossing > taken_back or crossing == taken_back and from_right):
                return False
            if len(left) == 1 and len(right) == 1:
                return True
            a = self.score[left] if len(left) > 1 else float("inf")
            b = self.score[right] if len(right) > 1 else float("inf")
            from_right = b <= a
            taken_back = min(a, b)
            if from_right:
                right = self.parts(right)[0]
            else:
                left = self.parts(left)[1]

    def tokens(self, word: str) -> list[str]:
        """Pieces of ``word``, with characters that have no piece as they are."""
        last: list[str] = []  # the last token of each prefix, by its end
        for end, piece in self.ending.iter(word):
            if len(last) < end:  # only single characters end at the places between
                last.extend(word[len(last):end])
            if len(last) == end:
                before = end - len(piece)
                if before < 0 or self.compatible(last[before], piece):
                    last.append(piece)
        last.extend(word[len(last):])
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for token in self.tokens(word):
            if token in self.ids:
                ids.append(self.ids[token])
            elif self.byte_id:
                ids += [self.byte_id[b] for b in token.encode()]
            else:
                ids.append(self.model.unk_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Begin and end ids have none, and the space that
        encoding puts before a text is taken away."""
        first = next((i for i in ids if not self.control[i]), None)
        text = self._text(ids)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text

    def _text(self, ids: list[int]) -> str:
        out, held = [], bytearray()
        for i in ids:
            if i in self.byte_value:
                held.append(self.byte_value[i])
                continue
            if held:
                out.append(held.decode(errors="each_byte"))
                held.clear()
            out.append(self.surface[i])
        return "".join(out) + held.decode(errors="each_byte")

    def _word(self, word: str) -> tuple[bytes, str]:
        ids = self._encode_word(word)
        coded = _packed(ids), self._text(ids)
        if len(word) <= _CACHE_LENGTH:
            if len(self.known) >= _CACHE_WORDS:
                self.known.clear()
            self.known[word] = coded
        return coded

    def round_trip(self, text: str) -> tuple[bytes, str]:
        """Ids of ``text`` as little-endian unsigned 32-bit integers, begin and
        end included, and the text decoded from them."""
        words = self.words.findall(self.model.normalize(text)) if text else []
        known = self.known
        coded = [known.get(w) or self._word(w) for w in words]
        ids = b"".join([self.begin, *[c[0] for c in coded], self.end])
        return ids, "".join([c[1] for c in coded]).removeprefix(" ")


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per path and Python process."""
    return PieceTokenizer(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) and decode the ids.

    Returns a row per input row: doc_id, ids (little-endian unsigned 32-bit
    integers, with begin and end ids) and decoded, their text. A null text is
    an empty one and has the two end ids only. Repeated and missing doc_ids
    are kept as they are; other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                doc_id, text = batch.slice(at, _ROWS).columns
                ids, decoded = zip(*[tokenizer.round_trip(t) for t in text.to_pylist()])
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text"))
    return texts.mapInArrow(run, "doc_id BIGINT, ids BINARY, decoded STRING")


def encoding_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the
    text decoded from them. ``tokenizers`` is the folder of the models; the
    environment variable TOKENIZER_DIR names it otherwise."""
    rows = encoded(corpus_table(spark, root, "documents"), model_path(tokenizers))
    return rows.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
