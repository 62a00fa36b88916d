"""Packing tokenised documents into sequences of fixed length.

Sum-of-squares packing keeps a count of the open sequences for each number of
free places. A document goes where it leaves the smallest sum of the squared
counts. That keeps the free places varied, so that later documents find one
that they fill exactly.

Documents are dealt to packing groups of equal size; what the groups leave in
sequences that aren't full is taken out and packed again in fewer groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import corpus_table, kept, text_of
from logloom.llm.tokens import word_tokenizer

SEQUENCE = 4096
END_ID = 1  # follows the last token of every document
GROUP_SEQUENCES = 4096  # sequences in a packing group, about
PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts and cut those that are longer than a sequence."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.ids(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(cut, PIECE)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length, in the order given."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free places
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Growth of the sum if the document goes into a sequence with size, size + 1, ... free places.
        left = counts[:capacity - size + 1]
        growth = 2 * (left - counts[size:]) + 2
        growth[0] -= 2 * left[0] + 1  # a full sequence isn't counted
        growth[counts[size:] == 0] = np.iinfo(np.int64).max
        growth[-1] = 2 * left[-1] + 1 if size < capacity else 0  # a new sequence
        free = size + int(growth.argmin())
        if free == capacity:
            number, used = used, used + 1
        else:
            number = open_with[free].pop()
            counts[free] -= 1
        if free > size:
            counts[free - size] += 1
            open_with[free - size].append(number)
        bins[i], offsets[i] = number, capacity - free
    return bins, offsets


def _packed(rows: DataFrame, groups: int, round_: int, capacity: int) -> DataFrame:
    schema = PIECE + ", sequence_id BIGINT, offset BIGINT, filled BIGINT"

    def place(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = sum_of_squares(part["length"].to_numpy(), capacity)
        part = part.assign(sequence_id=(round_ << 60) + (int(key[0]) << 32) + bins, offset=offsets)
        filled = np.bincount(bins, part["length"], minlength=bins.max() + 1).astype(np.int64)
        return part.assign(filled=filled[bins]).drop(columns="pack_group")

    group = F.pmod(F.xxhash64(F.lit(round_), "doc_id", "piece"), F.lit(groups))
    return rows.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(place, schema)


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start (its document's ids before
    it), length, ids_crc32, sequence_id and offset. A null or empty text is
    one end token. Only documents longer than a sequence are cut. Rows with
    the same doc_id are packed one by one.
    """
    rows = kept(pieces(docs, vocabulary, capacity), "token-pieces")
    total = rows.agg(F.sum("length")).first()[0] or 0
    groups = 1 + total // (capacity * GROUP_SEQUENCES)
    first = kept(_packed(rows, groups, 0, capacity), "packed")
    again = first.where(F.col("filled") < capacity).select(rows.columns)
    loose = again.agg(F.sum("length")).first()[0] or 0
    second = _packed(again, 1 + loose // (capacity * GROUP_SEQUENCES), 1, capacity)
    return first.where(F.col("filled") == capacity).unionByName(second).drop("filled")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, packed. ``tokenizers`` is the folder of the vocabulary
    files; the environment variable TOKENIZER_DIR names it otherwise."""
    return pack(corpus_table(spark, root, "documents"), vocabulary_path(tokenizers))
