"""Phrases whose words stand together more often than apart.

Dynamic itemset counting finds the frequent phrases. The documents fall into
a few shards, which are scanned in turn, over and over. The first scan counts
single words only. A longer phrase is counted from the scan after the one in
which both phrases that it holds (without its last and without its first
word) had reached the threshold, and until it has met every shard once. So
lengths are counted side by side, and most phrases that can't be frequent are
never counted.

The scans look up which phrases have reached the threshold in a table of
fixed size, by hash. Phrases that share a slot are counted earlier than they
need be, and each is still counted in every shard exactly once, so the counts
are exact whatever the size of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.common import corpus_table, kept, text_of

LONGEST = 4  # words in a phrase
SHARDS = 2  # more start phrases earlier, but merge the counts so far more often
SLOT_BITS = 24  # size of the table of reached phrases: 16 MB
BLOCK = 4 << 20  # bytes of text that a task looks at together, about
NEVER = 255

COUNTS = "lang STRING, phrase STRING, words INT, begun INT, n BIGINT"

# No phrase goes across these characters.
BREAKS = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
SPACE, END, BREAK = ord(" "), 0xFE, 0xFF  # the last two occur in no UTF-8 text
FOLDED = BREAKS.sub(bytes([BREAK]), bytes(range(256)).lower().replace(b"\t", b" "))  # what each byte becomes

# Factors of the hash of words: a 64-bit number per byte, and odd multipliers.
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


STRIDE = 1 << 14


def _strides(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` modulo 2 to the 64, in small steps and in strides:
    the product of one each is any power up to ``size``."""
    def chain(factor: int, n: int) -> np.ndarray:
        factors = np.full(n, factor, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return chain(base, STRIDE), chain(pow(base, STRIDE, 1 << 64), size // STRIDE + 1)


class Block:
    """The words of some documents: where they start and end in the cleaned
    text, the document and piece that hold them, and a hash."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, keys: np.ndarray):
        """``ends`` are the places after the last byte, a break, of each
        document in ``text``, and ``keys`` tell their languages apart."""
        clean = bytearray(text.tobytes().translate(FOLDED))
        np.frombuffer(clean, np.uint8)[ends - 1] = END
        while b"  " in clean:
            clean = clean.replace(b"  ", b" ")
        self.text = np.frombuffer(clean, np.uint8)
        breaks = self.text >= END
        apart = breaks | (self.text == SPACE)
        edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1  # the last byte is no word's
        if not apart[0]:
            edges = np.concatenate([[0], edges])
        self.start, self.end = edges[::2], edges[1::2]
        breaks = np.flatnonzero(breaks)
        self.piece = np.searchsorted(breaks, self.start)
        self.doc = np.searchsorted(breaks[self.text[breaks] == END], self.start)
        size = len(self.text)
        steps, strides = _strides(BASE, size)
        sums = np.zeros(size + 1, np.uint64)
        for at, stride in zip(range(0, size, STRIDE), strides):  # parts that fit a core's cache
            part = CODES[self.text[at:at + STRIDE]] * steps[:size - at]
            part *= stride
            part[:1] += sums[at:at + 1]
            np.cumsum(part, out=sums[at + 1:at + 1 + STRIDE])
        steps, strides = _strides(pow(BASE, -1, 1 << 64), size)  # take the place in the block out again
        hashes = (sums[self.end] - sums[self.start]) * steps[self.start % STRIDE] * strides[self.start // STRIDE]
        self.words = _mixed(hashes ^ keys[self.doc])

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text from the start of each word ``first`` to the end of ``last``."""
        start, length = self.start[first], self.end[last] - self.start[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        places = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.text[places])]
        return pa.Array.from_buffers(pa.string(), len(first), buffers)


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of consecutive ``texts``, the end of each and its row.

    Every text has to end with a break. Long ones are cut at breaks.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].tolist()
    start, ends, rows = offsets[0], [], []
    for row, end in enumerate(offsets[1:]):
        at = None
        while at != end:
            far = start + BLOCK
            at = end if end <= far else BREAKS.search(data, far, end).end()
            ends.append(at - start)
            rows.append(row)
            if at >= far or at == offsets[-1]:
                yield np.frombuffer(data, np.uint8)[start:at], np.array(ends), np.array(rows)
                start, ends, rows = at, [], []


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _hashes(block: Block) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the hash of that many words from each word on."""
    hashes = block.words
    for words in range(1, LONGEST + 1):
        if words > 1:
            hashes = _mixed(hashes[:-1] * MIX + block.words[words - 1:])
        if not len(hashes):
            return
        yield words, hashes


def _scan(step: int, reached: np.ndarray, block: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of ``block`` that are counted in this step, each once: number
    of words, first word, the step that began to count it, and count."""
    begun, since = np.zeros(len(block.words), np.int32), None
    for words, hashes in _hashes(block):
        if words > 1:
            begun = np.maximum(since[:-1], since[1:]) + 1
            begun[block.piece[:len(begun)] != block.piece[words - 1:]] = NEVER + 1
        if words < LONGEST:
            since = reached[_slot(hashes)].astype(np.int32)
        counted = np.flatnonzero((begun <= step) & (step < begun + SHARDS))
        if len(counted):
            order = np.argsort(hashes[counted])
            alike = hashes[counted[order]]
            first = np.flatnonzero(np.concatenate([[True], alike[1:] != alike[:-1]]))
            n, first = np.diff(first, append=len(alike)), counted[order[first]]
            yield words, first, begun[first], n


def _counted(shard: DataFrame, step: int, table: Broadcast) -> DataFrame:
    """Counts of the phrases in ``shard`` whose turn it is, block by block.
    ``table`` is the compressed table of reached phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(zlib.decompress(table.value), np.uint8)
        for batch in batches:
            texts, langs, keys = batch.columns
            keys = keys.to_numpy().view(np.uint64)
            for text, ends, rows in blocks(texts):
                block = Block(text, ends, keys[rows])
                for words, first, begun, n in _scan(step, reached, block):
                    columns = [langs.take(pa.array(rows[block.doc[first]])), block.phrases(first, first + words - 1),
                               np.full(len(n), words, np.int32), begun, n]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in COUNTS.split(", ")])

    return shard.select("text", "lang", "key").mapInArrow(run, COUNTS)


def _slots(phrases: DataFrame) -> np.ndarray:
    """Slots of ``phrases``, as a flag for each slot. They come to the driver
    as bitmaps of 2 MB in all, however many phrases there are."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.columns
            for text, ends, rows in blocks(texts):
                block = Block(text, ends, keys.to_numpy().view(np.uint64)[rows])
                length = np.bincount(block.doc)
                first = np.cumsum(length) - length
                for words, hashes in _hashes(block):
                    yield pa.RecordBatch.from_arrays([pa.array(_slot(hashes[first[length == words]]))], ["slot"])

    texts = phrases.select(F.concat("phrase", F.lit("\n")).alias("text"), F.xxhash64("lang").alias("key"))
    bitmaps = texts.mapInArrow(slots, "slot INT").groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(0x7FFF)).alias("bitmap"))
    bits = np.zeros(1 << SLOT_BITS, np.bool_)
    for row in bitmaps.collect():
        bits[row["part"] << 15:row["part"] + 1 << 15] = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8), bitorder="little")
    return bits


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases with ``least`` occurrences or more in a language (lang, phrase,
    words, n), and the number of words of each language (lang, total)."""
    spark = docs.sparkSession
    lang = F.coalesce(docs["lang"].cast("string"), F.lit("und"))
    texts = docs.select(F.concat(text_of(docs), F.lit("\n")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("key"),
                        F.pmod(F.xxhash64(docs["doc_id"]), F.lit(SHARDS)).cast("int").alias("shard"))
    texts = kept(texts, "phrase-texts", ["shard"])
    reached = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    step, newest, counts, complete, totals = 0, 0, None, [], None
    while step <= newest + SHARDS:
        table = spark.sparkContext.broadcast(zlib.compress(reached, 1))
        found = _counted(texts.where(F.col("shard") == step % SHARDS), step, table)
        if counts is not None:
            found = found.unionByName(counts.where(F.col("begun") > step - SHARDS))
        counts = kept(found.groupBy("lang", "phrase", "words", "begun").agg(F.sum("n").alias("n")), "phrase-counts")
        table.destroy()
        frequent = counts.where(F.col("n") >= least)
        complete.append(frequent.where(F.col("begun") == step - SHARDS + 1))
        if step == SHARDS - 1:
            totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
        new = _slots(frequent.where(F.col("words") < LONGEST)) & (reached == NEVER)
        if new.any():
            reached[new], newest = step, step
        step += 1
    phrases = complete[0]
    for more in complete[1:]:
        phrases = phrases.unionByName(more)
    return kept(phrases.select("lang", "phrase", "words", "n"), "frequent-phrases"), totals


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language in ``docs`` (doc_id, text, lang).

    Words are what stands between spaces and tabs, with A-Z in lower case. A
    phrase has two to four words with no punctuation or line end between
    them, and occurs ``least`` times or more. Its score compares how often it
    occurs (a) with how often its two parts do (l and r), cut where that is
    least favourable. A phrase is left out if a longer one that holds it
    occurs at least 80 % as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    A null language is ``und``; null and empty texts have no words. Rows that
    are repeated count each time. Other columns of ``docs`` are ignored.
    """
    found, totals = phrase_counts(docs, least)
    phrases = found.where("words > 1")
    part = lambda name, n: found.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "n", "cut", _part(1, F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    score = F.call_function("div", F.col("n").cast("decimal(30,0)") * 2_000_000, (F.col("l") + F.col("r")).cast("decimal(20,0)"))
    worst = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
             .groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")))

    places = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> struct(at, size))))")
    held = phrases.where("words > 2").select("*", F.explode(places).alias("place"))
    held = held.groupBy("lang", _part(F.col("place.at"), F.col("place.size")).alias("phrase")).agg(F.max("n").alias("longer"))
    alone = worst.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "worst.l", "worst.r",
                                              F.col("total").alias("n"), "worst.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all documents, per language."""
    return collocations(corpus_table(spark, root, "documents"))
