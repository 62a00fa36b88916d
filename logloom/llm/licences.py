"""Licence scan: passages compared with licence templates.

Templates are short notices and complete licence texts. Texts and templates
are lower-cased words without punctuation or line breaks; the likeness of a
passage and a template is the Dice coefficient over their sets of word
bigrams. A passage can stand anywhere in a document. The likest one begins and
ends at the edge of a run of template bigrams, so only there passages are
measured: from each start, one walk over as many words as the template allows
gives the likeness up to every end. Documents that lack the rare bigrams of
all templates are passed over before that.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.common import corpus_table, kept, text_of
from logloom.llm.quality import COMMON

# Licence notices as they are commonly written: SPDX identifier and text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


def word_bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def complete_texts() -> list[tuple[str, str]]:
    """The complete licence texts that come with the library: SPDX identifier and text."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def _pairs(text: Column) -> Column:
    """The word bigrams of ``text`` in order."""
    rest = lambda w, start: F.slice(w, start, F.greatest(F.size(w) - 1, F.lit(0)))
    return _with(_words(text), lambda w: F.zip_with(rest(w, 1), rest(w, 2), lambda a, b: F.concat(a, F.lit(" "), b)))


def _buckets(bigrams: list[str]) -> list[list[str]]:
    """``bigrams`` by their CRC-32, so that a lookup needn't read them all."""
    found = [[] for _ in bigrams]
    for b in bigrams:
        found[zlib.crc32(b.encode()) % len(found)].append(b)
    return found


def _earlier(pairs: Column) -> Column:
    """For each place in ``pairs``, the last place before it with the same bigram, or -1."""
    placed = F.sort_array(F.transform(pairs, lambda b, i: F.struct(b.alias("bigram"), i.alias("at"))))
    earlier = _with(placed, lambda p: F.transform(p, lambda x, k: _with(F.get(p, k - 1), lambda y: F.struct(
        x["at"].alias("at"), F.when(y["bigram"] == x["bigram"], y["at"]).otherwise(-1).alias("earlier")))))
    return F.transform(F.sort_array(earlier), lambda x: x["earlier"])


def _passages(least: float) -> Column:
    """The likest passage from each possible start in a document, if it reaches
    ``least``, from the columns that ``scan`` joins."""
    pairs, buckets, size = F.col("pairs"), F.col("buckets"), F.size("bigrams")
    held = lambda b: F.array_contains(F.get(buckets, (F.crc32(b.cast("binary")) % F.size(buckets)).cast("int")), b)
    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("shared"), F.lit(0).alias("end"))

    def best(start: Column, of_template: Column, earlier: Column) -> Column:
        def step(so_far: Column, i: Column) -> Column:
            new = (F.get(earlier, i) < start).cast("int")  # a bigram counts once in a passage
            shared, distinct = so_far["shared"] + F.when(F.get(of_template, i), new).otherwise(0), so_far["distinct"] + new
            found = F.struct((2.0 * shared / (distinct + size)).alias("dice"), shared.alias("shared"), (-i).alias("end"))
            closes = F.get(of_template, i) & ~F.coalesce(F.get(of_template, i + 1), F.lit(False))
            return F.struct(shared.alias("shared"), distinct.alias("distinct"),
                            F.when(closes, F.greatest(so_far["best"], found)).otherwise(so_far["best"]).alias("best"))

        walk = F.sequence(start, F.least(start + F.col("longest"), F.size(pairs)) - 1)
        first = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("distinct"), none.alias("best"))
        return F.aggregate(walk, first, step, lambda so_far: so_far["best"])

    def starts(places: Column) -> Column:  # of runs with enough template bigrams within reach
        placed = F.transform(places, lambda at, k: F.struct(at.alias("at"), k.alias("k")))
        return F.transform(F.filter(placed, lambda x: F.coalesce(F.get(places, x["k"] - 1) != x["at"] - 1, F.lit(True)) & (
            F.get(places, x["k"] + F.col("needed") - 1) < x["at"] + F.col("longest"))), lambda x: x["at"])

    def measured(of_template: Column, earlier: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda i: F.get(of_template, i))
        return F.transform(_with(places, starts), lambda start: _with(best(start, of_template, earlier), lambda m: F.struct(
            m["shared"].alias("shared"), m["dice"].alias("dice"), (-F.col("template")).alias("place"), (-start).alias("before"),
            (-m["end"]).alias("last"), F.col("licence").alias("licence"))))

    found = _with(F.transform(pairs, held), lambda of_template: _with(_earlier(pairs), lambda earlier: measured(of_template, earlier)))
    return F.filter(found, lambda m: m["dice"] >= least)


def _apart(found: DataFrame) -> DataFrame:
    """Of the passages in ``found`` (document, m) that overlap, those that count.

    Passages are compared only within chains of overlapping ones, so a text
    full of notices takes no longer than its length asks for.
    """
    order = Window.partitionBy("document").orderBy(F.desc("m.before"), "m.last")
    reach = F.max("m.last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("begins", F.coalesce(-F.col("m.before") > reach, F.lit(True)).cast("int"))
    chains = begins.withColumn("chain", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = chains.groupBy("document", "chain").agg(F.sort_array(F.collect_set("m"), asc=False).alias("found"))
    apart = lambda m, other: (m["last"] < -other["before"]) | (other["last"] < -m["before"])
    best = F.aggregate("found", F.slice("found", 1, 0), lambda taken, m: F.when(
        F.forall(taken, lambda other: apart(m, other)), F.concat(taken, F.array(m))).otherwise(taken))
    return ranked.select("document", F.explode(best).alias("m"))


def scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence passages of ``docs``: those that reach ``least`` with a template.

    ``templates`` are the notices and the complete texts unless given.
    Returns a row per passage: doc_id, passage (number of the line it begins
    in), licence, dice and document, which tells texts with the same doc_id or
    none apart. From each start the likest passage is taken. Of those that
    overlap, the one that shares most bigrams with its template counts, then
    the likest, then the template's place in the list. Null and empty texts
    have no passages. Rows with the same doc_id and text count as one.
    """
    # 2 * shared >= least * (m + n) with shared <= min(m, n) bounds shared and n by m.
    low, high = least / (2 - least), (2 - least) / least
    rows, anchors = [], set()
    for k, (name, text) in enumerate(TEMPLATES + complete_texts() if templates is None else templates):
        ordered = word_bigrams(text)
        bigrams = sorted(set(ordered), key=lambda b: (sum(w in COMMON for w in b.split()), -len(b), b))
        needed = math.ceil(len(bigrams) * low - 1e-9)
        rows.append((k, name, needed, int(len(ordered) * high), bigrams, _buckets(bigrams)))
        # A passage lacks too few bigrams to do without all of these, the rarest ones.
        anchors.update(bigrams[:len(bigrams) - needed + 1])
    table = F.broadcast(docs.sparkSession.createDataFrame(  # as long as the list of templates
        rows, "template INT, licence STRING, needed INT, longest INT, bigrams ARRAY<STRING>, buckets ARRAY<ARRAY<STRING>>"))

    text = text_of(docs)
    some = docs.select(_document(docs).alias("document"), text.alias("text"), _pairs(text).alias("pairs")).where(
        F.arrays_overlap("pairs", F.split(F.lit(",".join(sorted(anchors))), ",")))
    likely = some.join(table, (F.size("pairs") >= F.col("needed")) & (F.size(F.array_intersect("pairs", "bigrams")) >= F.col("needed")))
    line_of_word = F.flatten(F.transform(F.split("text", "\n", -1), lambda line, i: F.transform(_words(line), lambda w: i + 1)))
    # Out of a generator, both are worked out once, however often they are used.
    found = likely.select("document", F.explode(F.array(F.struct(
        _passages(least).alias("passages"), line_of_word.alias("lines")))).alias("found"))
    names = ["shared", "dice", "place", "before", "last", "licence"]
    with_line = F.transform("found.passages", lambda m: F.struct(
        *[m[name].alias(name) for name in names], F.get("found.lines", -m["before"]).alias("line")))
    placed = found.select("document", with_line.alias("passages")).select("document", F.explode("passages").alias("m"))
    return _apart(placed).select("document.doc_id", F.col("m.line").alias("passage"), "m.licence", "m.dice", "document")


def _document(docs: DataFrame) -> Column:
    """What tells documents apart whose ids are missing or shared."""
    return F.struct(docs["doc_id"].alias("doc_id"), F.xxhash64(text_of(docs)).alias("text_hash"))


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its licences: doc_id, licences (sorted names joined
    by commas, empty if none), n_passages and best_dice (null if none)."""
    docs = corpus_table(spark, root, "documents")
    found = kept(scan(docs).groupBy("document").agg(
        F.array_join(F.sort_array(F.collect_set("licence")), ",").alias("licences"),
        F.count(F.lit(1)).alias("n_passages"), F.max("dice").alias("best_dice")), "licences")
    # A struct is never null, so rows without an id find their licences, too.
    return docs.select("doc_id", _document(docs).alias("document")).join(found, "document", "left").select(
        "doc_id", F.coalesce("licences", F.lit("")).alias("licences"),
        F.coalesce("n_passages", F.lit(0)).alias("n_passages"), "best_dice")
