"""Extraction, scans, quality, mixing, packing and search on small rows."""

import random
import re
import textwrap
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import html_text, licences, mixing, packing, personal_data, quality, vector_search
from tests.llm.rows import documents

LONG = "The cat is on the mat and it was a very long day for the cat, as it had to be there in the rain with the dog."


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (f"<html><head><title>T</title><script>if (a<b) x</script></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='cookie-notice'>{LONG}</div><article><h1>Head &amp; line</h1><p>{LONG}<br><p>Yes."
            f"<section id=comments><p>{LONG}</p></section></article><footer>{LONG}</footer>")
    assert html_text.main_text(page) == f"Head & line\n\n{LONG}\n\nYes."
    assert html_text.main_text(f"<div><h2>Title</h2><p>{LONG}</p><p><a href=x>more</a></p></div>") == f"Title\n\n{LONG}"
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", page)], "page_id INT, url STRING, html STRING")
    assert [r.n_chars for r in html_text.extract(rows).orderBy("page_id").collect()][:2] == [0, 0]


def test_a_story_beside_an_article_card_is_kept():
    page = f"<div><h1>Story</h1><p>{LONG}</p></div><article><h3>Next</h3><p>A card.</p></article>"
    assert html_text.main_text(page).startswith(f"Story\n\n{LONG}")
    codes = " ".join(f"x{i}" for i in range(30))
    assert html_text.main_text(f"<article><p>{codes}</p></article><div><p>{codes}</p></div><article><p>{LONG}</p></article>") == f"{codes}\n\n{LONG}"


def test_names_of_layout_containers_lose_no_article():
    for start in ("<div class='content-sidebar-wrap'><article>", "<div class='has-sidebar'>", "<article class='post no-comments'>",
                  "<div class='sidebar'><main>", "<div id=share><div>"):
        assert html_text.main_text(f"<body>{start}<h1>Head</h1><p>{LONG}</p>") == f"Head\n\n{LONG}", start


def test_untidy_pages_keep_their_article():
    text = html_text.main_text
    assert text(f"<article class='post category-social tag-search'><p>{LONG}</p></article><div class=footer-text>{LONG}</div>") == LONG
    assert text(f"<form action=x><div><p>{LONG}</p><button>Send</button></div></form>") == LONG
    assert text(f"<p>{LONG}</p><form><p>{LONG} Subscribe.</p></form>") == LONG
    assert text(f"<div><a name=top><p>{LONG}</p></div>") == LONG
    assert text(f"<p>If a < b, {LONG}</p><p>{LONG}</p>") == f"If a < b, {LONG}\n\n{LONG}"
    assert text(f"<p class=\"a\"\">{LONG}</p>") == LONG
    assert text(f"<script src=https://x.org/a/>{LONG}</script><p>{LONG}</p>") == LONG
    assert text(f"<article><p>{LONG}</p><ul><li><a href=x>One</a><li>Two</ul><p>{LONG}</p></article>") == f"{LONG}\n\nOne\n\nTwo\n\n{LONG}"
    lines = ["The wind is low,", "the night is long,", "and no one knows", "the end of it,"] * 3
    assert text("".join(f"<div>{line}</div>" for line in lines)) == "\n\n".join(lines)


def test_text_in_a_language_without_known_stop_words_is_kept():
    text = "Вчера вечером жители города собрались на площади, чтобы обсудить новый проект парка. " * 3
    page = f"<div><h1>Парк</h1><p>{text}</p></div><div><a href=x>{text}</a></div>"
    assert html_text.main_text(page) == f"Парк\n\n{text.strip()}"
    assert html_text.main_text(f"<div class=cookies>{LONG}</div>{page}") == f"Парк\n\n{text.strip()}"


def _base_spans(text):
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, valid) in enumerate(kinds) for m in re.finditer(p, text) if valid(m))


def test_personal_data_equals_plain_patterns():
    rnd = random.Random(5)
    for _ in range(20000):  # made-up text of the characters that matter
        text = "".join(rnd.choice("0123456789012345678901234567.. --@@++aB()_%x:/é") for _ in range(rnd.randint(0, 40)))
        assert [s for s in personal_data.find(text) if s[1] < 4] == _base_spans(text), text
    kinds = [personal_data.KINDS[k] for _, k, _ in personal_data.find("see ftp://joe:pw@host.org, account no. 12345678")]
    assert "login" in kinds and "account" in kinds


def test_account_numbers_are_found_in_any_case():
    for cue in ("account no. ", "Account No. ", "Account Number: ", "Konto Nr. ", "Passport No: X", "\u0130stanbul, ACCOUNT NO. "):
        text = f"{cue}12345678"  # made-up number
        assert [(personal_data.KINDS[k], text[s:e][-8:]) for s, k, e in personal_data.find(text)] == [("account", "12345678")], cue


def test_licence_notices_are_found(spark):
    found = licences.scan(documents(spark, [None, "", "x", "A text of some more words\nReleased under the  MIT license\nmore of it", "of the work of the day"]))
    assert [(r.doc_id, r.passage, r.licence) for r in found.collect()] == [(3, 2, "MIT")]


def test_licences_are_found_across_lines_and_inside_paragraphs(spark):
    texts = dict(licences.complete_texts())
    notices = {name: text for name, text in licences.TEMPLATES if text.startswith("This program is free")}
    around = "Some words about the work of the day, for all who are there.\n" * 9
    docs = [
        "Copyright (c) 2020 A. Writer\n\n" + texts["MIT"],
        around + textwrap.fill(notices["GPL-3.0"], 75) + "\n" + around,
        "This project is released under the MIT License, see the LICENSE file.",
        around + texts["GPL-3.0"] + around, around + texts["AGPL-3.0"],
        "Released under the MIT License. " * 2 + around + "It is licensed under CC\nBY-SA 4.0.",
    ]
    found = sorted((r.doc_id, r.passage, r.licence) for r in licences.scan(documents(spark, docs)).collect())
    assert found[1:3] == [(1, 10, "GPL-3.0"), (2, 1, "MIT")]
    assert [(i, name) for i, _, name in found] == [
        (0, "MIT"), (1, "GPL-3.0"), (2, "MIT"), (3, "GPL-3.0"), (4, "AGPL-3.0"), (5, "MIT"), (5, "MIT"), (5, "CC-BY-SA-4.0")]


def test_quality_learns_rules_and_scores_odd_texts(spark):
    good, bad = [f"the day {i} is in a good text and it has words of sense" for i in range(60)], ["a$$ b%% c## d&&"] * 60
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.range(120).select(F.col("id").alias("doc_id"), (F.col("id") < 60).cast("int").alias("quality"))
    rows = {r.doc_id: r for r in quality.scored(docs, labels).collect()}
    assert len(rows) == 122 and all(0 <= r.score <= 1 for r in rows.values())
    assert all(rows[i].predicted == (i < 60) for i in range(120) if rows[i].held_out)
    assert rows[3].held_out == (zlib.crc32(b"3") % 5 == 0)
    assert {r.score for r in quality.scored(docs, labels.where("false")).collect()} == {1.0}


def test_mix_gives_siblings_the_shortage_first(spark):
    rows = [(i, "x", "en" if i % 2 else "de", "big" if i < 900 else "small", None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    mixed = mixing.mix(docs, F.lit("all"), F.lit(10), 6000.0, weights={"all/en": 3.0})
    got = {r.mix_path: r.n for r in mixed.groupBy("mix_path").agg(F.sum("mix_tokens").alias("n")).collect()}
    # English is worth 4500 of 6000 tokens; its small source supplies 500, its big one the rest.
    assert got == {"all/en/small": 500, "all/en/big": 4000, "all/de/small": 500, "all/de/big": 1000}
    assert mixed.count() == mixed.select("doc_id").distinct().count()
    assert mixing.mix(docs.where("false"), F.lit("all"), F.lit(1), None).count() == 0


def test_packing_is_gapless_and_keeps_every_token(spark):
    texts = [None, "", "Don't <|endoftext|> stop\x1cnow", "é İ ß " * 900, *[f"word{i} " * (i % 90) for i in range(300)]]
    rows = packing.pack(documents(spark, texts), packing.vocabulary_path(), capacity=512).toPandas()
    plain = Tokenizer.from_file(packing.vocabulary_path())
    for doc_id, part in rows.sort_values("piece").groupby("doc_id"):
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert part.length.sum() == len(ids)
        assert all(zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) == c for s, n, c in zip(part.start, part.length, part.ids_crc32))
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 512
    assert rows.sequence_id.nunique() <= 1 + -(-rows.length.sum() // 512)


def test_search_equals_brute_force(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(400, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [None] * 12), (402, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = vector_search.top_k(vectors, F.col("vec_id") % 100 == 0, shard=90, query_block=2).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * x).astype(int)
    want = [(q, k + 1, i, -s) for q in range(0, 400, 100)
            for k, (s, i) in enumerate(sorted((-int(whole[i] @ whole[q]), i) for i in range(400) if i != q)[:10])]
    assert [tuple(r) for r in got] == want


def _likest(words, template):
    """The best Dice coefficient of any passage of ``words``, by trying them all."""
    pairs = list(zip(words, words[1:]))
    return max((2 * len(template & set(pairs[i:j])) / (len(template) + len(set(pairs[i:j])))
                for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1)), default=0)


def test_licence_passages_equal_a_scan_of_all_passages(spark):
    rnd = random.Random(6)
    template = " ".join(rnd.choices("abcdefgh", k=150))  # a long template with repeated bigrams
    bigrams = {tuple(b.split()) for b in licences.word_bigrams(template)}
    texts = []
    for _ in range(40):
        noise = rnd.choice([0, 0.05, 0.1, 0.2, 0.4])
        words = [w if rnd.random() > noise else rnd.choice("xyz") for w in template.split()]
        texts.append(" ".join(rnd.choices("abxyz", k=rnd.randrange(30)) + words[rnd.randrange(30):] + rnd.choices("abxyz", k=9)))
    found = {r.doc_id: r.dice for r in licences.scan(documents(spark, texts), [("own", template)]).groupBy("doc_id").agg(F.max("dice").alias("dice")).collect()}
    want = {i: _likest(t.split(), bigrams) for i, t in enumerate(texts)}
    assert {i for i, dice in want.items() if dice >= 0.8} == set(found) and 5 < len(found) < 40
    assert all(0.8 <= found[i] <= want[i] + 1e-12 for i in found)  # one that shares more may be a little less like it


def test_a_long_text_full_of_notices_takes_seconds(spark):
    notice = next(t for n, t in licences.TEMPLATES if n == "Apache-2.0" and "except" in t)
    text = (notice + " Some words.\n") * 7000  # 1 MB
    begun = time.monotonic()
    assert licences.scan(documents(spark, [text])).count() == 7000
    assert time.monotonic() - begun < 60


def test_licences_stay_with_their_text_where_ids_are_shared(spark, tmp_path):
    rows = documents(spark, ["Released under the MIT License.", "Nothing.", "Licensed under CC BY 4.0."])
    rows.selectExpr("nullif(doc_id DIV 2, 1) AS doc_id", "* EXCEPT (doc_id)").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id or -1, r.licences) for r in licences.licence_report(spark, str(tmp_path)).collect()) == [
        (-1, ""), (-1, "CC-BY-4.0"), (-1, "MIT")]


def test_extra_columns_pass_through_a_mix(spark):
    docs = documents(spark, ["some words of text"] * 40 + [None, ""]).selectExpr("*", "'own' AS epochs", "7 AS mix_tokens", "1 AS n", "2 AS path")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {(r.epochs, r.mix_tokens) for r in mixed.collect()} == {("own", 7)}
