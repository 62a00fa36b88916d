"""Main text of web pages by two-pass block rules.

A page is cut into blocks at the tags that start a new line. The first pass
decides each block by its share of stop words, its length and its share of
linked text. Short blocks such as headings and one-word paragraphs often
can't be decided that way; in the second pass they take the label of the
nearest decided block; <article> and <main> are a hint there. Containers that never hold the article (navigation,
forms and the like) are left out before that. Those only named like adverts,
comments or sidebars count where the rest of the page has no text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import corpus_table
from logloom.llm.quality import COMMON

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<(?=[a-zA-Z/!?])([/!?]?)([a-zA-Z][a-zA-Z0-9:-]*+)?"
    # Attributes, with values in quotes only after an equals sign: other quotes are strays.
    r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
# Elements whose content is no text of the page.
_RAW = frozenset(["script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "math", "xmp"])
_DROPPED = frozenset(["nav", "aside", "footer", "button", "select", "datalist", "dialog", "menu", "head"])
_CONTAINERS = _DROPPED | frozenset(
    ["body", "div", "form", "fieldset", "section", "article", "main", "header", "ul", "ol", "dl", "table", "figure", "blockquote", "details"])
_BREAKS = _CONTAINERS | frozenset(
    ["p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "caption", "figcaption", "pre", "hr", "address",
     "center", "summary", "legend", "tbody", "thead", "tfoot", "html"])
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Words in class, id and role that mark containers beside the article.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget related recommended "
    "footer cookie cookies consent gdpr notice alert newsletter subscribe subscription signup login share sharing social "
    "comment comments commentlist discussion respond reply replies disqus complementary contentinfo search toolbar".split())
# Words that make such a name one of the page's layout, as in "has-sidebar" or "content-sidebar-wrap".
_LAYOUT = frozenset("has no with without wrap wrapper layout content main page site".split())
_WORD = re.compile(r"[a-z]+")
_LINK = re.compile(r"\bhref\s*=", re.I)
_CLOSED = re.compile(r"(?:^|[\s\"'])/$")  # a slash that ends the tag and no unquoted value

LONG_WORDS = 25  # a block of so many words can be decided by its stop words
STOP_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Block:
    in_article: bool
    beside: bool = False  # in a container named like those beside the article
    in_form: bool = False
    is_item: bool = False  # of a list
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""


def blocks(page: str) -> list[Block]:
    """The text blocks of ``page`` outside of dropped containers, in order."""
    found, stack = [Block(False)], []  # of (name, dropped, in article, beside, in form)
    links, at, end = 0, 0, len(page)

    def add(raw: str) -> None:
        if raw and not (stack and stack[-1][1]):
            found[-1].parts.append(raw)
            if links:
                found[-1].linked.append(raw)

    while at < end:
        m = _TAG.search(page, at)
        if not m:
            add(page[at:])
            break
        add(page[at:m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name or m[1] in ("!", "?"):
            continue
        if name == "a":
            links = int(not m[1] and bool(_LINK.search(m[3])))
        elif name in _RAW and not m[1]:
            if not _CLOSED.search(m[3]):
                close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = close.end() if close else end if name != "title" else at
        elif name == "br" or name in ("td", "th", "img", "input"):
            add(" ")
        elif name in _BREAKS:
            if name in _CONTAINERS:
                links = 0
                if m[1]:
                    for depth in range(len(stack) - 1, -1, -1):
                        if stack[depth][0] == name:
                            del stack[depth:]
                            break
                elif not _CLOSED.search(m[3]):
                    _, dropped, in_article, beside, in_form = stack[-1] if stack else ("", False, False, False, False)
                    dropped |= name in _DROPPED or name == "header" and not in_article or bool(_HIDDEN.search(m[3]))
                    article = name in ("article", "main")
                    names = [n for g in _NAMED.findall(m[3]) for n in "".join(g).lower().split()]
                    words = [{n} if article else set(_WORD.findall(n)) for n in names]  # an article's topics are no sign
                    named = name != "body" and any(n & _BESIDE and not n & _LAYOUT for n in words)
                    # An article isn't beside itself, whatever the containers around it are called.
                    beside = named or beside and (in_article or not article)
                    in_form = not article and (in_form or name == "form")
                    stack.append((name, dropped, in_article or article, beside, in_form))
            found.append(Block(*stack[-1][2:], name == "li" and not m[1]) if stack else Block(False))
    out = []
    for b in found:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
        if b.text:
            out.append(b)
    return out


def decide(block: Block, known: bool = True) -> bool | None:
    """First pass: True for text, False for what surrounds it, None if unsure.

    Stop words don't count unless the language is ``known``.
    """
    linked = len(" ".join(html.unescape("".join(block.linked)).split()))
    words = block.text.lower().split()
    if linked > LINK_SHARE * len(block.text):
        return None if block.in_article and block.is_item else False  # articles list links, too
    if len(words) < LONG_WORDS:
        return None
    if not known or sum(w.strip(".,;:!?") in COMMON for w in words) >= STOP_SHARE * len(words):
        return True
    return None if block.in_article else False  # tables of an article have few stop words, too


def main_text(page: str) -> str:
    """The article of ``page``: blocks joined by an empty line, "" if none."""
    every = blocks(page)
    inner = [b for b in every if not b.beside]
    outside = [b for b in inner if not b.in_form]
    # By stop words, unless no block has enough of them: the language is unknown
    # then. Forms count if there's no other text, as they may hold the whole page,
    # and containers named like those beside the article come last.
    for found, known in ((f, known) for f in (outside, inner, every) for known in (True, False)):
        labels = [decide(b, known) for b in found]
        if True in labels:
            break
    else:  # short lines, such as a poem's, are text if together they are long enough
        found = outside if any(decide(b) is None for b in outside) else inner
        labels = [decide(b) for b in found]
        if sum(len(b.text.split()) for b, label in zip(found, labels) if label is None) >= LONG_WORDS:
            labels = [label is None for label in labels]
    # Second pass: distance to, and label of, the nearest decided block on either
    # side. Blocks in and outside of <article> and <main> don't decide each other.
    near: list[list[tuple[int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[bool, int] = {}
        for i in order:
            side = found[i].in_article
            if labels[i] is not None:
                last[side] = i
            elif side in last:
                near[i].append((abs(i - last[side]), not labels[last[side]]))
    text = [b.text for b, label, sides in zip(found, labels, near)
            if (label if label is not None else not min(sides)[1] if sides else b.in_article)]
    return "\n\n".join(text)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        text = [main_text(p) for p in batch.pop("html")]
        yield batch.assign(text=text, n_chars=[len(t) for t in text])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id,
    url, text and n_chars. A null or empty page has the empty text."""
    return pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
                        F.coalesce(pages["html"].cast("string"), F.lit("")).alias("html")).mapInPandas(
        _extract, "page_id BIGINT, url STRING, text STRING, n_chars BIGINT")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract(corpus_table(spark, root, "pages"))
