"""Personal data by anchor expansion.

An Aho-Corasick automaton finds the places that personal data can't do
without: at-signs, plus signs, digits, address schemes and words such as
"account". From each anchor, a small parser for its kind expands to both
sides and checks what it finds. Text without anchors is read once and never
looked at again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from logloom.llm.common import corpus_table, text_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
# Words that announce an account or identity number, in four languages.
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "ausweis", "cuenta", "pasaporte", "compte", "passeport")
SCHEMES = ("://",)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*$")
_ACCOUNT = re.compile(r"(?: ?(?i:no|nr|number|nummer|id)\b)?[.:#= ]{1,4}([A-Z]{0,3}[0-9][A-Z0-9]*(?:[ -][A-Z0-9]{2,})*)")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), *((d, "digits") for d in "0123456789"),
                       *((s, "login") for s in SCHEMES), *((c, "account") for c in CUES)]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, place of the kind in KINDS, end) in code points, sorted.

    Matches of one kind never overlap; a candidate that fails its check is
    passed over as a whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    run_end = 0  # of the digits read last

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    # U+0130 is the one letter that gets longer in lower case.
    for last, (anchor, width) in _automaton().iter(text.replace("\u0130", "_").lower()):
        at = last - width + 1
        if anchor == "digits":
            first_of_run, run_end = at != run_end or at == 0, at + 1
            if (first_of_run or at == done["ip"]) and at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups()))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 12 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif anchor == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "login":
            if (m := _LOGIN.match(text, at)) and (s := _SCHEME.search(text, max(done["login"], at - 20), at)):
                take("login", s.start(), m.end())
        elif last + 1 > done["account"] and (m := _ACCOUNT.match(text, last + 1)):
            take("account", m.start(1), m.end(1), 6 <= sum(c.isdigit() for c in m[1]) <= 30)
    return sorted(spans)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            spans = find(text)
            kinds = [kind for _, kind, _ in spans]
            base = _written([s for s in spans if s[1] < len(BASE_KINDS)])
            rows.append((doc_id, *(kinds.count(k) for k in range(len(BASE_KINDS))),
                         hashlib.sha256(base.encode()).hexdigest(), _written(spans)))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])


def scan(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text of ``docs`` (doc_id, text).

    Returns a row per input row: doc_id, the number of e-mail addresses, IP
    addresses, payment cards and phone numbers, the SHA-256 of those spans,
    and all spans as kind:start:end, which adds addresses with a login and
    announced account numbers. Null and empty texts have no spans.
    """
    counts = ", ".join(f"n_{k} BIGINT" for k in BASE_KINDS)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_of(docs).alias("text")).mapInPandas(
        _scan, f"doc_id BIGINT, {counts}, base_sha256 STRING, spans STRING")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document."""
    return scan(corpus_table(spark, root, "documents"))
