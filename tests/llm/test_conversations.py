"""Repairs equal those of a search through all edits."""

import hashlib
import heapq
import random
import re

from logloom.llm import conversations

ROWS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, audit STRING, is_turn INT"


def cheapest(turns):
    """Cost, audit and repaired turns of the least repair, by best-first search."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:], roles == "s") in done:
            continue
        done.add((at, roles[-1:], roles == "s"))
        steps = [("I", 0, r, "", 2) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append(("D", 1, None, "", 3))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [("K", 1, role, text, extra), *[("R", 1, r, text, 2 + extra) for r in ("user", "assistant")]]
        for letter, used, role, text, price in steps:
            after = roles if role is None else roles + (role[:1] or " ")
            if re.fullmatch("s?(ua)*u?", after):
                kept = lines if role is None else (*lines, f"{role}:{text}")
                heapq.heappush(queue, (cost + price, audit + letter, at + used, after, kept))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] or " " for r, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, text = cheapest(turns)
    counts = [sum(f == fault for _, _, f in turns) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_an_exhaustive_search(spark, monkeypatch):
    rnd, rows = random.Random(4), []
    for conv_id in range(400):  # made-up turns of few kinds, so that faults and ties are common
        for _ in range(rnd.randrange(1, 12)):
            rows.append((conv_id, rnd.choice([None, *range(8)]), rnd.choice(["user", "assistant", "system", "tool", "", None]),
                         rnd.choice(["Yes.", "No!", "Cut", "", " ", None, "Why?  ", "So ."]), "x", 0))
    table = spark.createDataFrame([*rows, *rows[:50]], ROWS)
    monkeypatch.setattr(conversations, "TOGETHER", 300)
    ids = spark.createDataFrame([(i,) for i in [*range(402), 401, None]], "conv_id BIGINT")
    found = {r[0]: tuple(r)[1:] for r in conversations.repaired(table, ids).collect()}
    assert len(found) == 403
    space = lambda v: " " if v is None else v
    for conv_id in found:
        mine = [(t, space(r), space(x)) for c, t, r, x, *_ in [*rows, *rows[:50]] if c == conv_id]
        assert found[conv_id] == expected(mine), mine


def test_long_and_empty_conversations(spark):
    turns = [("u", ""), ("a", "")] * 100_000
    assert conversations.least_audits([turns, [], turns[1:], [("s", "")]]) == [
        (0, "K" * 200_000), (0, ""), (2, "I" + "K" * 199_999), (3, "D")]
    rows = [(None, 1, "user", "word " * 300_000 + ".", None, None), (None, 2, "assistant", "Yes.", None, None)]
    table = spark.createDataFrame(rows, ROWS)
    reports = conversations.repair_reports(table)
    assert [tuple(r) for r in reports.collect()] == [(None, 0, 0, 0, 0, 0, 0, "KK")]
    assert [r.role for r in conversations.repaired_conversations(table, reports).orderBy("place").collect()] == ["user", "assistant"]
    assert conversations.repaired(table.limit(0)).count() == 0
