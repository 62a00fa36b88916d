"""Repair of conversations whose turns don't alternate as they should.

A sound conversation may start with a system turn; after that, user and
assistant take turns and the assistant has the last word. A repair keeps,
deletes or inserts turns or gives them another role, at the least cost. Its
audit is the string of these edits: D, I, K and R.

A cost table is filled from a conversation's end. Of each place in it, only
the edits of cheapest repairs are left, so the places form chains. Ranking
them by their next 1, 2, 4, ... edits takes few steps over all places of many
conversations at once. The ranks tell which of the equally cheap repairs has
the least audit, and the doubled pointers made on the way read it off.

The turns of a conversation pass through one task in order, one by one. What
it keeps of each is a few numbers, never the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.common import kept

SPACES = " \t\n\x0b\x0c\r"
TOGETHER = 20_000  # turns whose audits are looked for at once, unless one conversation has more

DELETE, INSERT, KEEP, REROLE = b"DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED = 1  # for each truncated turn that stays
INFINITE = float("inf")

# What a conversation awaits: nothing (it becomes empty), the system turn, the
# first user turn, an assistant turn, or a user turn or the end. For each, the
# role that comes next and what is awaited after it.
AWAITS = [(None, 0), ("s", 2), ("u", 3), ("a", 4), ("u", 3)]
STARTS, ENDS = (0, 1, 2), (0, 4)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

REPORT = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
          "audit STRING")


@cache
def _place(after: tuple[float, ...], initial: str | None, fault: str) -> tuple[tuple[float, ...], tuple[tuple[int, int, int], ...]]:
    """Costs of all states before a turn, given those ``after`` it, and their
    best edits: letter, turns used and next state. At the end, ``initial`` is None.
    """
    edits: list[list[tuple[float, int, int, int]]] = [[] for _ in AWAITS]
    for state, (role, following) in enumerate(AWAITS):
        if initial is None:
            edits[state].append((0 if state in ENDS else INFINITE, 0, 0, state))
            continue
        edits[state].append((COST[DELETE] + after[state], DELETE, 1, state))
        if fault not in ("blank", "duplicate"):
            stays = after[following] + (TRUNCATED if fault == "truncated" else 0)
            if initial == role:
                edits[state].append((COST[KEEP] + stays, KEEP, 1, following))
            if role in ROLES:
                edits[state].append((COST[REROLE] + stays, REROLE, 1, following))
    costs = [min(e)[0] for e in edits]
    inserted = [state for state, (role, _) in enumerate(AWAITS) if role in ROLES]
    for _ in AWAITS:  # insertions can follow each other
        for state in inserted:
            costs[state] = min(costs[state], COST[INSERT] + costs[AWAITS[state][1]])
    for state in inserted:
        edits[state].append((COST[INSERT] + costs[AWAITS[state][1]], INSERT, 0, AWAITS[state][1]))
    return tuple(costs), tuple(min(e)[1:] for e in edits)


def _chains(turns: list[tuple[str, str]]) -> tuple[np.ndarray, list[float]]:
    """The best edit of each state before each turn and at the end, and the
    costs of the states at the start."""
    costs, edits = _place((), None, "")
    chains, spent = [edits], 0
    for initial, fault in reversed(turns):
        costs, edits = _place(costs, initial, fault)
        chains.append(edits)
        least = min(costs)  # only differences matter, and few of them occur
        costs, spent = tuple(c - least for c in costs), spent + least
    return np.array(chains[::-1], np.int32), [c + spent for c in costs]


def least_audits(conversations: list[list[tuple[str, str]]]) -> list[tuple[int, str]]:
    """Cost and audit of the cheapest repair of each conversation, given the
    role initials and faults of its turns. Ties go to the least audit."""
    found = [_chains(turns) for turns in conversations]
    chains = np.concatenate([c for c, _ in found])
    states = len(AWAITS)
    first = np.cumsum([0] + [len(c) for c, _ in found[:-1]]) * states
    letter = chains[:, :, 0].ravel()
    place = np.arange(len(chains))[:, None] + chains[:, :, 1]
    pointers = [(place * states + chains[:, :, 2]).ravel()]

    rank = letter
    while (letter[pointers[-1]] > 0).any():
        behind = pointers[-1]
        _, rank = np.unique(rank.astype(np.int64) * (int(rank.max()) + 1) + rank[behind], return_inverse=True)
        pointers.append(behind[behind])
    starts = np.array([min((costs[s], rank[at + s], at + s) for s in STARTS)[2] for at, (_, costs) in zip(first, found)])

    node, length = starts.copy(), np.zeros(len(starts), np.int64)
    for k in range(len(pointers) - 1, -1, -1):  # how far the end is
        further = letter[pointers[k][node]] > 0
        node, length = np.where(further, pointers[k][node], node), length + (further << k)
    length += letter[node] > 0
    node, borders = np.repeat(starts, length), np.cumsum(length)
    step = np.arange(len(node)) - np.repeat(borders - length, length)
    for k, pointer in enumerate(pointers):
        node = np.where(step >> k & 1, pointer[node], node)
    audits = letter[node].astype(np.uint8).tobytes().decode()
    costs = [int(costs[s - at]) for s, at, (_, costs) in zip(starts, first, found)]
    return [(cost, audits[end - n:end]) for cost, end, n in zip(costs, borders.tolist(), length.tolist())]


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*[c.to_pylist() for c in batch.slice(at, 1000).columns])


def _batches(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    names, types = zip(*[c.split() for c in schema.split(", ")])
    types = [{"BIGINT": pa.int64(), "STRING": pa.string()}[t] for t in types]
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], list(names))
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], list(names))


def _examined(rows: Iterator[tuple]) -> tuple[list[tuple[str, str]], tuple[int, ...]]:
    """Role initials and faults of a conversation's turns, and its counts."""
    turns, seen = [], set()
    lowest = highest = None
    numbers = 0
    for _, is_turn, turn, role, text in rows:
        if not is_turn:
            continue
        if turn is not None and turn != highest:
            lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        said, key = text.rstrip(SPACES), xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add(key)
        turns.append((role[:1], fault))
    faults = [fault for _, fault in turns]
    return turns, (
        highest - lowest + 1 - numbers if numbers else 0,
        *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
        sum(a + b not in LEGAL for (a, _), (b, _) in zip(turns, turns[1:])),
    )


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    held, size = [], 0
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        held.append((conv_id, *_examined(rows)))
        size += len(held[-1][1])
        if size >= TOGETHER:
            yield from _audited(held)
            held, size = [], 0
    yield from _audited(held)


def _audited(held: list[tuple]) -> Iterator[tuple]:
    audits = least_audits([turns for _, turns, _ in held]) if held else []
    for (conv_id, _, counts), audit in zip(held, audits):
        yield conv_id, *counts, *audit


def _turns(conversations: DataFrame) -> DataFrame:
    text = lambda c: F.coalesce(conversations[c].cast("string"), F.lit(" "))
    return conversations.select(conversations["conv_id"].cast("long").alias("conv_id"), conversations["turn"].cast("long").alias("turn"),
                                text("role").alias("role"), text("text").alias("text"))


def repair_reports(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cost and audit of the cheapest repair of every conversation.

    ``conversations`` has a row per turn: conv_id, turn, role and text. Turns
    without a number come first; those of equal number are ordered by role
    and text. A null role or text is one space. Blank turns and those said
    before have to go. ``ids`` (conv_id) may name conversations that have no
    turns left; they get zeros and an empty audit. A null conv_id is a
    conversation like others, and other columns are ignored.
    """
    rows = _turns(conversations).select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "text")
    if ids is not None:
        rows = rows.unionByName(ids.select(ids["conv_id"].cast("long").alias("conv_id")).distinct()
                                .withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return _in_order(rows).mapInArrow(lambda batches: _batches(_reports(batches), REPORT), REPORT)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of one conversation after its repair. The
    first row has the audit, the others have the turns in order."""
    audit = next(rows)[-1]
    state = None
    for edit in audit.encode():
        role = text = None
        if edit != INSERT:
            *_, role, text, _ = next(rows)
        if edit == DELETE:
            continue
        if state is None:
            state = 1 if edit == KEEP and role[:1] == "s" else 2
        initial, state = AWAITS[state]
        yield role if edit == KEEP else ROLES[initial], text or ""


def repaired_conversations(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of ``conversations`` after the repairs in ``reports``:
    conv_id, place (from 0), role and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *turn) for conv_id, rows in groupby(_rows(batches), itemgetter(0))
                for place, turn in enumerate(_repaired(rows)))
        return _batches(rows, schema, 1000)

    schema = "conv_id BIGINT, place BIGINT, role STRING, text STRING"
    return _with_audits(conversations, reports).mapInArrow(run, schema)


def repaired_digests(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation (conv_id, repaired_sha256), its
    turns written as ``role:text`` and joined by line feeds."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for place, (role, text) in enumerate(_repaired(rows)):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    schema = "conv_id BIGINT, repaired_sha256 STRING"
    return _with_audits(conversations, reports).mapInArrow(lambda batches: _batches(digests(batches), schema), schema)


def _with_audits(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """Turns in order, each conversation's audit in a row before them."""
    rows = _turns(conversations).withColumn("is_turn", F.lit(True)).unionByName(
        reports.select("conv_id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return _in_order(rows.select("conv_id", "is_turn", "turn", "role", "text", "audit"), "is_turn")


def repaired(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The report on every conversation with the digest of its repaired turns."""
    reports = kept(repair_reports(conversations, ids), "conversation-repairs")
    digests = repaired_digests(conversations, reports)
    same = reports["conv_id"].eqNullSafe(digests["conv_id"])
    return reports.join(digests, same).select(reports["*"], "repaired_sha256")
