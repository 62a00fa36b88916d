"""Resolution of date and number macros in partition predicates.

``#{now(),F}`` is the as-of day formatted with date pattern ``F``;
``#{now(),F,op,n}`` first shifts it by ``n`` days (``op`` is + or -);
``#{v,F,op,n}`` applies ``+ - * /`` with ``n`` to the number ``v`` and
formats the result with decimal pattern ``F`` (such as ``#0.00``), rounding
half-even. The resolved predicate holds only literals, so Spark can prune
partitions by it before any file is read.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

MACRO = re.compile(r"#\{([^}]*)\}")

# Date pattern letters (Java style) and their strftime equivalents.
DATE_TOKENS = [("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S")]


def format_date(day: dt.date | dt.datetime, pattern: str) -> str:
    out = pattern
    for token, code in DATE_TOKENS:
        out = out.replace(token, code)
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    return day.strftime(out)


def format_decimal(value: Decimal, pattern: str) -> str:
    places = len(pattern.split(".", 1)[1]) if "." in pattern else 0
    q = Decimal(1).scaleb(-places)
    return str(value.quantize(q, rounding=ROUND_HALF_EVEN))


def _apply(value: Decimal, op: str, n: Decimal) -> Decimal:
    if op == "+":
        return value + n
    if op == "-":
        return value - n
    if op == "*":
        return value * n
    if op == "/":
        return value / n
    raise ValueError(f"unknown operator {op!r}")


def resolve_macro(body: str, as_of: dt.date) -> tuple[str, bool]:
    """Resolve one macro body; returns (text, is_number)."""
    parts = [p.strip() for p in body.split(",")]
    head, fmt = parts[0], parts[1] if len(parts) > 1 else "yyyy-MM-dd"
    op, n = (parts[2], parts[3]) if len(parts) >= 4 else (None, None)
    if head.lower() == "now()":
        day = as_of
        if op is not None:
            shift = dt.timedelta(days=int(n))
            day = day + shift if op == "+" else day - shift
        return format_date(day, fmt), False
    value = Decimal(head)
    if op is not None:
        value = _apply(value, op, Decimal(n))
    return format_decimal(value, fmt), True


def resolve_predicate(predicate: str, as_of: dt.date) -> str:
    """Replace every macro by a literal. A date becomes a quoted string
    unless it already stands inside quotes; a number stays a bare number.
    A predicate without macros is returned unchanged."""
    out, last = [], 0
    for m in MACRO.finditer(predicate):
        text, is_number = resolve_macro(m.group(1), as_of)
        before = predicate[: m.start()]
        quoted = before.count("'") % 2 == 1
        if not is_number and not quoted:
            text = "'" + text + "'"
        out.append(predicate[last: m.start()])
        out.append(text)
        last = m.end()
    out.append(predicate[last:])
    return "".join(out)
