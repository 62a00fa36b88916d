"""Text helpers for staging rows: name casing, whitespace trimming, padding,
duration text and the Chinese duration units."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing spaces, tabs, carriage returns and line feeds.
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Chinese duration units: day, hour, minute, second.
DAY, HOUR, MINUTE, SECOND = "天", "时", "分", "秒"


def camel_case(name: str) -> str:
    """snake_case -> lowerCamelCase (row_no -> rowNo)."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake_case(name: str) -> str:
    """lowerCamelCase -> snake_case (rowNo -> row_no)."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def trim_edges(c: Column) -> Column:
    """Remove edge spaces, tabs, CR and LF; inner characters stay."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer text is kept whole, '' stays ''."""
    return F.when((F.length(c) >= width) | (c == ""), c).otherwise(F.lpad(c, width, fill))


def replace_once(text: Column, old: str, new: str, last: bool = False) -> Column:
    """Replace the first (or ``last``) occurrence of ``old``; a text without
    it stays as it is."""
    found = F.instr(F.reverse(text), old[::-1]) if last else F.instr(text, old)
    before = F.length(text) - found - F.lit(len(old) - 1) if last else found - 1
    changed = F.concat(F.substr(text, F.lit(1), before), F.lit(new), F.substr(text, before + F.lit(len(old) + 1)))
    return F.when(found > 0, changed).otherwise(text)


def duration_units_text(seconds: Column) -> Column:
    """Non-zero units only, as <d>天<h>时<m>分<s>秒; '' for zero."""
    d = F.floor(seconds / 86400)
    h = F.floor(seconds % 86400 / 3600)
    m = F.floor(seconds % 3600 / 60)
    s = seconds % 60
    return F.concat_ws(
        "",
        F.when(d > 0, F.concat(d.cast("string"), F.lit(DAY))),
        F.when(h > 0, F.concat(h.cast("string"), F.lit(HOUR))),
        F.when(m > 0, F.concat(m.cast("string"), F.lit(MINUTE))),
        F.when(s > 0, F.concat(s.cast("string"), F.lit(SECOND))),
    )


def duration_clock(seconds: Column) -> Column:
    """'<d>, HH:mm:ss'."""
    d = F.floor(seconds / 86400)
    h = F.floor(seconds % 86400 / 3600)
    m = F.floor(seconds % 3600 / 60)
    s = seconds % 60
    return F.format_string("%d, %02d:%02d:%02d", d.cast("long"), h.cast("long"), m.cast("long"), s.cast("long"))
