"""Staged text rows: typing against a column spec with rejects, cleanup for
joining or export, duration totals, and vertex ids in traversal paths.

Every check is a built-in expression (regex, ``try_cast``,
``try_to_timestamp``), so validation runs inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.records import TIMESTAMP_MS
from logloom.functions.text import camel_case, duration_clock, duration_units_text, pad_left, replace_once, trim_edges

# Words read as Boolean, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

# Accepted date layouts: (shape of the text, parse pattern). Month and day
# may have one digit in the dashed forms.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-M-d HH:mm:ss"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
    (r"^[0-9]{14}\z", "yyyyMMddHHmmss"),
]

DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Replacement:
    """One occurrence of a text to replace, the first or the last."""

    old: str
    new: str
    last: bool = False


@dataclass(frozen=True)
class ColumnSpec:
    """A typed column and where its text comes from: the staged column of the
    same name, the one at ``index`` (from 0), or a ``constant``."""

    name: str
    type: str  # STRING, INTEGER, LONG, DECIMAL, DOUBLE, FLOAT, BOOLEAN, DATE, TIMESTAMP (epoch milliseconds)
    index: int | None = None
    constant: str | None = None
    format: str | None = None  # of a DATE, in digits only, such as yyyy-MM-dd
    replace: Replacement | None = None

    def text(self, rows: DataFrame) -> Column:
        if self.constant is not None:
            text = F.lit(self.constant)
        else:
            text = rows[self.name if self.index is None else rows.columns[self.index]].cast("string")
        if self.replace is None:
            return text
        return replace_once(text, self.replace.old, self.replace.new, self.replace.last)

    def value(self, rows: DataFrame) -> Column:
        return convert(self.text(rows), self.type, self.format)


DEFAULT_SPEC = [
    ColumnSpec("goods_code", "LONG"),
    ColumnSpec("goods_name", "STRING"),
    ColumnSpec("unit_price", "DECIMAL"),
    ColumnSpec("qty", "INTEGER"),
    ColumnSpec("in_stock", "BOOLEAN"),
    ColumnSpec("listed_at", "DATE"),
    ColumnSpec("handle_ms", "LONG"),
]

# What the nightly load takes from the staged rows.
LOAD_SPEC = [
    ColumnSpec("row_no", "LONG", index=0),
    ColumnSpec("source", "STRING", constant="erp"),
    ColumnSpec("goods_name", "STRING", index=3, replace=Replacement("-", "/", last=True)),
    ColumnSpec("unit_price", "DOUBLE", index=4),
    ColumnSpec("qty", "FLOAT", index=5),
    ColumnSpec("listed_at", "DATE", index=7, format="yyyy-MM-dd"),
    ColumnSpec("loaded_at", "TIMESTAMP", constant="1775001600000"),
]


def _instant(text: Column, pattern: str) -> Column:
    """``text`` read as UTC by a date pattern."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def _dated(text: Column, pattern: str) -> Column:
    """``text`` read by ``pattern``, with as many digits as that has letters."""
    shape = "".join(f"[0-9]{{{len(run)}}}" if run[0].isalpha() else re.escape(run)
                    for run in (m[0] for m in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", pattern)))
    return F.when(text.rlike(rf"^{shape}\z"), _instant(text, pattern))


def convert(text: Column, kind: str, pattern: str | None = None) -> Column:
    """Typed value of ``text``, or null when it is not valid for ``kind``."""
    kind = kind.upper()
    if kind == "STRING":
        return text
    if kind in ("INTEGER", "LONG"):
        target = "int" if kind == "INTEGER" else "bigint"
        return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(target))
    if kind == "DECIMAL":
        shape = rf"^-?[0-9]+(\.[0-9]{{1,{DECIMAL_PLACES}}})?\z"
        return F.when(text.rlike(shape), text.try_cast(f"decimal(38,{DECIMAL_PLACES})"))
    if kind in ("DOUBLE", "FLOAT"):
        number = F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.try_cast(kind))
        return F.when(F.abs(number) < float("inf"), number)
    if kind == "TIMESTAMP":
        ms = convert(text, "LONG")
        return F.when(ms.between(*TIMESTAMP_MS), F.timestamp_millis(ms))
    if kind == "BOOLEAN":
        low = F.lower(text)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    if kind == "DATE":
        if pattern is not None:
            return _dated(text, pattern)
        return F.coalesce(*[F.when(text.rlike(shape), _instant(text, layout)) for shape, layout in DATE_LAYOUTS])
    raise ValueError(f"unknown column type {kind}")


def conform(rows: DataFrame, spec: list[ColumnSpec] = DEFAULT_SPEC, key: str = "row_no") -> DataFrame:
    """Typed columns (null when invalid) plus ``bad_columns``, the failing
    columns in spec order. Null fails every type."""
    return rows.select(key, *[c.value(rows).alias(c.name) for c in spec], _failing(rows, spec).alias("bad_columns"))


def _failing(rows: DataFrame, spec: list[ColumnSpec]) -> Column:
    return F.array_compact(F.array(*[F.when(c.value(rows).isNull(), F.lit(c.name)) for c in spec]))


def typed_and_staged(rows: DataFrame, spec: list[ColumnSpec]) -> DataFrame:
    """Every row as typed by ``spec`` (typed) and as it was (staged), with its
    failing columns (bad_columns)."""
    typed = F.struct(*[c.value(rows).alias(c.name) for c in spec])
    return rows.select(typed.alias("typed"), F.struct("*").alias("staged"), _failing(rows, spec).alias("bad_columns"))


def reject_counts(conformed: DataFrame) -> DataFrame:
    """Number of rejected values per column."""
    return conformed.select(F.explode("bad_columns").alias("column")).groupBy("column").count()


def standardize(rows: DataFrame, code_width: int = 8) -> DataFrame:
    """Camel-case names, edge-trimmed text with '' for null, zero-padded
    goods codes (never truncated)."""
    name = F.coalesce(trim_edges(F.col("goods_name")), F.lit(""))
    code = pad_left(F.coalesce(trim_edges(F.col("goods_code")), F.lit("")), code_width)
    return rows.select(
        F.col("row_no").alias(camel_case("row_no")),
        F.col("batch_name").alias(camel_case("batch_name")),
        code.alias(camel_case("goods_code")),
        name.alias(camel_case("goods_name")),
    )


def standardize_table(rows: DataFrame, widths: dict[str, int] | None = None,
                      replacements: dict[str, Replacement] | None = None) -> DataFrame:
    """Prepare any table for joining or export, whatever its columns are.

    Names become camel case. Text is trimmed at its edges, '' for null, with
    one occurrence replaced where ``replacements`` has the column, and padded
    with zeros to the column's width in ``widths``. Other types stay.
    """
    def clean(name: str, kind: str) -> Column:
        if kind != "string":
            return F.col(name)
        text = F.coalesce(trim_edges(F.col(name)), F.lit(""))
        if change := (replacements or {}).get(name):
            text = replace_once(text, change.old, change.new, change.last)
        return pad_left(text, widths[name]) if name in (widths or {}) else text

    return rows.select(*[clean(name, kind).alias(camel_case(name)) for name, kind in rows.dtypes])


def hms_seconds(text: Column, separator: str = ":") -> Column:
    """Seconds of 'H', 'H:m' or 'H:m:s' (ASCII digits, missing trailing
    fields are 0, fields may overflow and carry); null when invalid."""
    sep = "\\" + separator if separator in r".^$*+?()[]{}|\-" else separator
    shape = rf"^[0-9]+({sep}[0-9]+){{0,2}}\z"
    parts = F.split(text, sep)

    def field(i: int) -> Column:  # wide enough for a sum beyond 64 bits to be seen as one
        part = F.get(parts, F.lit(i))
        return F.when(part.isNull(), F.lit(0)).otherwise(part.try_cast("decimal(24,0)"))

    return F.when(text.rlike(shape), (field(0) * 3600 + field(1) * 60 + field(2)).try_cast("bigint"))


def duration_totals(rows: DataFrame, separator: str = ":") -> DataFrame:
    """Per batch: summed stock age (H:m:s text) and handling time (ms), as
    seconds and as readable text, with counts of unreadable values."""
    age = hms_seconds(F.col("stock_age"), separator)
    ms = F.when(F.col("handle_ms").rlike(r"^[0-9]+\z"), F.col("handle_ms").try_cast("bigint"))
    g = rows.groupBy("batch_name").agg(
        F.coalesce(F.sum(age), F.lit(0)).cast("bigint").alias("age_seconds"),
        F.sum(F.when(age.isNull(), 1).otherwise(0)).cast("bigint").alias("age_bad"),
        F.coalesce(F.sum(ms), F.lit(0)).cast("bigint").alias("_ms"),
        F.sum(F.when(ms.isNull(), 1).otherwise(0)).cast("bigint").alias("ms_bad"),
    )
    handle = F.floor(F.col("_ms") / 1000).cast("bigint")
    return g.select(
        "batch_name", "age_seconds",
        duration_units_text(F.col("age_seconds")).alias("age_text"),
        duration_clock(F.col("age_seconds")).alias("age_clock"),
        "age_bad",
        handle.alias("handle_seconds"),
        duration_units_text(handle).alias("handle_text"),
        "ms_bad",
    )


def path_vertices(paths: DataFrame, path_col: str = "path", id_col: str = "path_id") -> DataFrame:
    """Distinct vertex ids in dotted traversal paths such as
    '(#12:7).out[0](#31:40)', with the number of distinct paths touching
    each. A segment's id is the text between its first '(' and the next ')'."""
    seg = F.explode(F.split(F.col(path_col), r"\.")).alias("_seg")
    ids = (
        paths.where(F.col(path_col).isNotNull())
        .select(id_col, seg)
        .where(F.col("_seg").rlike(r"\([^)]*\)"))
        .select(id_col, F.regexp_extract("_seg", r"^[^(]*\(([^)]*)\)", 1).alias("vertex"))
    )
    return ids.groupBy("vertex").agg(F.count_distinct(id_col).alias("paths"))
