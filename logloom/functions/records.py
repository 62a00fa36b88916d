"""Decoding of topic messages that carry a JSON array of records.

Each element is first read with every field as text, then each field is
converted with ``try_cast``: a digit string such as "12" becomes a number and
an unreadable value such as "n/a" becomes null instead of failing the job.
Messages that are not a JSON array of objects are quarantined whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Access-log record: (JSON key, output column, output type).
LOG_RECORD_FIELDS: list[tuple[str, str, str]] = [
    ("id", "id", "bigint"),
    ("userId", "user_id", "bigint"),
    ("username", "username", "string"),
    ("operation", "operation", "string"),
    ("time", "time", "int"),
    ("method", "method", "string"),
    ("params", "params", "string"),
    ("ip", "ip", "string"),
    ("gmtCreate", "gmt_create", "epoch_ms"),
    ("type", "type", "int"),
]

# Product-metric record keys; the wire format spells them "lable_*", a later
# producer "label_*". The lable_ spelling wins when present.
LABEL_RECORD_KEYS = ["goods_sn", "bu_code", "bu_name", "lable_code", "lable_name", "lable_value",
                     "label_code", "label_name", "label_value", "type"]

# First and last millisecond of the years 1 to 9999.
TIMESTAMP_MS = (-62_135_596_800_000, 253_402_300_799_999)

TEXT_ARRAY_OF_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def text_record_schema(keys: list[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in keys]))


def parse_outer(value: Column, schema: T.DataType) -> Column:
    """``value`` read as the only element of an outer array.

    The parser stops at the end of the first value, so text behind it shows
    only this way."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema))


def only_element(outer: Column) -> Column:
    """The single element of ``outer``; null if it has none or several."""
    return F.when(F.size(outer) == 1, F.get(outer, F.lit(0)))


def parse_array(value: Column, schema: T.DataType) -> Column:
    """The array in ``value``; null if anything but white space follows it."""
    return only_element(parse_outer(value, schema))


# Decimal or exponent notation; a cast alone also takes "1d", "0x1p3" and "NaN".
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """The finite number that ``text`` spells, or null."""
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def is_unreadable(value: Column, parsed: Column) -> Column:
    """True for a non-null message that is not a JSON array of objects
    (malformed, truncated, a bare object) or that holds a null element."""
    return value.isNotNull() & (
        parsed.isNull()
        | ~value.rlike(r"^\s*\[")
        | F.exists(parsed, lambda e: e.isNull())
    )


def unreadable_reason(value: Column, parsed: Column) -> Column:
    return (
        F.when(~value.rlike(r"^\s*\["), F.lit("not a JSON array"))
        .when(parsed.isNull(), F.lit("malformed JSON"))
        .otherwise(F.lit("null element"))
    )


def typed(text: Column, kind: str) -> Column:
    """Convert a text field to its type; unreadable text becomes null."""
    if kind == "string":
        return text
    if kind == "epoch_ms":
        ms = text.try_cast("bigint")
        return F.when(ms.between(*TIMESTAMP_MS), F.timestamp_millis(ms))
    return text.try_cast(kind)
