"""CSV text as Spark columns: split a record into fields and check typed values.

The dialect is the strict one of the month and item loaders: commas separate
fields. A double quote opens quoted text, anywhere in a field, and the next one
closes it; within it a doubled quote stands for one quote, and commas and line
breaks are text. An empty field without quotes is NULL, with quotes the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.uuid import canonical_uuid

QUOTED_TEXT = r'"((?:[^"]++|"")*+)"'
_FIELD = r'(?:[^,"]++|"(?:[^"]++|"")*+")*+'
# A whole record: fields separated by commas.
RECORD_REGEX = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# One field, each preceded by a comma (the record is prefixed with one).
FIELD_REGEX = rf",({_FIELD})"

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date, time, optional fraction, then ' UTC', 'Z', an offset such as +02 / +02:00, or nothing.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"( UTC|Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)


def quote_parity(line: Column) -> Column:
    """1 when the text holds an odd number of double quotes, else 0."""
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2).cast("int")


def raw_fields(record: Column) -> Column:
    """Array of the raw field texts of a well-formed record (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_REGEX), 1)


def field_value(raw: Column) -> Column:
    """Decode one raw field: strip quotes, undouble inner quotes; empty without quotes is NULL."""
    unquoted = F.regexp_replace(F.regexp_replace(raw, QUOTED_TEXT, "$1"), '""', '"')
    return F.when(raw.contains('"'), unquoted).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def typed_value(text: Column, kind: str) -> Column:
    """Typed value of a decoded field text; NULL when it fails the type (or is NULL)."""
    if kind in ("int", "bigint"):
        t = F.trim(text)
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast(kind))
    if kind == "price":
        t = F.trim(text)
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(8,2)"))
    if kind == "timestamp":
        t = F.trim(text)
        return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp"))
    if kind == "uuid":
        return canonical_uuid(text)
    if kind == "text":
        return text
    raise ValueError(f"unknown field kind {kind!r}")


def value_ok(text: Column, kind: str) -> Column:
    """True when a decoded field is NULL or parses as its type."""
    if kind == "text":
        return F.lit(True)
    return text.isNull() | typed_value(text, kind).isNotNull()
