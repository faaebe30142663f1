"""Session ids: recognise UUID spellings and write them in one canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9a-fA-F]"
_BODY = f"{_HEX}{{8}}-?{_HEX}{{4}}-?{_HEX}{{4}}-?{_HEX}{{4}}-?{_HEX}{{12}}"
# A UUID in any case, with or without hyphens between the groups, optionally in braces.
UUID_TEXT_REGEX = rf"^(\{{{_BODY}\}}|{_BODY})\z"


def is_uuid_text(col: Column) -> Column:
    """True when the text is a UUID in an accepted spelling (NULL stays NULL)."""
    return col.rlike(UUID_TEXT_REGEX)


_GROUPS = rf"^\{{?({_HEX}{{8}})-?({_HEX}{{4}})-?({_HEX}{{4}})-?({_HEX}{{4}})-?({_HEX}{{12}})\}}?\z"


def _canonical(col: Column) -> Column:
    """Lower-case 8-4-4-4-12 text of an accepted UUID spelling (one regex rewrite)."""
    return F.lower(F.regexp_replace(col, _GROUPS, "$1-$2-$3-$4-$5"))


CANONICAL_UUID_REGEX = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _is_canonical(col: Column) -> Column:
    """Text already in lower-case 8-4-4-4-12 form: the common case, kept without rewriting."""
    return col.rlike(CANONICAL_UUID_REGEX)


def canonical_uuid(col: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a UUID spelling; NULL when the text is not a UUID."""
    return F.when(_is_canonical(col), col).when(is_uuid_text(col), _canonical(col))


def canonical_uuid_or_text(col: Column) -> Column:
    """Canonical UUID when the text is one, otherwise the text unchanged."""
    return F.when(_is_canonical(col), col).when(is_uuid_text(col), _canonical(col)).otherwise(col)


def packed_text(col: Column) -> Column:
    """Text as bytes that shuffle well: a canonical UUID as its 16 bytes, other text after 17 zero bytes."""
    other = F.concat(F.lit(bytes(17)), col.cast("binary"))
    return F.when(_is_canonical(col), F.unhex(F.replace(col, F.lit("-"), F.lit("")))).otherwise(other)


def unpacked_text(packed: Column) -> Column:
    """The text that `packed_text` was given."""
    digits = F.lower(F.hex(packed))
    groups = F.concat_ws("-", *(F.substring(digits, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    return F.when(F.length(packed) == 16, groups).otherwise(F.substring(packed, 18, 2**31 - 1).cast("string"))


def session_text_form(col: Column) -> Column:
    """Classify how a session id is spelt: null, canonical, upper, braces, bare or other."""
    lower_form = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
    any_case = rf"^{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\z"
    braced = rf"^\{{{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}\}}\z"
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col.rlike(lower_form), F.lit("canonical"))
        .when(col.rlike(any_case), F.lit("upper"))
        .when(col.rlike(braced), F.lit("braces"))
        .when(col.rlike(rf"^{_HEX}{{32}}\z"), F.lit("bare"))
        .otherwise(F.lit("other"))
    )
