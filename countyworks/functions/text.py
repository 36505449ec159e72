"""String normalization, type validation and parsing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from countyworks.functions.expressions import as_column

# Missing-value tokens used by publishers, in addition to empty fields.
MISSING_TOKENS = ("NA", "N/A", "NULL", "NaN")
# Adds the tokens used by other tools, for files without a declared schema.
COMMON_MISSING_TOKENS = (*MISSING_TOKENS, "n/a", "#N/A", "null", "nan")

# The pattern a string must match to be parsed as each type, ordered from narrowest to widest type.
# Spark's casts alone are more lenient: they accept ' 12 ', '1f', 'yes' and '2020-1'.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
# More permissive patterns for files without a declared schema.
COMMON_PATTERNS = TYPE_PATTERNS | {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp": TYPE_PATTERNS["date"]
    + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?: UTC|Z)?",
}


def matches_type(
    text: Column, data_type: str, patterns: Mapping[str, str] = TYPE_PATTERNS
) -> Column:
    """Check whether a string can be parsed as the given type. Null matches every type."""
    if data_type == "string":
        return lit(True)
    is_parseable = text.rlike(rf"\A{patterns[data_type]}\z")
    if data_type in ("bigint", "date", "timestamp"):
        # The pattern alone does not catch 64-bit overflow or invalid calendar dates.
        is_parseable &= text.try_cast(data_type).isNotNull()
    return text.isNull() | is_parseable


def all_match_type(
    texts: Column,
    cast_values: Column,
    data_type: str,
    patterns: Mapping[str, str] = TYPE_PATTERNS,
) -> Column:
    """Check whether all strings in an array match the type. ``cast_values`` is the array's ``try_cast`` result.

    One regex match over the joined strings is much faster than one per element. A string containing the
    separator is still rejected, because it fails the cast.
    """
    matches_pattern = array_join(texts, ",").rlike(
        rf"\A(?:{patterns[data_type]}(?:,|\z))*+\z"
    )
    return matches_pattern & (
        size(array_compact(texts)) == size(array_compact(cast_values))
    )


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the given type, or return null. Timestamps are parsed as UTC regardless of session time zone."""
    if data_type == "timestamp":
        text = concat(regexp_replace(text, r"(?: UTC|Z)\z", ""), lit("Z"))
    return text.try_cast(data_type)


def nullify_missing(text: Column) -> Column:
    """Replace empty strings and common missing-value tokens with null."""
    return when(~text.isin("", *COMMON_MISSING_TOKENS), text)


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(as_column(content).cast("string"))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name for matching: lowercase, trim and collapse repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")


def normalize_header(name: Column | str) -> Column:
    """Convert a header field to a lowercase column name, replacing spaces and dashes with underscores."""
    return lower(translate(name, " -", "__"))


def trigrams(text: Column | str) -> Column:
    """Return the distinct code point trigrams of a string with at least three code points."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...)).")))
