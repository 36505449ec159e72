"""Infer a column's type from all of its string values.

Candidate types are encoded as a bitmask, one bit per type, so they can be intersected across values with ``bit_and``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, lit, size, when

from countyworks.functions.text import (
    COMMON_PATTERNS,
    TYPE_PATTERNS,
    all_match_type,
    matches_type,
)

_TYPE_BITS = {data_type: 1 << index for index, data_type in enumerate(COMMON_PATTERNS)}


def infer_candidate_types(
    text: Column,
    keep_leading_zeros: bool = False,
    patterns: Mapping[str, str] = TYPE_PATTERNS,
) -> Column:
    """Return a string's candidate type bitmask, or null for null. With ``keep_leading_zeros``, codes like ``01001`` yield 0."""
    base_cases = when(text.isNull(), None).when(
        _has_leading_zeros(text) & keep_leading_zeros, 0
    )
    return _type_bits(
        base_cases, patterns, lambda data_type: matches_type(text, data_type, patterns)
    )


def infer_common_types(
    texts: Column,
    keep_leading_zeros: bool = False,
    patterns: Mapping[str, str] = TYPE_PATTERNS,
) -> Column:
    """Return the bitmask of types common to an array of non-null strings, or null if the array is empty."""
    base_cases = when(size(texts) == 0, None).when(
        exists(texts, _has_leading_zeros) & keep_leading_zeros, 0
    )
    return _type_bits(
        base_cases,
        patterns,
        lambda dtype: all_match_type(
            texts, texts.try_cast(f"array<{dtype}>"), dtype, patterns
        ),
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the first of bigint, double, boolean, date and timestamp set in the bitmask, falling back to string."""
    candidates = (
        when(type_mask.bitwiseAND(bit) != 0, data_type)
        for data_type, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def _has_leading_zeros(text: Column) -> Column:
    return text.rlike(r"\A0[0-9]+\z")


def _type_bits(
    mask: Column, patterns: Mapping[str, str], matches: Callable[[str], Column]
) -> Column:
    """Extend a ``when`` chain with one branch per type."""
    for data_type in patterns:
        # Every integer is also a valid double; no other type patterns overlap.
        mask = mask.when(
            matches(data_type),
            _TYPE_BITS[data_type]
            | (_TYPE_BITS["double"] if data_type == "bigint" else 0),
        )
    return mask.otherwise(0)
