"""County keys. A GEOID is a state code of two or more digits followed by a three-digit county code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, lpad, when

GEOID_WIDTH = 5
COUNTY_CODE_WIDTH = 3


def format_geoid(code_col: str) -> Column:
    """Format an integer county code as a zero-padded GEOID. Longer codes are not truncated."""
    digits = col(code_col).cast("string")
    return when(length(digits) < GEOID_WIDTH, lpad(digits, GEOID_WIDTH, "0")).otherwise(
        digits
    )


def extract_state_fips(geoid: Column | str) -> Column:
    """Extract the state FIPS code from a GEOID."""
    return left(geoid, length(geoid) - COUNTY_CODE_WIDTH)
