"""Arithmetic on counts and rates."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, try_divide, when

from countyworks.functions.expressions import as_column

RATE_BASE = 100_000


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    value = as_column(value)
    # Spark sorts NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < float("inf"), value)


def positive_or_null(value: Column | str) -> Column:
    """Replace zero and negative counts with null. Publishers use them as sentinel values for 'unknown'."""
    value = as_column(value)
    return when(value > 0, value)


def per_100k(count: Column | str, population: Column | str) -> Column:
    """Return the rate per 100,000 people, or null if the population is null or zero."""
    return try_divide(as_column(count) * float(RATE_BASE), population)


def min_count_for_rate(population: Column | str, rate: int) -> Column:
    """Return the minimum count that reaches ``rate`` per 100,000 people, using decimals to avoid rounding errors."""
    return ceil(
        as_column(population).cast("decimal(20,0)") * rate / RATE_BASE
    ).try_cast("bigint")


def row_sum(counts: Iterable[Column | str]) -> Column:
    """Sum integer columns row-wise. Return null if any input is null or the sum overflows 64 bits."""
    return reduce(
        operator.add, (as_column(count).cast("decimal(20,0)") for count in counts)
    ).try_cast("bigint")
