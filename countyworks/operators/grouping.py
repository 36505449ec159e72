"""Per-key aggregations that reduce map-side to limit the data shuffled for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    fields: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the maximum ``fields`` tuple per key, compared lexicographically with nulls lowest.

    If the first field is a timestamp, this selects the latest row and the other fields break ties.
    Additional ``aggregates`` are computed over all of the key's rows in the same pass.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*fields)).alias("_greatest"), *aggregates
    )
    return aggregated.select(
        ["_greatest.*" if name == "_greatest" else name for name in aggregated.columns]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark optimizes the row number filter into a window group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def collect_sorted(
    df: DataFrame, keys: Sequence[Column | str], element: Column, output_col: str
) -> DataFrame:
    """Collect the non-null values of ``element`` into a sorted array per key, keeping duplicates.

    Sorting makes the result independent of partitioning. Each array must fit in a single row.
    """
    return df.groupBy(*keys).agg(sort_array(collect_list(element)).alias(output_col))


def collect_in_order(
    df: DataFrame, key: str, value_col: str, order_by: Column | str, output_col: str
) -> DataFrame:
    """Collect the non-null values of each non-null key into an array sorted by ``order_by``, keeping duplicates."""
    element = when(
        col(value_col).isNotNull(), struct(order_by, col(value_col).alias("_value"))
    )
    collected = collect_sorted(
        df.filter(col(key).isNotNull()), [key], element, output_col
    )
    return collected.withColumn(output_col, col(output_col)["_value"])
