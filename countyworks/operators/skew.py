"""Detect skewed keys and split their rows into range partitions small enough for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

CROWDED_ROWS = 100_000

# Expected number of sampled rows for a key at the skew threshold.
_ROWS_SEEN = 200


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by key into ``(non_skewed, skewed)``, where ``skewed`` is ``None`` if no key is skewed.

    Key sizes are estimated from a sample, but every row is in exactly one of the two outputs. The estimate
    only affects how a key is processed, never its result.
    """
    hashed = rows.withColumn("_digest", xxhash64(*keys))
    fraction = min(1.0, _ROWS_SEEN / CROWDED_ROWS)
    sample_counts = (
        hashed.select("_digest").sample(fraction, seed=0).groupBy("_digest").count()
    )
    skewed_keys = materialize(
        sample_counts.filter(col("count") >= CROWDED_ROWS * fraction).drop("count")
    )
    if skewed_keys.isEmpty():
        return rows, None
    return tuple(
        lookup_join(hashed, skewed_keys, ["_digest"], how).drop("_digest")
        for how in ("left_anti", "left_semi")
    )


def range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into range partitions of similar size, adding a partition ID (``_range``) and a row ID (``_serial``).

    Row IDs are consecutive within a partition. The result is materialized so that every reader sees the same IDs.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
