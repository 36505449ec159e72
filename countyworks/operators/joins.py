"""Joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from countyworks.operators.frames import union_by_name
from countyworks.scratch import materialize

OUTPUT_BYTES_PER_TASK = 256 << 20
MIN_OUTPUT_BYTES_PER_TASK = 4 << 20


def lookup_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys adaptive query execution (AQE) can always split across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and no downstream step
    relies on the join's partitioning. A dimension that was just aggregated by the join key violates the
    first condition, and a downstream aggregation by that key violates the second. Also joining on the
    key's hash gives the join its own partitioning. No broadcast is forced: Spark broadcasts a side
    only if it is small enough.
    """
    mismatched_keys = [
        key
        for key in keys
        if _get_column_type(rows, key) != _get_column_type(dimension, key)
    ]
    if mismatched_keys:
        raise TypeError(f"join keys differ in type: {mismatched_keys}")
    key_hash = F.hash(*keys)
    left = rows.withColumn("_key_hash", key_hash)
    right = dimension.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def _get_column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def fan_out_join(
    rows: DataFrame,
    payloads: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    payload_bytes: Column | int = 32,
) -> DataFrame:
    """Inner-join narrow rows to their payloads, balancing tasks by output size.

    AQE detects skew from input size, which is a poor estimate when each row joins to a large array or has
    many matches. Instead, each key is salted into as many buckets as its output needs. ``spread_by`` is hashed
    to pick the salt, so it must vary within a key and be deterministic across retries. Both inputs are read
    more than once, so they should be plain scans.
    """
    payload_sizes = payloads.select(
        *keys, lit(payload_bytes).cast("double").alias("_bytes")
    )
    output_sizes = (
        union_by_name([rows.select(*keys, lit(1).alias("_rows")), payload_sizes])
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("_rows"),
            (F.sum("_rows") * F.sum("_bytes")).alias("_bytes"),
        )
    )
    total_bytes, max_key_bytes = (
        output_sizes.agg(F.sum("_bytes"), F.max("_bytes")).fillna(0).first()
    )
    bytes_per_core = total_bytes / rows.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(
        max(bytes_per_core, MIN_OUTPUT_BYTES_PER_TASK), OUTPUT_BYTES_PER_TASK
    )
    n_tasks = max(1, round(total_bytes / task_bytes))

    # Several salt buckets can hash to the same task, so keep them well below the target task size.
    bucket_bytes = task_bytes / 4
    if max_key_bytes > bucket_bytes:
        hot_key_buckets = least(ceil(col("_bytes") / bucket_bytes), "_rows").alias(
            "_shards"
        )
        hot_keys = materialize(
            output_sizes.filter(col("_bytes") > bucket_bytes).select(
                *keys, hot_key_buckets
            )
        )
        n_buckets = coalesce("_shards", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                lookup_join(df, hot_keys, keys, "left")
                .withColumn("_shard", salt)
                .drop("_shards")
            )

        rows = add_salt(rows, pmod(xxhash64(spread_by), n_buckets))
        payloads = add_salt(payloads, explode(sequence(lit(0), n_buckets - 1)))
        keys = [*keys, "_shard"]
    joined = rows.repartition(n_tasks, *keys).join(
        payloads.repartition(n_tasks, *keys).hint("merge"), list(keys)
    )
    return joined.drop("_shard")


def prefix_join(
    prefixes: DataFrame, names: DataFrame, key: str, prefix: str, name: str
) -> DataFrame:
    """Return the distinct ``(key, prefix, name)`` rows where a name starts with a prefix of the same key.

    Each name is truncated to every prefix length used by its key, which makes this an equi-join.
    """
    prefixes = prefixes.select(key, prefix).distinct()
    lengths = prefixes.select(key, length(prefix).alias("_length")).distinct()
    candidates = (
        lookup_join(names.select(key, name).distinct(), lengths, [key])
        .filter(col("_length") <= length(name))
        .select(key, F.left(name, "_length").alias(prefix), name)
    )
    return lookup_join(candidates, prefixes, [key, prefix], "left_semi")
