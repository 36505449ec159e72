"""Merge changes into an existing table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct

from countyworks.scratch import materialize
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse

# Changing this value requires rebuilding existing sharded tables.
N_SHARDS = 32


def shard_for_key(key: str) -> Column:
    """Return a hash partition value for tables whose changes are not date-based, so small updates rewrite few rows."""
    return pmod(F.hash(key), lit(N_SHARDS))


def merge_with_existing(
    warehouse: Warehouse,
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn`` to the union of the affected rows and the changes, and return the rows to commit.

    ``merge_fn`` reduces rows with the table's columns to one per key. If it is order-independent, like
    a max or a sum, the table does not depend on the order in which changes arrive.
    """
    if not warehouse.has(table):
        return merge_fn(changes_df)
    existing_df = read_affected_rows(warehouse, table, changes_df)
    return merge_fn(existing_df.unionByName(changes_df.select(existing_df.columns)))


def build_upsert_rows(
    warehouse: Warehouse, table: Table, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to commit in order to upsert the changes by ``keys``. Key matching is null-safe."""
    if not warehouse.has(table):
        return changes_df
    changes_df = materialize(changes_df)
    join_key = struct(*keys).alias("_key")
    existing_df = read_affected_rows(warehouse, table, changes_df).select("*", join_key)
    return (
        existing_df.join(changes_df.select(join_key), "_key", "left_anti")
        .drop("_key")
        .unionByName(changes_df)
    )


def read_affected_rows(
    warehouse: Warehouse, table: Table, changes_df: DataFrame
) -> DataFrame:
    """Read the existing rows that committing these changes would overwrite."""
    existing_df = warehouse.read(table)
    if table.mode is not WriteMode.REPLACE_PARTITIONS:
        return existing_df
    affected_partitions = [
        value for (value,) in changes_df.select(table.partition_by).distinct().collect()
    ]
    return existing_df.filter(col(table.partition_by).isin(affected_partitions))
