"""Overwrite a table's data and schema, keeping the previous version readable until the new one is complete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from countyworks.sinks.warehouse import WriteMode, Table, Warehouse

# Catalog property marking a table that can be rebuilt from other tables.
DERIVED_TABLE_PROPERTIES = {"derived-table": "yes"}


def replace_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table with ``df``, register it in the catalog, and return it."""
    table = Table(name, mode=WriteMode.REPLACE, properties=properties or {})
    warehouse.commit({table: df})
    return warehouse.spark.table(warehouse.register(table))


def materialize_query(
    warehouse: Warehouse, name: str, query: str, **inputs: DataFrame
) -> DataFrame:
    """Save a Spark SQL query's result as a derived table. ``{placeholders}`` in the query are bound to ``inputs``."""
    return replace_table(
        warehouse, name, warehouse.spark.sql(query, **inputs), DERIVED_TABLE_PROPERTIES
    )
