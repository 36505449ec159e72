"""Register Parquet folders in the session catalog so that SQL can query them by name.

The tables are external, so altering or dropping one does not affect its data files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
    )


def set_table_location(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically update the table's location if its schema is unchanged; otherwise create or recreate the table."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is in the catalog already, and is not an external table"
            )
        ordered_fields = sorted(schema, key=lambda field: field.name in partition_by)
        if spark.table(name).dtypes == [
            (field.name, field.dataType.simpleString()) for field in ordered_fields
        ]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    definition = f"({schema.toDDL()}) USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")


def set_partition_locations(
    spark: SparkSession, name: str, column: str, locations: Mapping[str, str]
) -> None:
    """Set the location of each given partition, adding the partition if it does not exist."""
    for value, location in locations.items():
        partition = f"PARTITION ({column} = {_quote_literal(value)})"
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {_quote_literal(location)}"
        )
        spark.sql(
            f"ALTER TABLE {name} {partition} SET LOCATION {_quote_literal(location)}"
        )


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    for key, value in properties.items():
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({_quote_literal(key)} = {_quote_literal(value)})"
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
