"""Append any DataFrame to a history table, under a declared or a detected schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from countyworks.functions.dates import hour_label, load_timestamp
from countyworks.operators.columns import (
    cast_strictly,
    column_types,
    detect_types,
    enforce_columns,
    normalize_missing_values,
)
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.tables import to_ddl


def append_history(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    required: Sequence[str] = (),
    loaded_at: datetime | None = None,
    by_hour: bool = False,
    label: str | None = None,
) -> Table:
    """Append all rows as one load with one ``ingestion_time``, by default now. Nothing is deduplicated.

    ``columns`` declares names and types, with ``array<...>`` for a repeated column, and must match the
    frame's columns as a set. Without it an existing table's types apply, and those of a new table are
    detected from the values; ``n/a`` and the like are then null in all but text columns. An unfit value, or a
    null in a ``required`` column, fails the whole load.
    A load under a ``label`` is appended only once, however often it is retried.
    """
    stamps = {"ingestion_time": "timestamp"} | (
        {"ingestion_hour": "string"} if by_hour else {}
    )
    stored = (
        column_types(warehouse.read(Table(name)))
        if warehouse.has(Table(name))
        else None
    )
    if stored is not None:
        if ("ingestion_hour" in stored) != by_hour:
            raise ValueError(f"{name} is partitioned differently")
        stored = {
            column: data_type
            for column, data_type in stored.items()
            if column not in stamps
        }

    if not columns:
        columns = stored or detect_types(
            normalize_missing_values(rows, rows.columns), keep_leading_zeros=True
        )
        rows = normalize_missing_values(
            rows,
            [column for column, data_type in columns.items() if data_type != "string"],
        )
    typed = cast_strictly(enforce_columns(rows, list(columns)), columns, required)
    if stored is not None and column_types(typed) != stored:
        raise ValueError(
            f"{name} is stored as ({to_ddl(stored)}), not as ({to_ddl(columns)})"
        )

    table = Table(
        name,
        to_ddl({**columns, **stamps}),
        partition_by="ingestion_hour" if by_hour else None,
    )
    stamped = typed.withColumn("ingestion_time", load_timestamp(loaded_at))
    warehouse.commit(
        {table: stamped.withColumn("ingestion_hour", hour_label("ingestion_time"))},
        label,
    )
    return table


def append_complete_loads(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    columns: Mapping[str, str],
    required: Sequence[str],
) -> DataFrame:
    """Append many loads at once; the rows that share an ``ingestion_time`` are one load.

    A load with a null in a ``required`` column goes to ``<name>_quarantine`` as a whole. Returns the log
    ``<name>_loads``, which has a row for every load and keeps a rerun from appending one again.
    """
    declared = {**columns, "ingestion_time": "timestamp"}
    target = Table(name, to_ddl(declared))
    quarantine = Table(f"{name}_quarantine", to_ddl(declared))
    log = Table(
        f"{name}_loads",
        "ingestion_time timestamp, n_rows bigint, n_bad_rows bigint, null_columns array<string>, appended boolean",
    )
    rows = cast_strictly(
        enforce_columns(rows, list(declared)), declared, required=["ingestion_time"]
    )
    rows = lookup_join(rows, warehouse.read(log), ["ingestion_time"], "left_anti")

    is_bad = array_contains(array(lit(False), *map(isnull, required)), True)
    null_columns = array(
        *(when(bool_or(isnull(column)), column) for column in required)
    )
    loads = materialize(
        rows.groupBy("ingestion_time")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_bad).alias("n_bad_rows"),
            array_compact(null_columns.cast("array<string>")).alias("null_columns"),
        )
        .withColumn("appended", col("n_bad_rows") == 0)
    )
    # Stored on their own, the refused loads have a known size, and if they are few no row is shuffled.
    refused = materialize(loads.filter("NOT appended").select("ingestion_time"))
    warehouse.commit(
        {
            target: lookup_join(rows, refused, ["ingestion_time"], "left_anti"),
            quarantine: lookup_join(rows, refused, ["ingestion_time"], "left_semi"),
            log: loads,
        }
    )
    return warehouse.read(log)
