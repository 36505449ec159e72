"""Bind the text grids of parsed files to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from countyworks.functions.expressions import let
from countyworks.functions.text import all_match_type
from countyworks.operators.frames import evaluate_once


def bind_by_name(
    grids: DataFrame,
    schema: Mapping[str, str],
    header_names: Sequence[str] | None = None,
    *,
    allow_absent: bool = False,
    allow_extra: bool = False,
) -> DataFrame:
    """Replace each grid with typed ``rows`` and a ``reject_reason``, matching columns by exact name.

    ``schema`` maps column names to types, and ``header_names`` gives the names used in the files if they differ.
    Each file is matched against its own header. The rows are valid only when ``reject_reason`` is null.
    """
    expected = lit(list(header_names or schema))
    header = col("header")
    duplicates = F.filter(
        expected, lambda name: size(array_remove(header, name)) < size(header) - 1
    )
    errors = [_format_column_error("repeated columns", duplicates)]
    if not allow_absent:
        errors.append(
            _format_column_error("missing columns", array_except(expected, header))
        )
    if not allow_extra:
        errors.append(
            _format_column_error("unexpected columns", array_except(header, expected))
        )
    positions = transform(
        expected, lambda name: array_position(header, name).cast("int") - 1
    )
    return _bind_columns(grids, schema, positions, coalesce(*errors))


def bind_by_position(grids: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Like ``bind_by_name``, but ignore header names. Files must have exactly the schema's columns, in order."""
    n_columns = size("header")
    error = when(
        n_columns != len(schema),
        format_string(f"%d columns instead of {len(schema)}", n_columns),
    )
    return _bind_columns(grids, schema, sequence(lit(0), lit(len(schema) - 1)), error)


def _bind_columns(
    grids: DataFrame, schema: Mapping[str, str], positions: Column, header_error: Column
) -> DataFrame:
    """Extract, cast and validate the columns. A missing column has position -1, for which ``get`` returns null."""
    fields_sql = ", ".join(
        f"get(record, _positions[{index}]) AS `{name}`"
        for index, name in enumerate(schema)
    )
    row_type = ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())

    def validate_rows(raw_rows: Column, rows: Column) -> Column:
        type_errors = (
            when(
                ~all_match_type(raw_rows[name], rows[name], data_type),
                f"values that are not {data_type} in: {name}",
            )
            for name, data_type in schema.items()
            if data_type != "string"
        )
        return struct(
            coalesce("_problem", *type_errors).alias("reject_reason"),
            rows.alias("rows"),
        )

    def cast_and_validate(raw_rows: Column) -> Column:
        return let(
            raw_rows.try_cast(f"array<struct<{row_type}>>"),
            lambda rows: validate_rows(raw_rows, rows),
        )

    with_positions = grids.withColumns(
        {"_positions": positions, "_problem": coalesce("defect", header_error)}
    )
    bound = let(
        expr(f"transform(records, record -> struct({fields_sql}))"), cast_and_validate
    )
    passthrough_columns = [
        name for name in grids.columns if name not in ("header", "records", "defect")
    ]
    return evaluate_once(with_positions, _bound=bound).select(
        *passthrough_columns, "_bound.*"
    )


def _format_column_error(prefix: str, names: Column) -> Column:
    return when(size(names) > 0, concat(lit(f"{prefix}: "), array_join(names, ", ")))
