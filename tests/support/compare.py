"""Compare results as multisets of rows, ignoring row order."""

import math
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def records(result) -> list[dict]:
    """Return the rows of a Spark DataFrame or Arrow table as dictionaries."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist(maps_as_pydicts="strict")


def tuples(result, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only the given columns."""
    rows = records(result.select(list(columns)) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, within a floating-point tolerance. Tuple fields match by position."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert _schema_signature(actual.schema) == _schema_signature(expected.schema)
    actual_rows = tuples(actual)
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else tuples(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _schema_signature(schema: pa.Schema) -> list[tuple]:
    return [(field.name, field.type.id) for field in schema]


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = sorted(value.items())
    if isinstance(value, list | tuple):
        # Compare doubles last so that rounding errors cannot reorder rows that differ in other fields.
        return 2, [
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, float))
        ]
    if value is None or value != value:
        return 0, str(value)
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (1, value) if isinstance(value, int | float) else (3, str(value))


def _values_match(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _values_match(one[key], other[key]) for key in one
        )
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
