"""Select, rename and cast DataFrame columns.

Spark resolves column names case-insensitively, so ``drop("state")`` would also drop ``STATE``.
Publishers do use both, so these helpers match names exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    raise_error,
    when,
)

from countyworks.functions.inference import narrowest_type, infer_candidate_types
from countyworks.functions.text import (
    COMMON_PATTERNS,
    matches_type,
    try_parse_as,
    nullify_missing,
)


def exact_column(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def column_types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def select_exact(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order. Raise ``KeyError`` if any is missing."""
    _require_columns_exist(df, names)
    return (
        _with_positional_names(df)
        .select([f"_{df.columns.index(name)}" for name in names])
        .toDF(*names)
    )


def drop_exact(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Raise ``KeyError`` if any is missing."""
    _require_columns_exist(df, names)
    return select_exact(df, [name for name in df.columns if name not in names])


def rename_exact(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that do not exist."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces and dashes with underscores."""
    names = [name.translate(str.maketrans(" -", "__")).lower() for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"column names collide once normalized: {duplicates}")
    return df.toDF(*names)


def enforce_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Put the columns in the declared order. Raise ``ValueError`` on missing or unexpected columns."""
    if sorted(df.columns) != sorted(names):
        raise ValueError(
            f"the columns are {df.columns}, but {list(names)} are declared"
        )
    return select_exact(df, names)


def cast_strictly(
    df: DataFrame, types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Cast the named columns. An invalid value or a null in a ``required`` column fails the job and is reported."""
    _require_columns_exist(df, [*types, *required])

    def cast_and_validate(value: Column, name: str, source_type: str) -> Column:
        target_type = types.get(name, source_type)
        result = value
        if target_type != source_type:
            result = value.try_cast(target_type)
            is_invalid = value.isNotNull() & result.isNull()
            if source_type == "string" and target_type in COMMON_PATTERNS:
                result = try_parse_as(value, target_type)
                is_invalid = ~matches_type(value, target_type, COMMON_PATTERNS)
            elif target_type == "bigint":
                is_invalid |= result.try_cast(source_type) != value
            error_message = concat(
                lit(f"{name} has a value that is not {target_type}: "),
                value.cast("string"),
            )
            result = when(is_invalid, raise_error(error_message)).otherwise(result)
        if name in required:
            result = coalesce(
                result, raise_error(f"{name} is required, but has a null")
            )
        return result.alias(name)

    columns = [
        cast_and_validate(col(f"_{position}"), *field)
        for position, field in enumerate(df.dtypes)
    ]
    return _with_positional_names(df).select(columns)


def detect_types(df: DataFrame, keep_leading_zeros: bool = False) -> dict[str, str]:
    """Return the column types, inferring those of string columns from all their values in one pass."""
    types = column_types(df)
    string_columns = [
        name for name, data_type in types.items() if data_type == "string"
    ]
    if string_columns:
        cells = select_exact(df, string_columns).select(
            posexplode(array("*")).alias("position", "text")
        )
        candidate_types = bit_and(
            infer_candidate_types(col("text"), keep_leading_zeros, COMMON_PATTERNS)
        )
        inferred = cells.groupBy("position").agg(narrowest_type(candidate_types))
        types.update(
            {
                string_columns[position]: data_type
                for position, data_type in inferred.collect()
            }
        )
    return types


def normalize_missing_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace common missing-value markers with null in the named columns. Non-string columns are unchanged."""
    columns = (
        (
            nullify_missing(col(f"_{position}"))
            if name in names and data_type == "string"
            else f"_{position}"
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return _with_positional_names(df).select(*columns).toDF(*df.columns)


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{position}" for position in range(len(df.columns))))


def _require_columns_exist(df: DataFrame, names: Sequence[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise KeyError(f"there are no columns named {missing}")
