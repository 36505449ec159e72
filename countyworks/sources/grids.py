"""Parse whole files, one per row, into grids of strings.

Source headers drift between downloads, and one malformed record invalidates its entire file. Each file
is therefore parsed and validated within its own row, using built-in expressions and without a
shuffle. Every parser here adds the same three columns:

``header``   the column names, ``array<string>``
``records``  the data rows, ``array<array<string>>``
``defect``   the parse error, or null; the other two columns are valid only if it is null
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from countyworks.functions.expressions import let
from countyworks.operators.frames import evaluate_once

# Possessive quantifiers on groups keep matching linear and non-recursive for files of any length.
# Character classes stay greedy, because Java matches those in a much tighter loop.
_QUOTED = r'"(?:[^"]+|"")*+"'
_QUOTED_FIELD = rf"(?<![^,\n]){_QUOTED}(?=,|\r?\n|\z)"
_QUOTE_INSIDE_FIELD = r'(?<=[^,\n])"'
# The opening quote of a malformed field matches as a line of its own, a sentinel that no valid line can equal.
_CSV_LINE = (
    rf'\G(?:\r?\n)*+((?:[^"\r\n]+|{_QUOTED_FIELD}|{_QUOTE_INSIDE_FIELD}|\r(?!\n))++|")'
)

_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_ROW = r'\[(?:"[^"]*(?<!\\)"|[, \t\r\n]+|null|"(?:[^"\\]+|\\.)*+")*+\]'
_JSON_GRID = rf"\A{_JSON_WHITESPACE}\[(?:[, \t\r\n]*{_JSON_ROW})++{_JSON_WHITESPACE}\]{_JSON_WHITESPACE}\z"


def parse_values_json(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` as a JSON array of equal-length arrays of strings or nulls, with the header first."""
    body = col("body")
    # The regex rejects input that from_json would accept: numeric cells and trailing content.
    lines = when(body.rlike(_JSON_GRID), from_json(body, "array<array<string>>"))
    has_invalid_names = size(array_distinct(array_compact("header"))) < size("header")
    return _extract_header(
        evaluate_once(files_df, _lines=lines),
        unreadable="not a JSON array of arrays of text",
        header_defect=when(has_invalid_names, "the header has a null or repeated name"),
    )


def parse_csv(files_df: DataFrame, missing_tokens: Sequence[str] = ()) -> DataFrame:
    """Parse ``body`` as CSV with a header. Empty fields and ``missing_tokens`` become null.

    Quoted fields may contain commas, line breaks and doubled quotes. A leading byte-order mark and empty
    lines are ignored, and whitespace is not trimmed.
    """
    body = col("body")
    text = when(body.startswith("\ufeff"), substr(body, lit(2))).otherwise(body)
    raw_lines = regexp_extract_all(text, lit(_CSV_LINE))

    def parse_line(line: Column, index: Column) -> Column:
        return transform(
            _split_csv_fields(line),
            lambda cell: when(~cell.isin("", *missing_tokens) | (index == 0), cell),
        )

    lines = let(
        raw_lines,
        lambda matches: when(
            ~array_contains(matches, '"'), transform(matches, parse_line)
        ),
    )
    return _extract_header(
        evaluate_once(files_df, _lines=lines),
        unreadable="a quoted field is not closed at its end",
        header_defect=when(col("header").isNull(), "there is no header"),
    )


def _split_csv_fields(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_QUOTED}|[^,]*),"))
    return when(line.contains('"'), transform(fields, unquote_field)).otherwise(
        split(line, ",")
    )


def _extract_header(
    files_df: DataFrame, unreadable: str, header_defect: Column
) -> DataFrame:
    lines = col("_lines")
    is_ragged = exists(lines, lambda line: size(line) != size("header"))
    defect = coalesce(
        when(col("body").isNull(), "not UTF-8 text").when(lines.isNull(), unreadable),
        header_defect,
        when(is_ragged, "a record has more or fewer fields than the header"),
    )
    return (
        files_df.withColumn("header", get(lines, 0))
        .withColumns(
            {"records": F.slice(lines, 2, array_size(lines)), "defect": defect}
        )
        .drop("_lines")
    )


def parse_by_extension(files_df: DataFrame) -> DataFrame:
    """Parse ``.json`` and ``.csv`` files with the matching parser. Other files are dropped."""
    json_df, csv_df = (
        files_df.filter(col("file_name").endswith(extension))
        for extension in (".json", ".csv")
    )
    return parse_values_json(json_df).unionByName(parse_csv(csv_df))


def filter_well_formed(grids_df: DataFrame) -> DataFrame:
    return grids_df.filter(col("defect").isNull())


def explode_grid_cells(grids_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Explode grids to one row per cell, with one-based ``row_no``, ``column_name`` and ``cell_value``.

    A file with no records still yields one row per column, with a null ``row_no``.
    """
    records_df = grids_df.select(
        *lineage_columns, "header", posexplode_outer("records").alias("index", "record")
    )
    cells_df = records_df.select(
        *lineage_columns,
        "index",
        "record",
        posexplode("header").alias("column_no", "column_name"),
    )
    row_no = (col("index") + 1).cast("bigint").alias("row_no")
    return cells_df.select(
        *lineage_columns,
        row_no,
        "column_name",
        get("record", "column_no").alias("cell_value"),
    )


def explode_grid_columns(grids_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Return one row per column: zero-based ``column_no``, ``column_name``, non-null ``values`` and the file's ``n_rows``."""

    def build_column_struct(name: Column, index: Column) -> Column:
        values = array_compact(transform("records", lambda record: get(record, index)))
        return struct(
            index.alias("column_no"), name.alias("column_name"), values.alias("values")
        )

    with_counts_df = grids_df.withColumn("n_rows", size("records").cast("bigint"))
    return with_counts_df.select(
        *lineage_columns, "n_rows", inline(transform("header", build_column_struct))
    )


def stack_grids(
    grids_df: DataFrame, *lineage_columns: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Union all records by column name, with one string column for each of ``names``. Missing columns are null.

    ``names`` defaults to the distinct names across all headers, which are collected to the driver.
    """
    if names is None:
        header_positions = (
            grids_df.select(posexplode("header"))
            .groupBy("col")
            .agg(F.min("pos"))
            .collect()
        )
        names = [
            name for name, _ in sorted(header_positions, key=lambda row: row[::-1])
        ]
    target_names = lit(list(names)).cast("array<string>")
    positions = transform(
        target_names, lambda name: array_position("header", name).cast("int") - 1
    )
    records_df = grids_df.withColumn("_at", positions).select(
        *lineage_columns, "_at", explode("records").alias("_record")
    )
    cell_exprs = [f"get(_record, _at[{index}])" for index in range(len(names))]
    return records_df.selectExpr([*lineage_columns, *cell_exprs]).toDF(
        *lineage_columns, *names
    )


def select_positions(
    grids_df: DataFrame, positions: Mapping[str, int], *lineage_columns: str
) -> DataFrame:
    """Return one row per record, selecting named string columns by zero-based position (null if out of range)."""
    records_df = grids_df.select(*lineage_columns, explode("records").alias("_record"))
    return records_df.select(
        *lineage_columns,
        *(get("_record", position).alias(name) for name, position in positions.items()),
    )
