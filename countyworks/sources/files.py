"""Read CSV, header-first JSON and workbook files directly from a path into a DataFrame.

These readers fail fast on a malformed file. The dataset loaders instead skip it and continue, at the cost
of parsing each file in a single task. CSV files read here are split across tasks, so they can be any size.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, raise_error, when

from countyworks.functions.text import COMMON_MISSING_TOKENS, decode_utf8
from countyworks.operators.columns import cast_strictly, detect_types, drop_exact
from countyworks.scratch import materialize, scratch_folder
from countyworks.sources.grids import (
    parse_values_json,
    select_positions,
    stack_grids,
    filter_well_formed,
)
from countyworks.sources.listing import read_whole_files
from countyworks.sources.tables import to_ddl
from countyworks.sources.workbooks import parse_sheet

_log = logging.getLogger(__name__)

_CSV_DIALECT = {"header": True, "escape": '"', "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str,
    type_overrides: Mapping[str, str] | None = None,
    *,
    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, inferring the type of every column not in ``type_overrides``.

    Declare code columns as ``string`` to preserve leading zeros. ``multi_line`` allows line breaks in quoted
    fields, but makes files non-splittable.
    """
    type_overrides = dict(type_overrides or {})
    header, records_df = _read_csv_records(spark, path, multi_line)
    normalized_columns = [
        when(~column.isin("", *missing_tokens), column)
        for column in map(col, records_df.columns)
    ]
    untyped_df = records_df.select(normalized_columns).toDF(*header)
    return cast_strictly(
        untyped_df,
        detect_types(drop_exact(untyped_df, list(type_overrides))) | type_overrides,
    )


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files into the declared columns by position, skipping each file's header row."""
    return spark.read.csv(path, to_ddl(columns), multiLine=multi_line, **_CSV_DIALECT)


def read_values_json(
    spark: SparkSession, path: str, prefix: str = "", *, skip_malformed: bool = False
) -> DataFrame:
    """Union the header-first JSON files under ``path`` whose names start with ``prefix``, as string columns.

    Each file is parsed with its own header; missing columns are null. Only column names are collected to the driver.
    """
    files_df = read_whole_files(spark, path, prefix).withColumn(
        "body", decode_utf8("content")
    )
    records_df = stack_grids(
        _handle_malformed(parse_values_json(files_df), skip_malformed)
    )
    if not records_df.columns:
        raise FileNotFoundError(
            f"there is no readable file that starts with '{prefix}' in {path}"
        )
    return records_df


def read_workbook_sheet(
    spark: SparkSession,
    path: str,
    sheet_name: str,
    columns: Mapping[str, int],
    *,
    prefix: str = "",
    skip_rows: int = 0,
) -> DataFrame:
    """Union one sheet from each workbook under ``path``, as strings. ``columns`` maps names to zero-based positions."""
    grids_df = parse_sheet(
        read_whole_files(spark, path, prefix),
        sheet_name,
        skip_rows,
        list(columns.values()),
    )
    return select_positions(
        _handle_malformed(grids_df, skip_malformed=False),
        {name: index for index, name in enumerate(columns)},
    )


def _read_csv_records(
    spark: SparkSession, path: str, multi_line: bool
) -> tuple[list[str], DataFrame]:
    """Return the header and the records as positionally named string columns. A header mismatch fails the job."""
    csv_options = {**_CSV_DIALECT, "multiLine": multi_line}
    raw_df = spark.read.csv(path, **{**csv_options, "header": False})
    first_row = raw_df.first() or ()
    header = [
        name or default_name for name, default_name in zip(first_row, raw_df.columns)
    ]
    if len(set(header)) < len(header):
        raise ValueError(f"the header in {path} repeats a name: {header}")
    if len({name.lower() for name in header}) == len(header):
        return header, spark.read.csv(path, enforceSchema=False, **csv_options).toDF(
            *raw_df.columns
        )

    # Spark cannot validate names that differ only in case, so check that every skipped header equals the first row.
    records_df = spark.read.csv(path, raw_df.schema, **csv_options)
    differs_from_header = array(*raw_df.columns) != lit(list(first_row))
    if (
        raw_df.filter(differs_from_header).count()
        != records_df.filter(differs_from_header).count()
    ):
        raise ValueError(f"the files in {path} do not all have the header {header}")
    return header, records_df


def _handle_malformed(grids_df: DataFrame, skip_malformed: bool) -> DataFrame:
    if skip_malformed:
        grids_df = materialize(grids_df.select("path", "header", "records", "defect"))
        if not (skipped_df := grids_df.select("path", "defect").dropna()).isEmpty():
            skipped_df.write.json(
                report_path := f"{scratch_folder(grids_df.sparkSession)}/skipped"
            )
            _log.warning(
                "%d files could not be read; they are named in %s",
                skipped_df.count(),
                report_path,
            )
        return filter_well_formed(grids_df)
    error_message = concat(lit("cannot read "), "path", lit(": "), "defect")
    return grids_df.filter(
        when(col("defect").isNull(), True).otherwise(raise_error(error_message))
    )
