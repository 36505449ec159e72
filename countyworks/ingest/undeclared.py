"""Load files that have no declared dataset, deriving the table from the file name and inferring its schema.

Only column names and types are collected to the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    bit_and,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
)

from countyworks.functions.dates import DAY
from countyworks.functions.inference import narrowest_type, infer_common_types
from countyworks.functions.text import (
    COMMON_MISSING_TOKENS,
    COMMON_PATTERNS,
    try_parse_as,
    nullify_missing,
    decode_utf8,
)
from countyworks.operators.frames import (
    empty_frame,
    evaluate_once,
    spread,
    union_by_name,
)
from countyworks.scratch import materialize
from countyworks.sinks.skipped import record_skipped_files, skipped_files_table
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.grids import (
    explode_grid_columns,
    parse_by_extension,
    stack_grids,
    filter_well_formed,
)
from countyworks.sources.tables import to_ddl

SKIPPED_FILES = skipped_files_table("undeclared_skipped_files")
COLUMNS = Table(
    "undeclared_columns",
    "table_name string, column_name string, data_type string, stored_table string, stored_column string",
    WriteMode.REPLACE,
)

_TIMESTAMP_COLUMN = "ingestion_time"
_FILE_SUFFIX_PATTERN = r"(?:_[0-9]{4})?\.(?:csv|json)\z"
_PROFILE_SCHEMA = (
    "table_name string, column_name string, data_type string, n_values bigint, n_missing bigint, "
    "min_number double, max_number double, min_time timestamp, max_time timestamp"
)


@dataclass(frozen=True)
class InferredTable:
    """A table name and column types inferred from source files. The first column is the ingestion timestamp."""

    name: str
    types: dict[str, str]

    @cached_property
    def stored_columns(self) -> list[str]:
        """Column names sanitized for any engine. Collisions, such as ``STATE`` and ``state``, get a numeric suffix."""
        names = [_sanitize_name(name) for name in self.types]
        return [
            name if names.index(name) == position else f"{name}__{position}"
            for position, name in enumerate(names)
        ]

    @cached_property
    def stored(self) -> Table:
        name = f"raw_{_sanitize_name(self.name)[:80]}_{hashlib.sha256(self.name.encode()).hexdigest()[:12]}"
        return Table(
            name,
            to_ddl(dict(zip(self.stored_columns, self.types.values()))),
            WriteMode.REPLACE,
        )


def load_files(warehouse: Warehouse, files: DataFrame) -> list[InferredTable]:
    """Overwrite each table with its files unioned by exact header name, using landing time as ingestion time."""
    validated = materialize(_parse_grids(files), partition_by="table_key")
    record_skipped_files(warehouse, SKIPPED_FILES, validated)
    grids = filter_well_formed(validated)
    tables = _infer_tables(grids)

    def build_typed_rows(table: InferredTable) -> DataFrame:
        table_grids = grids.filter(
            (col("table_key") == F.hash(lit(table.name)))
            & (col("table_name") == table.name)
        )
        raw_rows = stack_grids(
            table_grids, "landed_at", names=list(table.types)[1:]
        ).toDF(*table.stored_columns)
        columns = list(zip(table.stored_columns, table.types.values()))[1:]
        return raw_rows.withColumns(
            {
                name: try_parse_as(nullify_missing(raw_rows[name]), data_type)
                for name, data_type in columns
            }
        )

    catalog_rows = [
        (table.name, *column, table.stored.name, stored_column)
        for table in tables
        for column, stored_column in zip(table.types.items(), table.stored_columns)
    ]
    writes = {table.stored: build_typed_rows(table) for table in tables}
    warehouse.commit(
        {
            **writes,
            COLUMNS: warehouse.spark.createDataFrame(catalog_rows, COLUMNS.schema),
        }
    )
    return tables


def profile_columns(warehouse: Warehouse, tables: list[InferredTable]) -> DataFrame:
    """Compute counts and min/max for every stored column in one scan per table. Dates are treated as midnight UTC."""

    def build_profile_expr(column: str, data_type: str) -> str:
        value = f"`{column}`"
        number_exprs = {
            "bigint": value,
            "double": f"if(abs({value}) < double('inf'), {value}, NULL)",
        }
        time_exprs = {
            "timestamp": value,
            "date": f"timestamp_seconds(unix_date({value}) * {DAY}L)",
        }
        number_expr = f"double({number_exprs.get(data_type, 'NULL')})"
        time_expr = time_exprs.get(data_type, "timestamp(NULL)")
        return (
            f"struct('{column}' AS stored_column, count({value}) AS n_values, count_if({value} IS NULL) AS n_missing, "
            f"min({number_expr}) AS min_number, max({number_expr}) AS max_number, "
            f"min({time_expr}) AS min_time, max({time_expr}) AS max_time)"
        )

    def profile_table(table: InferredTable) -> DataFrame:
        profile_exprs = ", ".join(
            map(build_profile_expr, table.stored_columns, table.types.values())
        )
        summary = warehouse.read(table.stored).selectExpr(
            f"array({profile_exprs}) AS profiles"
        )
        return summary.select(
            lit(table.stored.name).alias("stored_table"), inline("profiles")
        )

    empty_profile = empty_frame(warehouse.spark, _PROFILE_SCHEMA)
    if not tables:
        return empty_profile
    profiles = union_by_name(map(profile_table, tables)).join(
        warehouse.read(COLUMNS), ["stored_table", "stored_column"]
    )
    return profiles.select(empty_profile.columns)


def _parse_grids(files: DataFrame) -> DataFrame:
    """Parse each file into a grid with a ``table_name``, or record why it is skipped in ``defect``."""
    unsupported = files.filter(
        ~col("file_name").rlike(_FILE_SUFFIX_PATTERN)
    ).withColumn("defect", lit("neither CSV nor JSON"))
    parsed = parse_by_extension(
        spread(files).withColumn("body", decode_utf8("content"))
    )
    has_invalid_header = size(array_except("header", lit([""]))) < size("header")
    skip_reason = when(has_invalid_header, "an empty or repeated column name").when(
        size("records") == 0, "no data rows"
    )
    return (
        union_by_name([parsed, unsupported])
        .withColumns(
            {
                "defect": coalesce("defect", skip_reason),
                "table_name": regexp_replace("file_name", _FILE_SUFFIX_PATTERN, ""),
            }
        )
        .withColumn("table_key", F.hash(when(isnull("defect"), col("table_name"))))
        .drop("content", "body")
    )


def _infer_tables(grids: DataFrame) -> list[InferredTable]:
    # Append the timestamp column so that a file with no columns still produces a table.
    columns = explode_grid_columns(
        grids.withColumn("header", array_append("header", _TIMESTAMP_COLUMN)),
        "table_name",
    )
    non_missing = evaluate_once(
        columns, present=array_except("values", lit(["", *COMMON_MISSING_TOKENS]))
    )
    type_mask = infer_common_types(
        col("present"), keep_leading_zeros=True, patterns=COMMON_PATTERNS
    )
    inferred_types = non_missing.groupBy("table_name", "column_name").agg(
        F.min("column_no"), narrowest_type(bit_and(type_mask))
    )

    tables = defaultdict(lambda: {_TIMESTAMP_COLUMN: "timestamp"})
    for table, column, _, data_type in sorted(
        inferred_types.collect(), key=lambda row: (row[0], row[2], row[1])
    ):
        tables[table].setdefault(column, data_type)
    return [InferredTable(*table) for table in tables.items()]


def _sanitize_name(name: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", name.lower())) or "unnamed"
