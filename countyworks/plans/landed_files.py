"""Profile landed files: cell extraction, schema inference, validation and change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_remove,
    bit_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    inline,
    length,
    lit,
    sha2,
    sort_array,
    transform,
    unhex,
    when,
)

from countyworks.functions.inference import (
    narrowest_type,
    infer_candidate_types,
    infer_common_types,
)
from countyworks.functions.text import (
    MISSING_TOKENS,
    matches_type,
    normalize_header,
    decode_utf8,
)
from countyworks.ingest.intake import accepted
from countyworks.ingest.source_list import INCOME_YEARS
from countyworks.operators.binding import bind_by_name
from countyworks.operators.frames import spread, union_by_name
from countyworks.operators.joins import lookup_join
from countyworks.operators.sequences import with_previous
from countyworks.plans.loads import FACILITY_FILE_NAME, INCOME_PREFIX
from countyworks.scratch import materialize
from countyworks.sinks.skipped import record_skipped_files, skipped_files_table
from countyworks.sinks.warehouse import Warehouse
from countyworks.sources.grids import (
    explode_grid_cells,
    explode_grid_columns,
    parse_by_extension,
    parse_csv,
    parse_values_json,
    filter_well_formed,
)
from countyworks.sources.landing import (
    FILE_KEY,
    VERSION_ORDER,
    get_latest_versions,
    landed_text_files,
    landed_workbooks,
    join_file_contents,
)
from countyworks.sources.workbooks import parse_cells

MALFORMED_JSON_FILES = skipped_files_table("malformed_json_files")
UNREADABLE_WORKBOOKS = skipped_files_table("unreadable_workbooks")


def scan_values_json(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each value in the header-first JSON files with its file, row and column. Record malformed files."""
    grids = materialize(
        parse_values_json(_read_text_files(spark, location, ending=".json")).drop(
            "content", "body"
        )
    )
    record_skipped_files(
        warehouse or Warehouse.scratch(spark), MALFORMED_JSON_FILES, grids
    )
    return explode_grid_cells(filter_well_formed(grids), "file_id").filter(
        col("row_no").isNotNull()
    )


def scan_workbook_cells(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the non-empty cells from all sheets of every workbook. Record unreadable workbooks."""
    workbooks = materialize(parse_cells(spread(landed_workbooks(spark, location))))
    record_skipped_files(
        warehouse or Warehouse.scratch(spark), UNREADABLE_WORKBOOKS, workbooks
    )
    return workbooks.select("file_id", inline("cells"))


def audit_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Classify each text file version as valid, header-only, empty, HTML error page, unknown format or malformed."""
    files = _read_text_files(spark, location)
    has_known_format = col("file_name").endswith(".json") | col("file_name").endswith(
        ".csv"
    )
    audit_status = (
        when(col("body") == "", "empty")
        .when(col("body").startswith("<"), "html")
        .when(~has_known_format, "unknown_format")
        .when(col("defect").isNotNull(), "malformed")
        .when(F.size("records") == 0, "header_only")
        .otherwise("ok")
    )
    is_well_formed = col("verdict").isin("ok", "header_only")
    latest_versions = get_latest_versions(landed_text_files(spark, location)).select(
        "file_id", lit(True).alias("is_current")
    )
    return (
        union_by_name([parse_by_extension(files), files.filter(~has_known_format)])
        .withColumn("verdict", audit_status)
        .select(
            "file_id",
            "verdict",
            length("content").cast("bigint").alias("n_bytes"),
            when(is_well_formed, F.size("header")).alias("n_columns"),
            when(is_well_formed, F.size("records")).cast("bigint").alias("n_rows"),
        )
        .join(latest_versions, "file_id", "left")
        .fillna({"is_current": False})
    )


def header_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find file versions with added, removed or reordered columns. Malformed downloads are skipped."""
    headers = materialize(
        _parse_valid_grids(spark, location).select(*FILE_KEY, *VERSION_ORDER, "header")
    )
    new_header = col("header")
    old_header = col("previous.header")
    return (
        with_previous(headers, FILE_KEY, VERSION_ORDER, ["header"])
        .filter(new_header != old_header)
        .select(
            "file_id",
            col("previous.file_id").alias("previous_file_id"),
            *FILE_KEY,
            sort_array(array_except(new_header, old_header)).alias("added_columns"),
            sort_array(array_except(old_header, new_header)).alias("removed_columns"),
            (
                array_intersect(new_header, old_header)
                != array_intersect(old_header, new_header)
            ).alias("reordered"),
        )
    )


def shrunken_files(
    spark: SparkSession, location: str, min_drop_percent: int = 10
) -> DataFrame:
    """Find well-formed versions with at least ``min_drop_percent``% fewer rows than the previous well-formed one.

    A download truncated at a line boundary passes validation, so an overwrite load would lose the missing rows.
    """
    row_counts = _parse_valid_grids(spark, location).select(
        *FILE_KEY, *VERSION_ORDER, F.size("records").alias("n_rows")
    )
    previous_count = col("previous.n_rows").cast("bigint")
    return (
        with_previous(materialize(row_counts), FILE_KEY, VERSION_ORDER, ["n_rows"])
        .filter(
            (previous_count > col("n_rows"))
            & (
                (previous_count - col("n_rows")) * 100
                >= previous_count * min_drop_percent
            )
        )
        .select(
            "file_id",
            col("previous.file_id").alias("previous_file_id"),
            *FILE_KEY,
            col("n_rows").cast("bigint"),
            previous_count.alias("previous_rows"),
        )
    )


def infer_csv_schemas(
    spark: SparkSession,
    location: str,
    text_columns: tuple[str, ...] = ("fipscounty", "fipsneighbor"),
) -> DataFrame:
    """Infer normalized column names and types for each CSV version. ``text_columns`` remain strings."""
    grids = filter_well_formed(
        parse_csv(_read_text_files(spark, location, ending=".csv"), MISSING_TOKENS)
    )
    columns = explode_grid_columns(
        grids.withColumn("names", transform("header", normalize_header)),
        "file_id",
        "names",
    )
    raw_name = col("column_name")
    normalized_name = normalize_header("column_name")
    inferred_type = narrowest_type(when(~raw_name.isin(*text_columns), col("types")))
    return columns.withColumn("types", infer_common_types(col("values"))).select(
        "file_id",
        "column_no",
        raw_name.alias("raw_name"),
        normalized_name.alias("column_name"),
        (F.size("names") - F.size(array_remove("names", normalized_name)) > 1).alias(
            "collides"
        ),
        inferred_type.alias("data_type"),
        (col("n_rows") - F.size("values")).alias("n_missing"),
    )


def infer_income_types(spark: SparkSession, location: str) -> DataFrame:
    """Infer the merged schema of each bucket's latest income files. Codes with leading zeros remain strings."""
    grids = filter_well_formed(_parse_current_income_grids(spark, location))
    # Append a null-named sentinel column to each file to get the bucket's total row count in the same pass.
    grids_with_sentinel = grids.withColumn(
        "header", array_append("header", lit(None).cast("string"))
    )
    column_stats = materialize(
        explode_grid_cells(grids_with_sentinel, "bucket_name")
        .groupBy("bucket_name", "column_name")
        .agg(
            narrowest_type(
                bit_and(
                    infer_candidate_types(col("cell_value"), keep_leading_zeros=True)
                )
            ).alias("data_type"),
            count("cell_value").alias("n_values"),
            count("row_no").alias("n_rows"),
        )
    )
    is_data_column = col("column_name").isNotNull()
    bucket_row_counts = column_stats.filter(~is_data_column).select(
        "bucket_name", "n_rows"
    )
    return (
        lookup_join(
            column_stats.filter(is_data_column).drop("n_rows"),
            bucket_row_counts,
            ["bucket_name"],
        )
        .withColumn("n_missing", col("n_rows") - col("n_values"))
        .drop("n_rows")
    )


def unchanged_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Count each file's downloads that are identical to the previous version. Shuffles digests instead of contents."""
    digest = unhex(sha2("content", 256)).alias("digest")
    size = length("content").alias("n_bytes")
    versions = union_by_name(
        reader(spark, location).select(
            lit(kind).alias("kind"), *FILE_KEY, *VERSION_ORDER, digest, size
        )
        for kind, reader in {
            "text": landed_text_files,
            "workbook": landed_workbooks,
        }.items()
    )
    is_unchanged = col("digest").eqNullSafe(col("previous.digest"))
    return (
        with_previous(
            materialize(versions),
            ["kind", *FILE_KEY],
            VERSION_ORDER,
            ["digest", "n_bytes"],
        )
        .groupBy("kind", *FILE_KEY)
        .agg(
            count("*").alias("n_versions"),
            count_distinct("digest").alias("n_contents"),
            count_if(is_unchanged).alias("n_unchanged"),
            F.sum(when(is_unchanged, col("n_bytes")).otherwise(0)).alias(
                "wasted_bytes"
            ),
            F.max(when(~is_unchanged, col("landed_at"))).alias("last_changed_at"),
        )
    )


def facility_file_changes(spark: SparkSession, location: str) -> DataFrame:
    """Diff each bucket's consecutive valid registry files to find opened, closed and edited facilities."""
    files = _read_text_files(spark, location).filter(
        col("file_name") == FACILITY_FILE_NAME
    )
    facility_columns = ["id", "name", "address", "fips"]
    parsed_files = bind_by_name(
        parse_csv(files), dict.fromkeys(facility_columns, "string"), allow_extra=True
    )
    versions = materialize(
        accepted(parsed_files).select("bucket_name", *VERSION_ORDER, "rows")
    )

    # A version can belong to two pairs: it is the newer file in one and the older file in the next.
    pair_keys = ["bucket_name", "file_id", "previous_file_id"]
    pair_members = (
        with_previous(versions, ["bucket_name"], VERSION_ORDER)
        .filter(col("previous").isNotNull())
        .withColumn("previous_file_id", col("previous.file_id"))
        .select(*pair_keys, explode(array("file_id", "previous_file_id")).alias("side"))
    )
    is_newer_version = col("side") == col("file_id")
    change_type = when(~bool_or("before"), "opened").when(~bool_or("after"), "closed")
    return (
        pair_members.join(versions.select(col("file_id").alias("side"), "rows"), "side")
        .select(*pair_keys, "side", inline("rows"))
        .filter(col("id").isNotNull() & matches_type(col("id"), "bigint"))
        .withColumn("id", col("id").try_cast("bigint"))
        .groupBy(*pair_keys, *facility_columns)
        .agg(
            bool_or(~is_newer_version).alias("before"),
            bool_or(is_newer_version).alias("after"),
        )
        .groupBy(*pair_keys, "id")
        .agg(
            change_type.when(bool_or(col("before") != col("after")), "edited").alias(
                "change_type"
            )
        )
        .filter(col("change_type").isNotNull())
    )


def missing_income_years(spark: SparkSession, location: str) -> DataFrame:
    """List the yearly income files to download again because the latest version is missing, malformed or has no rows."""
    file_name = format_string(f"{INCOME_PREFIX}_%d.json", "year").alias("file_name")
    expected_files = (
        landed_text_files(spark, location)
        .select("bucket_name")
        .distinct()
        .select(
            "*", explode(lit(list(INCOME_YEARS)).cast("array<bigint>")).alias("year")
        )
        .select("*", file_name)
    )
    failure_reason = when(col("defect").isNotNull(), "malformed").when(
        F.size("records") == 0, "no_rows"
    )
    latest_files = _parse_current_income_grids(spark, location).select(
        *FILE_KEY, "file_id", failure_reason.alias("problem")
    )
    return (
        expected_files.join(latest_files, list(FILE_KEY), "left")
        .withColumn(
            "problem", when(col("file_id").isNull(), "absent").otherwise(col("problem"))
        )
        .filter(col("problem").isNotNull())
        .select("bucket_name", "year", "problem", "file_id")
    )


def _read_text_files(
    spark: SparkSession, location: str, ending: str | None = None
) -> DataFrame:
    files = landed_text_files(spark, location)
    if ending:
        files = files.filter(col("file_name").endswith(ending))
    return spread(files).withColumn("body", decode_utf8("content"))


def _parse_current_income_grids(spark: SparkSession, location: str) -> DataFrame:
    files = landed_text_files(spark, location).filter(
        col("file_name").startswith(INCOME_PREFIX)
    )
    latest_files = join_file_contents(
        get_latest_versions(files).select("file_id"), spread(files), ["file_id"]
    )
    return parse_values_json(latest_files.withColumn("body", decode_utf8("content")))


def _parse_valid_grids(spark: SparkSession, location: str) -> DataFrame:
    """Parse text files and return the well-formed ones, excluding HTML error pages that would parse as valid CSV."""
    return filter_well_formed(
        parse_by_extension(
            _read_text_files(spark, location).filter(~col("body").startswith("<"))
        )
    )
