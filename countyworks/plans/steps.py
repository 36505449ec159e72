"""Individual steps of the load jobs and the derived table build, each runnable on its own.

They expose intermediate results, which is the quickest way to find where a row was dropped, and
serve as templates for a new dataset or derived table. Unless ``loaded_at`` is given, a snapshot's
ingestion time is the landing time of the location's most recent file.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    uuid,
    when,
)

from countyworks.functions.dates import hour_label, load_timestamp
from countyworks.functions.geo import geo_point
from countyworks.functions.keys import format_geoid, extract_state_fips
from countyworks.functions.numbers import row_sum
from countyworks.functions.text import normalize_header, decode_utf8
from countyworks.ingest import datasets
from countyworks.ingest.intake import read_notices, read_requests
from countyworks.operators.binding import bind_by_name
from countyworks.operators.columns import (
    cast_strictly,
    drop_exact,
    normalize_names,
    rename_exact,
    select_exact,
)
from countyworks.operators.frames import spread, union_by_name
from countyworks.operators.grouping import collect_sorted, collect_in_order
from countyworks.operators.joins import lookup_join
from countyworks.plans import measures
from countyworks.plans.derived import facility_record, legacy_facility_count
from countyworks.plans.loads import FACILITY_FILE_NAME, INCOME_PREFIX
from countyworks.scratch import materialize
from countyworks.sinks.history import append_history
from countyworks.sinks.replacement import materialize_query
from countyworks.sinks.skipped import record_skipped_files, skipped_files_table
from countyworks.sinks.warehouse import Table, Warehouse
from countyworks.sources.grids import (
    parse_csv,
    parse_values_json,
    select_positions,
    stack_grids,
    filter_well_formed,
)
from countyworks.sources.landing import landed_text_files, landed_workbooks
from countyworks.sources.tables import (
    DEATH_COLUMNS,
    FACILITY_COLUMNS,
    INCOME_COLUMNS,
    PHYSICIAN_COLUMNS,
    RACE_VARIABLES,
    SMALL_GROUP_COUNTS,
    read_table,
)
from countyworks.sources.workbooks import parse_sheet

UNREADABLE_MEASURE_SHEETS = skipped_files_table("unreadable_measure_sheets")
MALFORMED_INCOME_FILES = skipped_files_table("malformed_income_files")
MALFORMED_DEATH_FILES = skipped_files_table("malformed_death_files")
REJECTED_INCOME_FILES = skipped_files_table("rejected_income_files")
REJECTED_POPULATION_FILES = skipped_files_table("rejected_population_files")


def message_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Validate every request and notice as the service would, and return its reject reason, if any."""
    messages = read_table(spark, location, "topic_messages")
    validated = union_by_name(
        reader(messages) for reader in (read_requests, read_notices)
    )
    return validated.select("message_id", "topic", "reject_reason")


def measure_sheet_records(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the raw cells of each measure sheet's data rows. Workbooks missing the sheet are quarantined."""
    sheets = _read_measure_sheets(spark, location, warehouse)
    return sheets.select("file_id", posexplode("records").alias("record_no", "cells"))


def physician_cells(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the measure sheet cells used by the physician load, before casting and value validation."""
    sheets = _read_measure_sheets(
        spark, location, warehouse, datasets.PHYSICIAN_POSITIONS
    )
    return select_positions(
        sheets, {name: index for index, name in enumerate(PHYSICIAN_COLUMNS)}, "file_id"
    )


def income_records(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all income records as strings, without echoed request parameters. Malformed files are quarantined.

    The drop is case-sensitive: ``state`` and ``county`` are removed, while ``STATE`` and ``COUNTY`` are kept.
    """
    grids = parse_values_json(
        _read_income_files(spark, location).withColumn("body", decode_utf8("content"))
    )
    records = stack_grids(
        _quarantine_invalid_files(grids, "defect", warehouse, MALFORMED_INCOME_FILES),
        "file_id",
    )
    return drop_exact(
        records,
        [name for name in ("state", "county", "time") if name in records.columns],
    )


def population_counts(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return population counts as integers under their source column names. Invalid files are quarantined."""
    files = spread(
        landed_text_files(spark, location).filter(
            col("file_name") == "population_by_race.json"
        )
    )
    validated = datasets.POPULATION_BY_RACE.parse(
        files.withColumn("text", decode_utf8("content"))
    ).drop("rows")
    valid_files = _quarantine_invalid_files(
        validated, "reject_reason", warehouse, REJECTED_POPULATION_FILES
    )
    grids = parse_values_json(valid_files.withColumnRenamed("text", "body"))
    raw_records = stack_grids(
        grids, "file_id", names=["state", "county", *RACE_VARIABLES]
    )
    return cast_strictly(
        raw_records,
        dict.fromkeys(RACE_VARIABLES, "bigint"),
        required=list(RACE_VARIABLES),
    )


def death_records(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all death records as strings under their normalized header names. Malformed files are quarantined."""
    files = spread(
        landed_text_files(spark, location).filter(
            col("file_name") == "covid_deaths.csv"
        )
    )
    grids = parse_csv(files.withColumn("body", decode_utf8("content")))
    has_name_collision = size(
        array_distinct(transform("header", normalize_header))
    ) < size("header")
    validated = grids.withColumn(
        "defect",
        coalesce("defect", when(has_name_collision, "names collide once normalized")),
    )
    grids = _quarantine_invalid_files(
        validated, "defect", warehouse, MALFORMED_DEATH_FILES
    )
    grids = grids.withColumn("names", sort_array("header"))
    distinct_headers = sorted(
        names for (names,) in grids.select("names").distinct().collect()
    ) or [[]]
    return union_by_name(
        normalize_names(
            stack_grids(
                grids.filter(col("names") == lit(names)), "file_id", names=names
            )
        )
        for names in distinct_headers
    )


def edge_codes(spark: SparkSession, location: str) -> DataFrame:
    """Select the two FIPS code columns of the edge list."""
    return select_exact(
        read_table(spark, location, "county_neighbors"), ["fipscounty", "fipsneighbor"]
    )


def edges_by_geoid(spark: SparkSession, location: str) -> DataFrame:
    """Rename the edge list's FIPS code columns to match the warehouse tables."""
    column_mapping = {"fipscounty": "county_geoid", "fipsneighbor": "neighbor_geoid"}
    return rename_exact(read_table(spark, location, "county_neighbors"), column_mapping)


def neighbor_lists(spark: SparkSession, location: str) -> DataFrame:
    """Collect each county's neighbours, preserving duplicates and the row order of the stored edge list."""
    row_position = struct("_metadata.file_path", "_metadata.row_index").alias("place")
    edges = read_table(spark, location, "county_neighbors").select(
        "fipscounty", "fipsneighbor", row_position
    )
    adjacency_lists = collect_in_order(
        edges, "fipscounty", "fipsneighbor", "place", "neighbor_geoids"
    )
    return adjacency_lists.withColumnRenamed("fipscounty", "county_geoid")


def other_population_sums(spark: SparkSession, location: str) -> DataFrame:
    """Return each population row's stored ``pop_other`` and the sum of its four components."""
    loads = measures.population_loads(spark, location)
    return loads.select(
        "geoid",
        "ingestion_time",
        "pop_other",
        row_sum(SMALL_GROUP_COUNTS).alias("sum_of_parts"),
    )


def all_income_estimates(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Union the income history with the landed rows, which have a ``file_id``. Invalid files are quarantined."""
    parsed = datasets.HOUSEHOLD_INCOME.parse(_read_income_files(spark, location))
    parsed = _quarantine_invalid_files(
        parsed, "reject_reason", warehouse, REJECTED_INCOME_FILES
    )
    landed = parsed.select(
        "file_id", col("landed_at").alias("ingestion_time"), inline("rows")
    )
    return union_by_name([read_table(spark, location, "income_history"), landed])


def stamped_deaths(
    spark: SparkSession, location: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and hour for the given load time to every death row."""
    loaded_at = loaded_at or _get_latest_landing_time(spark, location)
    deaths = read_table(spark, location, "death_counts").withColumn(
        "ingestion_time", load_timestamp(loaded_at)
    )
    return deaths.withColumn("ingestion_hour", hour_label("ingestion_time"))


def archive_facilities(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append a snapshot of the facility registry to a history table, since each reload overwrites the registry."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loaded_at = loaded_at or _get_latest_landing_time(spark, location)
    facilities = read_table(spark, location, "care_facilities")
    return warehouse.read(
        append_history(
            warehouse, "ucf_history", facilities, FACILITY_COLUMNS, loaded_at=loaded_at
        )
    )


def archive_deaths_by_hour(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append a snapshot of the death counts to a history table partitioned by ingestion hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loaded_at = loaded_at or _get_latest_landing_time(spark, location)
    deaths = read_table(spark, location, "death_counts")
    table = append_history(
        warehouse,
        "pdccr_history",
        deaths,
        DEATH_COLUMNS,
        loaded_at=loaded_at,
        by_hour=True,
    )
    return warehouse.read(table)


def archive_neighbor_lists(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append the neighbour lists to a history table with a required key and an array column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loaded_at = loaded_at or _get_latest_landing_time(spark, location)
    adjacency_lists = neighbor_lists(spark, location)
    columns = {"county_geoid": "string", "neighbor_geoids": "array<string>"}
    table = append_history(
        warehouse,
        "neighbor_lists",
        adjacency_lists,
        columns,
        required=["county_geoid"],
        loaded_at=loaded_at,
    )
    return warehouse.read(table)


def archive_income_files(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append all well-formed income files to a history table, inferring the schema so that no value is rejected.

    Malformed files are quarantined.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    loaded_at = loaded_at or _get_latest_landing_time(spark, location)
    grids = parse_values_json(
        _read_income_files(spark, location).withColumn("body", decode_utf8("content"))
    )
    source_names = [name.upper() for name in INCOME_COLUMNS]
    parsed = bind_by_name(
        grids,
        dict.fromkeys(INCOME_COLUMNS, "string"),
        source_names,
        allow_absent=True,
        allow_extra=True,
    )
    raw_records = _quarantine_invalid_files(
        parsed, "reject_reason", warehouse, MALFORMED_INCOME_FILES
    ).select(inline("rows"))
    return warehouse.read(
        append_history(warehouse, "raw_income", raw_records, loaded_at=loaded_at)
    )


def case_report_geoids(spark: SparkSession, location: str) -> DataFrame:
    """Count case reports per integer county FIPS code and add the geoid join key."""
    report_counts = (
        read_table(spark, location, "case_reports")
        .groupBy("fips")
        .agg(count("*").alias("n_reports"))
    )
    return report_counts.withColumn("geoid", format_geoid("fips"))


def keyed_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Return the death rows with the geoid as the first column and the state FIPS code as the last."""
    geoid = format_geoid("fips_code")
    deaths = read_table(spark, location, "death_counts")
    return deaths.select(
        geoid.alias("geoid"), "*", extract_state_fips(geoid).alias("state_fips_code")
    )


def deaths_in_known_counties(spark: SparkSession, location: str) -> DataFrame:
    """Return death rows that match a county boundary, with the county name. Only these reach the derived table."""
    county_names = measures.read_counties(spark, location).select("geoid", "lsad_name")
    return lookup_join(keyed_deaths(spark, location), county_names, ["geoid"])


def identified_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Add a random ``uuid`` to each matched death row, materializing the result so IDs are stable across reads."""
    return materialize(
        deaths_in_known_counties(spark, location).select(uuid().alias("uuid"), "*")
    )


def deaths_with_facility_counts(spark: SparkSession, location: str) -> DataFrame:
    """Look up facility counts using only the death rows' IDs and join keys, then join them back by ID."""
    deaths = identified_deaths(spark, location)
    counts = lookup_join(
        deaths.select("uuid", "geoid"),
        measures.facility_counts(spark, location),
        ["geoid"],
        "left",
    )
    return deaths.join(counts.drop("geoid").fillna(0), "uuid").drop("uuid")


def facility_points(spark: SparkSession, location: str) -> DataFrame:
    """Return each facility's coordinates and, if they are valid, the corresponding geographic point."""
    facilities = read_table(spark, location, "care_facilities")
    return facilities.select(
        "id", "x_26", "y_27", geo_point("x_26", "y_27").alias("geog_pt")
    )


def facility_records(spark: SparkSession, location: str) -> DataFrame:
    """Return each facility as the struct stored in the derived table."""
    return read_table(spark, location, "care_facilities").select(
        format_geoid("fips").alias("geoid"), facility_record().alias("facility")
    )


def facilities_by_county(spark: SparkSession, location: str) -> DataFrame:
    """Collect the facility structs into a sorted array for each county code in the registry."""
    return collect_sorted(
        facility_records(spark, location).filter("geoid IS NOT NULL"),
        ["geoid"],
        col("facility"),
        "ucf_ids",
    )


def first_facility_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the first facility name in each registry file version. The legacy count depends on this name."""
    first_name = get("rows", 0)["name"].alias("first_name")
    return _parse_registry_versions(spark, location).select(
        "file_id", first_name, "reject_reason"
    )


def legacy_facility_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each registry version's actual facility count and its legacy count, which may report it as empty."""
    counts = array_size("rows").alias("n_listed"), legacy_facility_count("rows").alias(
        "legacy_count"
    )
    return _parse_registry_versions(spark, location).select(
        "file_id", *counts, "reject_reason"
    )


def legacy_facility_matches(spark: SparkSession, location: str) -> DataFrame:
    """Left join counties to facilities on the legacy, unpadded join key."""
    facilities = read_table(spark, location, "care_facilities").withColumn(
        "geoid", col("fips").cast("string")
    )
    counties = measures.read_counties(spark, location).select("geoid")
    return lookup_join(
        counties, facilities.select("geoid", "id", "name"), ["geoid"]
    ).unionByName(
        counties.join(facilities.select("geoid").distinct(), "geoid", "left_anti"),
        allowMissingColumns=True,
    )


def latest_release_deaths(spark: SparkSession, location: str) -> DataFrame:
    """Return the death rows of each known county's latest release. The join is materialized once and read twice."""
    return spark.sql(
        """
        WITH latest AS (SELECT geoid, max(data_as_of) AS data_as_of FROM {deaths} GROUP BY geoid)
        SELECT * FROM {deaths} LEFT SEMI JOIN latest USING (geoid, data_as_of)
        """,
        deaths=materialize(deaths_in_known_counties(spark, location)),
    )


def store_state_death_totals(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the published COVID-19 death totals per state and release to a derived table defined in SQL."""
    return materialize_query(
        warehouse or Warehouse.scratch(spark),
        "state_death_totals",
        """
        SELECT state_fips_code, data_as_of, count(deaths) AS n_counties, sum(deaths) AS deaths
        FROM (SELECT state_fips_code, geoid, data_as_of, max(covid_19_deaths) AS deaths FROM {deaths} GROUP BY ALL)
        GROUP BY ALL
        """,
        deaths=deaths_in_known_counties(spark, location),
    )


def _get_latest_landing_time(spark: SparkSession, location: str) -> datetime | None:
    (micros,) = (
        landed_text_files(spark, location).agg(unix_micros(F.max("landed_at"))).first()
    )
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
    )


def _quarantine_invalid_files(
    parsed: DataFrame, reason_column: str, warehouse: Warehouse | None, table: Table
) -> DataFrame:
    """Record files with a non-null ``reason_column`` in ``table`` and return the valid files."""
    validated = materialize(
        parsed.drop("content", "body").withColumnRenamed(reason_column, "defect")
    )
    record_skipped_files(
        warehouse or Warehouse.scratch(parsed.sparkSession), table, validated
    )
    return filter_well_formed(validated)


def _read_measure_sheets(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    positions: Sequence[int] = (),
) -> DataFrame:
    layout = (datasets.MEASURE_SHEET, datasets.MEASURE_TITLE_ROWS, positions)
    sheets = parse_sheet(spread(landed_workbooks(spark, location)), *layout)
    return _quarantine_invalid_files(
        sheets, "defect", warehouse, UNREADABLE_MEASURE_SHEETS
    )


def _parse_registry_versions(spark: SparkSession, location: str) -> DataFrame:
    files = spread(
        landed_text_files(spark, location).filter(
            col("file_name") == FACILITY_FILE_NAME
        )
    )
    return datasets.CARE_FACILITIES.parse(files).withColumn(
        "rows", when(isnull("reject_reason"), col("rows"))
    )


def _read_income_files(spark: SparkSession, location: str) -> DataFrame:
    return spread(
        landed_text_files(spark, location).filter(
            col("file_name").startswith(INCOME_PREFIX)
        )
    )
