"""Warehouse maintenance: run every load, preview a refresh, and find files that were never loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, sha2, struct, when
from pyspark.sql.types import StructType

from countyworks.concurrency import map_concurrently
from countyworks.ingest import datasets
from countyworks.ingest.file_loads import parse_by_source
from countyworks.ingest.intake import accepted, read_notices
from countyworks.ingest.notice_loads import resolve_file_versions
from countyworks.ingest.source_list import PRIMARY_CARE, SOURCES
from countyworks.operators.frames import spread, union_by_name
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.plans import loads
from countyworks.plans.service import (
    download_manifest,
    fetch_manifest,
    load_recorded_publishers,
)
from countyworks.scratch import materialize
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.landing import (
    FILE_KEY,
    VERSION_ORDER,
    read_all_landed_files,
    join_file_contents,
)
from countyworks.sources.publishers import Publishers
from countyworks.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table

BOUNDARIES = Table("county_boundaries", mode=WriteMode.REPLACE)

_LOADERS = {
    datasets.STATE_NAMES: loads.load_state_names,
    datasets.COUNTY_NAMES: loads.load_county_names,
    datasets.POPULATION_BY_RACE: loads.load_population_by_race,
    datasets.HOUSEHOLD_INCOME: loads.load_household_income,
    datasets.COUNTY_ADJACENCY: loads.load_county_adjacency,
    datasets.COVID_DEATHS: loads.load_covid_deaths,
    datasets.PRIMARY_CARE_ACCESS: loads.load_primary_care_access,
    datasets.COUNTY_CASES: loads.load_county_cases,
    datasets.CARE_FACILITIES: loads.replace_care_facilities,
    datasets.PROVISIONAL_DEATHS: loads.replace_death_counts,
}

# Maps each report input table to the loaded dataset that backs it.
_REPORT_INPUTS = {
    "population_history": datasets.POPULATION_BY_RACE,
    "income_history": datasets.HOUSEHOLD_INCOME,
    "physician_history": datasets.PRIMARY_CARE_ACCESS,
    "case_reports": datasets.COUNTY_CASES,
    "care_facilities": datasets.CARE_FACILITIES,
    "death_counts": datasets.PROVISIONAL_DEATHS,
}

_LATEST_EDGES = """
SELECT county_geoid AS fipscounty, explode(neighbor_geoids) AS fipsneighbor,
       string(NULL) AS countyname, string(NULL) AS neighborname
FROM {table}
LEFT SEMI JOIN (SELECT county_geoid, max(ingestion_time) AS ingestion_time FROM {table} GROUP BY county_geoid)
USING (county_geoid, ingestion_time)
"""

_FILE_KEY_COLUMNS = ["is_workbook", *FILE_KEY]
_VERSION_KEY_COLUMNS = ["is_workbook", "file_id"]


def refresh_warehouse(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    files_location: str | None = None,
) -> DataFrame:
    """Load new files for all ten datasets and register the tables in the catalog for SQL queries and reports.

    Afterwards, any county, case or care report can use ``catalog:<database>`` as its location. Returns
    per-table counts of file versions processed so far, versions never accepted, and stored rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    map_concurrently(
        spark,
        lambda loader: loader(spark, files_location or location, warehouse),
        _LOADERS.values(),
    )
    warehouse.commit({BOUNDARIES: read_table(spark, location, BOUNDARIES.name)})
    register_report_tables(warehouse)

    def with_table_name(dataset: datasets.Dataset, df: DataFrame) -> DataFrame:
        return df.withColumn("table_name", lit(dataset.name))

    file_statuses = (
        union_by_name(
            with_table_name(dataset, warehouse.read(dataset.file_log))
            for dataset in _LOADERS
        )
        .groupBy("table_name", "file_id")
        .agg(
            every(col("reject_reason").isNotNull()).alias("is_rejected"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    row_counts = (
        with_table_name(dataset, warehouse.read(dataset.table).groupBy().count())
        for dataset in _LOADERS
    )
    return (
        union_by_name([file_statuses, *row_counts])
        .groupBy("table_name")
        .agg(
            count("file_id").alias("n_files"),
            count_if("is_rejected").alias("n_rejected"),
            F.sum("count").alias("n_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def register_report_tables(warehouse: Warehouse) -> str:
    """Register a refreshed warehouse's tables and report input views, and return their catalog location."""
    warehouse.register(BOUNDARIES)
    table_names = {dataset: warehouse.register(dataset.table) for dataset in _LOADERS}
    views = {
        view: f"SELECT {', '.join(StructType.fromDDL(SCHEMAS[view]).names)} FROM {table_names[dataset]}"
        for view, dataset in _REPORT_INPUTS.items()
    }
    views["county_neighbors"] = _LATEST_EDGES.format(
        table=table_names[datasets.COUNTY_ADJACENCY]
    )
    for view, query in views.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.database}.{view} AS {query}"
        )
    return f"{CATALOG_PREFIX}{warehouse.database}"


def preview_downloads(
    spark: SparkSession,
    location: str,
    publishers: Publishers | None = None,
    files_location: str | None = None,
) -> DataFrame:
    """Download every requested file as a dry run and compare it with the current version in the landing area.

    Landing overwrites a file without validation, even with an error page. ``effect`` is ``unreachable``, ``new``,
    ``unchanged``, ``breaks`` (a valid file would be replaced by an invalid one), ``repairs`` or ``changes``.
    """
    manifest = materialize(fetch_manifest(spark, location))
    downloads = download_manifest(
        manifest, publishers or load_recorded_publishers(spark, location)
    ).filter("landed")
    files = read_all_landed_files(spark, files_location or location)
    requested_files = manifest.withColumn(
        "is_workbook", col("source_id") == PRIMARY_CARE
    )
    current_versions = (
        max_row_per_key(files, _FILE_KEY_COLUMNS, VERSION_ORDER)
        .join(requested_files, _FILE_KEY_COLUMNS)
        .select(*_VERSION_KEY_COLUMNS, "source_id")
    )
    combined_files = union_by_name(
        df.select(*FILE_KEY, "source_id", "content", lit(side).alias("side"))
        for side, df in {
            "held": join_file_contents(current_versions, files, _VERSION_KEY_COLUMNS),
            "offered": downloads,
        }.items()
    ).withColumn("digest", sha2("content", 256))
    datasets_by_source = {
        source_id: source.dataset or datasets.CARE_FACILITIES
        for source_id, source in SOURCES.items()
    }

    def summarize_side(side: str) -> Column:
        return F.max(
            when(col("side") == side, struct("digest", "n_rows", "reject_reason"))
        ).alias(side)

    parsed = parse_by_source(spread(combined_files), datasets_by_source)
    comparison = parsed.groupBy(*FILE_KEY).agg(
        summarize_side("held"), summarize_side("offered")
    )
    current_is_valid = col("held.reject_reason").isNull()
    download_is_valid = col("offered.reject_reason").isNull()
    effect = (
        when(col("offered").isNull(), "unreachable")
        .when(col("held").isNull(), "new")
        .when(col("held.digest") == col("offered.digest"), "unchanged")
        .when(current_is_valid & ~download_is_valid, "breaks")
        .when(~current_is_valid & download_is_valid, "repairs")
        .otherwise("changes")
    )
    return manifest.join(comparison, list(FILE_KEY), "left").select(
        *FILE_KEY,
        "source_id",
        effect.alias("effect"),
        col("held.n_rows").alias("held_rows"),
        col("offered.n_rows").alias("offered_rows"),
        "offered.reject_reason",
    )


def unannounced_files(spark: SparkSession, location: str) -> DataFrame:
    """For files referenced by notices, return the versions that received no notice while they were current.

    These versions were never loaded. A version with ``is_current`` set can still be loaded by a new notice;
    the others were already overwritten and are unrecoverable if the service retains only the landing folder.
    """
    files = read_all_landed_files(spark, location)
    notices = materialize(
        accepted(read_notices(read_table(spark, location, "topic_messages")))
    )
    notified_versions = materialize(
        resolve_file_versions(notices, files)
        .select(*_FILE_KEY_COLUMNS, "file_id")
        .distinct()
    )
    versions = lookup_join(
        files.drop("content"),
        notified_versions.select(*_FILE_KEY_COLUMNS).distinct(),
        _FILE_KEY_COLUMNS,
    )
    current_versions = max_row_per_key(
        versions, _FILE_KEY_COLUMNS, VERSION_ORDER
    ).select(*_VERSION_KEY_COLUMNS, lit(True).alias("is_current"))
    return (
        versions.join(notified_versions.dropna(), _VERSION_KEY_COLUMNS, "left_anti")
        .join(current_versions, _VERSION_KEY_COLUMNS, "left")
        .select("file_id", *FILE_KEY, "landed_at", "is_current")
        .fillna({"is_current": False})
    )
