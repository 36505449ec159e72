"""Load each type of landed file into its target table.

``location`` points to the tables of landed file versions, or is ``landing:<folder>`` for a landing folder.
Every job returns the full table. Rejected files and their rejection reasons are recorded in ``<table>_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countyworks.ingest import datasets, undeclared
from countyworks.ingest.datasets import Dataset
from countyworks.ingest.file_loads import (
    append_each_bucket,
    append_each_version,
    replace_each_bucket,
)
from countyworks.ingest.polling import CASE_FILE_NAME
from countyworks.sinks.warehouse import Warehouse
from countyworks.sources.landing import landed_text_files, landed_workbooks

INCOME_PREFIX = "SAIPE"
FACILITY_FILE_NAME = "Urgent_Care_Facilities.csv"


def load_state_names(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every downloaded state list to the state lookup history."""
    return _append_versions(
        spark, location, warehouse, datasets.STATE_NAMES, "state_names.json"
    )


def load_county_names(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every downloaded county list to the county lookup history."""
    return _append_versions(
        spark, location, warehouse, datasets.COUNTY_NAMES, "county_names.json"
    )


def load_population_by_race(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append census counts by race. Files with any missing or non-integer count are rejected."""
    return _append_versions(
        spark,
        location,
        warehouse,
        datasets.POPULATION_BY_RACE,
        "population_by_race.json",
    )


def load_county_adjacency(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each edge list as one adjacency list per county, preserving the order in the file."""
    return _append_versions(
        spark, location, warehouse, datasets.COUNTY_ADJACENCY, "county_adjacency.csv"
    )


def load_covid_deaths(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append death counts, normalizing headers such as ``COVID-19 Deaths`` into column names."""
    return _append_versions(
        spark, location, warehouse, datasets.COVID_DEATHS, "covid_deaths.csv"
    )


def load_county_cases(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append daily case files, mapping columns by position and partitioning by landing hour."""
    return _append_versions(
        spark, location, warehouse, datasets.COUNTY_CASES, CASE_FILE_NAME
    )


def load_primary_care_access(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append physician counts, rates and ratios from the per-state rankings workbooks."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = datasets.PRIMARY_CARE_ACCESS
    file_name = col("file_name")
    workbooks = landed_workbooks(spark, location).filter(
        file_name.startswith("primary-care-") & file_name.endswith(".xlsx")
    )
    append_each_version(warehouse, dataset, workbooks)
    return warehouse.read(dataset.table).select(
        "file_id", *dataset.columns, "ingestion_time"
    )


def load_household_income(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Union each bucket's latest yearly income and poverty files by column name and append them as one load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dataset = datasets.HOUSEHOLD_INCOME
    files = landed_text_files(spark, location).filter(
        col("file_name").startswith(INCOME_PREFIX)
    )
    append_each_bucket(warehouse, dataset, files)
    return warehouse.read(dataset.table).select(
        "bucket_name", "file_id", *dataset.columns, "ingestion_time"
    )


def replace_care_facilities(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the urgent-care table from each bucket's latest valid registry file."""
    return _replace_buckets(
        spark, location, warehouse, datasets.CARE_FACILITIES, FACILITY_FILE_NAME
    )


def replace_death_counts(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the provisional death table from each bucket's latest valid release."""
    return _replace_buckets(
        spark, location, warehouse, datasets.PROVISIONAL_DEATHS, "covid_19_pdccr.csv"
    )


def load_undeclared_files(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all CSV and JSON versions with inferred schemas, into one table per file name (ignoring its year).

    Returns a profile of each stored column: type, value count, missing count, minimum and maximum. The table
    ``undeclared_columns`` records where each is stored, and ``undeclared_skipped_files`` records skip reasons.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return undeclared.profile_columns(
        warehouse, undeclared.load_files(warehouse, landed_text_files(spark, location))
    )


def _append_versions(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    dataset: Dataset,
    file_name: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    append_each_version(
        warehouse, dataset, _read_file_versions(spark, location, file_name)
    )
    load_time_col = dataset.table.partition_by or "ingestion_time"
    return warehouse.read(dataset.table).select(
        "file_id", *dataset.columns, load_time_col
    )


def _replace_buckets(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None,
    dataset: Dataset,
    file_name: str,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    replace_each_bucket(
        warehouse, dataset, _read_file_versions(spark, location, file_name)
    )
    return warehouse.read(dataset.table).select(
        "bucket_name", "file_id", *dataset.columns
    )


def _read_file_versions(
    spark: SparkSession, location: str, file_name: str
) -> DataFrame:
    return landed_text_files(spark, location).filter(col("file_name") == file_name)
