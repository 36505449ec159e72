"""Schemas and readers for the input tables.

A *location* is either a directory containing one ``<table>.parquet`` file or directory per table, or
``catalog:<database>`` for tables in the session's catalog.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"

CASE_COLUMNS = {
    "date": "date",
    "county": "string",
    "state": "string",
    "fips": "bigint",
    "cases": "bigint",
    "deaths": "bigint",
    "confirmed_cases": "bigint",
    "confirmed_deaths": "bigint",
    "probable_cases": "bigint",
    "probable_deaths": "bigint",
}

DEATH_COLUMNS = {
    "fips_code": "bigint",
    "data_as_of": "date",
    "indicator": "string",
    "total_deaths": "bigint",
    "covid_19_deaths": "bigint",
    "non_hispanic_white": "double",
    "non_hispanic_black": "double",
    "non_hispanic_asian": "double",
    "hispanic": "double",
    "other_race": "double",
    "footnote": "string",
}

# The registry stores longitude in x_26 and latitude in y_27.
FACILITY_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "x_26": "double",
    "y_27": "double",
    "address": "string",
    "address2": "string",
    "city": "string",
    "state": "string",
    "zip": "bigint",
    "zipp4": "bigint",
    "county": "string",
    "fips": "bigint",
    "directions": "string",
}
TYPICAL_FACILITY_BYTES = 256

# Small Area Income and Poverty Estimates (SAIPE) fields; the source uses uppercase names.
# saemhi is median income, saepovall the number of people in poverty and saepovrtall the poverty rate in percent.
# Each has a lower bound, margin of error, point estimate and upper bound.
INCOME_COLUMNS = {
    "county": "string",
    "geocat": "string",
    "geoid": "string",
    "saemhi_lb90": "bigint",
    "saemhi_moe": "bigint",
    "saemhi_pt": "bigint",
    "saemhi_ub90": "bigint",
    "saepovall_lb90": "bigint",
    "saepovall_moe": "bigint",
    "saepovall_pt": "bigint",
    "saepovall_ub90": "bigint",
    "saepovrtall_lb90": "double",
    "saepovrtall_moe": "double",
    "saepovrtall_pt": "double",
    "saepovrtall_ub90": "double",
    "saepovu_all": "bigint",
    "stabrev": "string",
    "state": "string",
    "year": "bigint",
}

# Maps the census variables for population by race to their column names.
RACE_VARIABLES = {
    "DP05_0070E": "pop_total",
    "DP05_0071E": "pop_his_or_lat",
    "DP05_0077E": "pop_whi_only_nonhis",
    "DP05_0078E": "pop_bla_only_nonhis",
    "DP05_0080E": "pop_asi_only_nonhis",
    "DP05_0079E": "pop_other__ame_ind__ala_nat_only_nonhis",
    "DP05_0081E": "pop_other__nat_haw__pac_isl_only_nonhis",
    "DP05_0082E": "pop_other__other_race_only_nonhis",
    "DP05_0083E": "pop_other__two_or_more_races_nonhis",
}
SMALL_GROUP_COUNTS = tuple(
    name for name in RACE_VARIABLES.values() if name.startswith("pop_other__")
)
POPULATION_COUNTS = (*RACE_VARIABLES.values(), "pop_other")

PHYSICIAN_COLUMNS = {
    "county_fips_code": "string",
    "state_name": "string",
    "county_name": "string",
    "num_primary_care_physicians": "double",
    "primary_care_physicians_rate": "double",
    "primary_care_physicians_ratio": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_FILE_VERSION_DDL = (
    "file_id bigint, bucket_name string, file_name string, landed_at timestamp"
)

SCHEMAS = {
    "topic_messages": "message_id bigint, topic string, publish_time timestamp, envelope string",
    "source_responses": "address string, http_status int, content binary",
    "landed_files": f"{_FILE_VERSION_DDL}, body string",
    "landed_workbooks": f"{_FILE_VERSION_DDL}, content binary",
    "death_counts": to_ddl(DEATH_COLUMNS),
    "care_facilities": to_ddl(FACILITY_COLUMNS),
    "county_boundaries": (
        "county_fips_code string, state_fips_code string, state_name string, county_name string, "
        "lsad_name string, int_point_lon double, int_point_lat double, county_geom string"
    ),
    "county_neighbors": "fipscounty string, fipsneighbor string, countyname string, neighborname string",
    "case_reports": f"{to_ddl(CASE_COLUMNS)}, ingestion_time timestamp",
    "population_history": (
        "state_fips_code string, county_fips_code string, "
        f"{to_ddl(dict.fromkeys(POPULATION_COUNTS, 'bigint'))}, ingestion_time timestamp"
    ),
    "income_history": f"{to_ddl(INCOME_COLUMNS)}, ingestion_time timestamp",
    "physician_history": f"{to_ddl(PHYSICIAN_COLUMNS)}, ingestion_time timestamp",
}


def read_table(
    spark: SparkSession, location: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or with the merged schema of its files if ``as_stored`` is set."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{table_name}")
    reader = (
        spark.read.option("mergeSchema", True)
        if as_stored
        else spark.read.schema(SCHEMAS[table_name])
    )
    return reader.parquet(f"{location}/{table_name}.parquet")


def stream_table(
    spark: SparkSession, location: str, table_name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the files added to an input table in size-limited micro-batches."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    if location.startswith(CATALOG_PREFIX):
        return reader.table(f"{location.removeprefix(CATALOG_PREFIX)}.{table_name}")
    # The streaming file source rejects a single file path, but accepts a glob that matches a file or directory.
    return reader.schema(SCHEMAS[table_name]).parquet(
        f"{location}/{{{table_name}.parquet}}"
    )
