"""The derived table: death records enriched with county geometry, county name and urgent-care facilities.

Facilities are aggregated into one array per county and joined to the boundaries. That payload is replicated
to each death record only in the write task, so the replicated data is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    uuid,
    when,
)

from countyworks.concurrency import map_concurrently
from countyworks.functions.geo import geo_point
from countyworks.functions.keys import format_geoid
from countyworks.operators.columns import exact_column
from countyworks.operators.grouping import collect_sorted
from countyworks.operators.joins import fan_out_join
from countyworks.plans.loads import replace_care_facilities, replace_death_counts
from countyworks.scratch import materialize
from countyworks.sinks.replacement import DERIVED_TABLE_PROPERTIES
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import (
    DEATH_COLUMNS,
    FACILITY_COLUMNS,
    TYPICAL_FACILITY_BYTES,
    to_ddl,
    read_table,
)

DEATHS_WITH_FACILITIES = Table(
    "pdccr_ucf_joined", mode=WriteMode.REPLACE, properties=DERIVED_TABLE_PROPERTIES
)
LEGACY_DEATHS_WITH_FACILITIES = Table(
    "pdccr_ucf_joined_literal",
    mode=WriteMode.REPLACE,
    properties=DERIVED_TABLE_PROPERTIES,
)
IMPOSSIBLE_LATITUDES = Table(
    "ucf_impossible_latitudes", to_ddl(FACILITY_COLUMNS), WriteMode.REPLACE
)

_FACILITY_DETAILS = [
    name for name in FACILITY_COLUMNS if name not in ("id", "name", "x_26", "y_27")
]


def deaths_with_facilities(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the derived table from the stored deaths, boundaries and facilities."""
    return _write_derived_table(
        warehouse or Warehouse.scratch(spark), *_read_inputs(spark, location)
    )


def deaths_with_facilities_literal(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the legacy derived table, for consumers that depend on its three quirks."""
    return _write_derived_table(
        warehouse or Warehouse.scratch(spark),
        *_read_inputs(spark, location),
        legacy=True,
    )


def rebuild_derived_table(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    files_location: str | None = None,
) -> DataFrame:
    """Reload deaths and facilities from their landed files, then rebuild the derived table once both loads finish."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deaths, facilities = map_concurrently(
        spark,
        lambda load_fn: load_fn(spark, files_location or location, warehouse),
        [replace_death_counts, replace_care_facilities],
    )
    boundaries = read_table(spark, location, "county_boundaries")
    return _write_derived_table(
        warehouse, deaths.select(*DEATH_COLUMNS), boundaries, facilities
    )


def join_deaths_and_facilities(
    deaths: DataFrame,
    boundaries: DataFrame,
    facilities: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    """Return one enriched row per death record whose ``fips_code`` matches a county, preserving its input columns.

    ``deaths`` must be a scan of a stored table. The ``uuid`` is non-deterministic: write the result before relying on it.
    In ``legacy`` mode:

    * facility FIPS codes are not zero-padded, so counties in states 01 to 09 match no facility,
    * a county without facilities gets one all-null struct instead of an empty array, and
    * the count is 0 whenever the first element's name is null.
    """
    counties = materialize(
        _join_counties_and_facilities(boundaries, facilities, legacy)
    )
    # On a file scan the row ID is stable across retries, and it distinguishes even exact duplicates.
    row_id = monotonically_increasing_id().alias("_row")
    keyed_deaths = deaths.select(format_geoid("fips_code").alias("fips"), "*", row_id)
    joined = fan_out_join(
        keyed_deaths, counties, ["fips"], payload_bytes=col("n_bytes"), spread_by="_row"
    )
    county_cols = ("geo_county_geom", "geo_lsad_name", "fips")
    return joined.select(
        uuid().alias("uuid"),
        *county_cols,
        *map(exact_column, deaths.columns),
        "ucf_count",
        "ucf_ids",
    )


def facility_record() -> Column:
    """Build the facility struct used as an element of ``ucf_ids``."""
    return struct(
        "id", "name", geo_point("x_26", "y_27").alias("geog_pt"), *_FACILITY_DETAILS
    )


def legacy_facility_count(facilities: Column | str) -> Column:
    """Return the size of the facilities array, or 0 if the first element's name is null."""
    return when(get(facilities, 0)["name"].isNull(), 0).otherwise(size(facilities))


def _join_counties_and_facilities(
    boundaries: DataFrame, facilities: DataFrame, legacy: bool
) -> DataFrame:
    join_key = col("fips").cast("string") if legacy else format_geoid("fips")
    facilities_with_fips = facilities.filter(col("fips").isNotNull())
    nested = collect_sorted(
        facilities_with_fips,
        [join_key.alias("county_fips_code")],
        facility_record(),
        "ucf_ids",
    )
    default_facilities = from_json(
        lit("[{}]" if legacy else "[]"),
        nested.schema["ucf_ids"].dataType.simpleString(),
    )
    facility_count = legacy_facility_count("ucf_ids") if legacy else size("ucf_ids")
    n_bytes = (
        coalesce(octet_length("county_geom"), lit(0))
        + (size("ucf_ids") + 1.0) * TYPICAL_FACILITY_BYTES
    )
    return (
        boundaries.join(nested, "county_fips_code", "left")
        .withColumn("ucf_ids", coalesce("ucf_ids", default_facilities))
        .select(
            col("county_fips_code").alias("fips"),
            col("county_geom").alias("geo_county_geom"),
            col("lsad_name").alias("geo_lsad_name"),
            facility_count.cast("bigint").alias("ucf_count"),
            "ucf_ids",
            n_bytes.alias("n_bytes"),
        )
    )


def _read_inputs(spark: SparkSession, location: str) -> list[DataFrame]:
    return [
        read_table(spark, location, name)
        for name in ("death_counts", "county_boundaries", "care_facilities")
    ]


def _write_derived_table(
    warehouse: Warehouse,
    deaths: DataFrame,
    boundaries: DataFrame,
    facilities: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    table = LEGACY_DEATHS_WITH_FACILITIES if legacy else DEATHS_WITH_FACILITIES
    quality_report = (
        {}
        if legacy
        else {IMPOSSIBLE_LATITUDES: facilities.filter(~col("y_27").between(-90, 90))}
    )
    warehouse.commit(
        {
            table: join_deaths_and_facilities(deaths, boundaries, facilities, legacy),
            **quality_report,
        }
    )
    return warehouse.spark.table(warehouse.register(table))
