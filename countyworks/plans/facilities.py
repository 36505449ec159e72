"""Clean, validate and export the urgent-care registry."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    stack,
    struct,
    to_json,
    when,
)

from countyworks.functions.geo import is_valid_coordinate
from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import finite_or_null
from countyworks.functions.text import normalize_name
from countyworks.operators.frames import spread
from countyworks.operators.graphs import connected_components
from countyworks.operators.grouping import collect_sorted
from countyworks.operators.joins import fan_out_join, lookup_join
from countyworks.operators.similarity import similar_texts
from countyworks.operators.spatial import join_covering_areas
from countyworks.plans import measures
from countyworks.scratch import materialize, scratch_folder
from countyworks.sinks.json_records import read_json_export, write_json_records
from countyworks.sinks.replacement import DERIVED_TABLE_PROPERTIES
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import (
    FACILITY_COLUMNS,
    TYPICAL_FACILITY_BYTES,
    to_ddl,
    read_table,
)

CLEAN_FACILITIES = Table(
    "clean_facilities",
    "facility_id bigint, member_ids array<bigint>, name string, address string, "
    "lon double, lat double, geoid string, located_by string",
    WriteMode.REPLACE,
    properties=DERIVED_TABLE_PROPERTIES,
)
FACILITIES_WITHOUT_ID = Table(
    "ucf_without_id", to_ddl(FACILITY_COLUMNS), WriteMode.REPLACE
)


def locate_facilities(spark: SparkSession, location: str) -> DataFrame:
    """Find the county whose geometry contains each facility and check it against the reported FIPS code."""
    facilities = read_table(spark, location, "care_facilities").select(
        "id", "x_26", "y_27", "fips"
    )
    has_valid_coords = is_valid_coordinate("x_26", "y_27")
    points = (
        facilities.filter(has_valid_coords)
        .select(col("x_26").alias("lon"), col("y_27").alias("lat"))
        .distinct()
    )
    county_lookup = _find_covering_counties(spark, location, points).toDF(
        "x_26", "y_27", "located_geoid"
    )
    match_status = (
        when(
            finite_or_null("x_26").isNull() | finite_or_null("y_27").isNull(),
            "no_point",
        )
        .when(~has_valid_coords, "bad_point")
        .when(col("located_geoid").isNull(), "outside")
        .when(col("fips").isNull(), "recovered")
        .when(format_geoid("fips") == col("located_geoid"), "agrees")
        .otherwise("differs")
    )
    return lookup_join(facilities, county_lookup, ["x_26", "y_27"], "left").select(
        *facilities.columns, "located_geoid", match_status.alias("verdict")
    )


def facility_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group duplicate facility ids by transitive matches on normalized name or address within a county."""
    facilities = read_table(spark, location, "care_facilities").filter(
        col("id").isNotNull()
    )
    match_keys = ["fips", "kind", "text"]
    attributes = (
        facilities.filter(col("fips").isNotNull())
        .select(
            "id",
            "fips",
            posexplode(array(normalize_name("name"), normalize_name("address"))).alias(
                "kind", "text"
            ),
        )
        .filter("text != ''")
    )
    # Linking each id to the minimum id for its match key gives the same components as linking all pairs.
    duplicate_keys = (
        attributes.groupBy(*match_keys)
        .agg(F.min("id").alias("a"), F.max("id").alias("last"))
        .filter("a < last")
    )
    edges = lookup_join(attributes, duplicate_keys, match_keys).select(
        "a", col("id").alias("b")
    )
    return connected_components(facilities.select("id").distinct(), edges).toDF(
        "id", "group_id", "group_size"
    )


def clean_facility_registry(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one deduplicated record per facility, with its member ids, corrected coordinates and resolved county.

    Deduplication prefers rows with coordinates in a county, then with a name, then the lowest id. ``located_by`` records
    how the county was resolved: the original ``point``, ``swapped`` coordinates, the ``stated`` FIPS code, or ``none``.
    Rows without an id are quarantined in ``ucf_without_id``.
    """
    registry = read_table(spark, location, "care_facilities")
    coord_cols = ["x_26", "y_27"]
    facilities = registry.filter(isnotnull("id")).select(
        "id", "name", "address", *coord_cols, "fips"
    )
    points = facilities.select(
        stack(lit(2), *coord_cols, *reversed(coord_cols)).alias("lon", "lat")
    )
    county_lookup = materialize(
        _find_covering_counties(
            spark, location, points.filter(is_valid_coordinate("lon", "lat")).distinct()
        )
    )
    for method, (x, y) in {"point": ("lon", "lat"), "swapped": ("lat", "lon")}.items():
        geo_struct = struct("lon", "lat", "geoid", lit(method).alias("located_by"))
        facilities = lookup_join(
            facilities,
            county_lookup.select(x, y, geo_struct).toDF(*coord_cols, method),
            coord_cols,
            "left",
        )

    members = lookup_join(
        facilities, facility_duplicate_groups(spark, location), ["id"]
    )
    sort_key = struct(
        isnull("place"),
        isnull("name"),
        "id",
        "name",
        "address",
        *coord_cols,
        "fips",
        "place",
    )
    deduplicated = (
        members.withColumn("place", coalesce("point", "swapped"))
        .groupBy(col("group_id").alias("facility_id"))
        .agg(
            sort_array(collect_set("id")).alias("member_ids"),
            F.min(sort_key).alias("best"),
        )
        .select(
            "*",
            "best.name",
            "best.address",
            "best.place.*",
            format_geoid("best.fips").alias("code"),
        )
    )
    known_geoids = (
        measures.read_counties(spark, location)
        .select("geoid", "geoid")
        .toDF("code", "stated")
    )
    records = lookup_join(deduplicated, known_geoids, ["code"], "left").withColumns(
        {
            "geoid": coalesce("geoid", "stated"),
            "located_by": coalesce(
                "located_by", when(isnull("stated"), "none").otherwise("stated")
            ),
        }
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.commit(
        {
            CLEAN_FACILITIES: records,
            FACILITIES_WITHOUT_ID: registry.filter(isnull("id")),
        }
    )
    return spark.table(warehouse.register(CLEAN_FACILITIES))


def similar_facility_names(
    spark: SparkSession, location: str, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all pairs of facilities in the same county with similar names, for manual review.

    Only distinct names are compared, and ids are joined back to the matches afterwards.
    """
    facilities = materialize(
        read_table(spark, location, "care_facilities")
        .select("fips", "id", normalize_name("name").alias("name"))
        .filter("fips IS NOT NULL AND id IS NOT NULL AND length(name) >= 3")
        .groupBy("fips", "id")
        .agg(F.min("name").alias("name"))
    )
    exact_matches = (
        facilities.groupBy("fips", "name")
        .count()
        .filter("count > 1")
        .select("fips", "name", "name", lit(1.0))
    )
    matches = similar_texts(facilities, "fips", "name", threshold).union(exact_matches)
    left = materialize(
        lookup_join(matches, facilities.toDF("fips", "a", "text_a"), ["fips", "text_a"])
    )
    right = facilities.toDF("fips", "b", "text_b")
    pairs = fan_out_join(left, right, ["fips", "text_b"], spread_by="a")
    return pairs.filter("text_a != text_b OR a < b").select(
        "fips",
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "similarity",
    )


def export_json_records(
    spark: SparkSession, location: str, export_folder: str | None = None
) -> DataFrame:
    """Export facilities with their neighboring counties as JSON Lines, and read the export back."""
    edges = (
        read_table(spark, location, "county_neighbors")
        .select("fipscounty", "fipsneighbor")
        .dropna()
        .distinct()
    )
    neighbors = collect_sorted(
        edges, ["fipscounty"], col("fipsneighbor"), "neighbor_geoids"
    )
    # Wrap the FIPS code in a struct to make the join key null-safe.
    facilities = read_table(spark, location, "care_facilities").withColumn(
        "code", struct("fips")
    )
    fips_codes = facilities.select(
        "code", format_geoid("fips").alias("fipscounty")
    ).distinct()
    neighbor_lookup = fips_codes.join(neighbors, "fipscounty", "left").select(
        "code", coalesce("neighbor_geoids", array()).alias("neighbor_geoids")
    )
    records = fan_out_join(
        facilities.withColumn("row_no", monotonically_increasing_id()),
        materialize(neighbor_lookup),
        ["code"],
        payload_bytes=octet_length(to_json("neighbor_geoids")) + TYPICAL_FACILITY_BYTES,
        spread_by="row_no",
    ).select("id", "name", "x_26", "y_27", "fips", "directions", "neighbor_geoids")
    export_folder = export_folder or f"{scratch_folder(spark)}/facilities"
    write_json_records(records, export_folder)
    return read_json_export(spark, export_folder, records.schema)


def _find_covering_counties(
    spark: SparkSession, location: str, points: DataFrame
) -> DataFrame:
    """Return ``lon``, ``lat`` and the lowest covering ``geoid`` for distinct input points, dropping unmatched ones."""
    matches = join_covering_areas(
        points, spread(measures.read_counties(spark, location)), "geoid", "county_geom"
    )
    return matches.groupBy("lon", "lat").agg(F.min("geoid").alias("geoid"))
