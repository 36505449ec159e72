"""County-level metrics for access to physicians and urgent care."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    regexp_extract,
    replace,
    struct,
    trim,
    try_divide,
    when,
)

from countyworks.functions.geo import is_valid_coordinate
from countyworks.functions.keys import format_geoid
from countyworks.functions.numbers import per_100k
from countyworks.operators.frontiers import nearest_sources, propagate_means
from countyworks.operators.graphs import symmetrize_edges, induced_subgraph_edges
from countyworks.operators.grouping import max_row_per_key
from countyworks.operators.joins import lookup_join
from countyworks.operators.spatial import nearest_sites, join_within_radius
from countyworks.plans import measures
from countyworks.scratch import materialize
from countyworks.sinks.replacement import DERIVED_TABLE_PROPERTIES
from countyworks.sinks.warehouse import WriteMode, Table, Warehouse
from countyworks.sources.tables import read_table

# People-per-physician ratio at or above which a county is classified as a shortage area.
SHORTAGE_RATIO = 3500

COUNTY_PROFILE = Table(
    "county_profile",
    "geoid string, state_name string, lsad_name string, population bigint, median_income bigint, "
    "poverty_rate double, physician_rate double, n_facilities bigint, n_neighbors bigint, "
    "covid_deaths bigint, cases bigint, deaths_per_100k double",
    WriteMode.REPLACE,
    properties=DERIVED_TABLE_PROPERTIES,
)


def county_profile(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one current profile row per county, aggregating each dataset to county grain before joining."""
    neighbors = (
        read_table(spark, location, "county_neighbors")
        .filter("fipscounty != fipsneighbor")
        .groupBy(col("fipscounty").alias("geoid"))
        .agg(count_distinct("fipsneighbor").alias("n_neighbors"))
    )
    peak_cases = (
        read_table(spark, location, "case_reports")
        .groupBy("fips")
        .agg(F.max("cases").alias("cases"))
    )
    income = measures.get_latest_estimates(
        measures.income_loads(spark, location), "saemhi_pt", "saepovrtall_pt"
    )
    facts = [
        measures.read_populations(spark, location).select("geoid", "population"),
        income.toDF("geoid", "median_income", "poverty_rate"),
        measures.physician_rates(spark, location),
        measures.facility_counts(spark, location),
        neighbors,
        measures.covid_deaths(spark, location).toDF("geoid", "covid_deaths"),
        peak_cases.select(format_geoid("fips").alias("geoid"), "cases"),
    ]
    profile = (
        reduce(
            lambda joined, fact: joined.join(fact, "geoid", "left"),
            facts,
            measures.read_counties(spark, location),
        )
        .fillna({"n_facilities": 0, "n_neighbors": 0})
        .withColumn("deaths_per_100k", per_100k("covid_deaths", "population"))
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.commit({COUNTY_PROFILE: profile})
    return spark.table(warehouse.register(COUNTY_PROFILE))


def physician_shortage(spark: SparkSession, location: str) -> DataFrame:
    """Parse each county's latest people-to-physician ratio, such as ``2,766:1``, and flag shortage counties."""
    history = read_table(spark, location, "physician_history").filter(
        col("county_fips_code").isNotNull()
    )
    ratio_text = col("primary_care_physicians_ratio").alias("ratio_text")
    latest = max_row_per_key(
        history,
        [col("county_fips_code").alias("geoid")],
        ["ingestion_time", ratio_text],
    )

    cleaned_ratio = replace(trim("ratio_text"), lit(","))
    people, physicians = (
        regexp_extract(
            cleaned_ratio, r"\A([0-9]{1,15}):([0-9]{1,15})\z", group
        ).try_cast("bigint")
        for group in (1, 2)
    )
    level = (
        when(people.isNull(), "unknown")
        .when(physicians == 0, "none")
        .when(people >= physicians * SHORTAGE_RATIO, "shortage")
        .otherwise("adequate")
    )
    ratio = try_divide(people, physicians)
    return latest.select(
        "geoid",
        "ratio_text",
        ratio.alias("people_per_physician"),
        level.alias("access_level"),
    )


def impute_physician_rates(spark: SparkSession, location: str) -> DataFrame:
    """Impute missing physician rates with the mean of neighboring counties, in breadth-first order.

    ``fill_round`` is the hop count to the nearest county with a reported rate. Hop counts are computed first,
    then values are propagated along the edges that lead one hop further from the reported counties.
    """
    counties = measures.read_counties(spark, location).select("geoid")
    rates = measures.physician_rates(spark, location).dropna()
    reported = materialize(rates.join(counties, "geoid").toDF("node", "value"))
    edges = symmetrize_edges(
        induced_subgraph_edges(measures.read_borders(spark, location), counties)
    )
    depths = nearest_sources(edges, reported.select("node")).select("node", "hops")

    propagation_edges = lookup_join(
        edges, depths.filter("hops > 0").toDF("b", "depth_b"), ["b"]
    )
    propagation_edges = lookup_join(
        propagation_edges, depths.toDF("a", "depth_a"), ["a"]
    ).filter("depth_a < depth_b")
    imputed = propagate_means(propagation_edges, reported).join(depths, "node")
    return counties.join(
        imputed.toDF("geoid", "physician_rate", "fill_round"), "geoid", "left"
    )


def neighborhood_care_access(spark: SparkSession, location: str) -> DataFrame:
    """Compute urgent care facilities per 100,000 people for each county combined with its adjacent counties."""
    counties = measures.read_counties(spark, location).select("geoid")
    neighbors = symmetrize_edges(measures.read_borders(spark, location)).toDF(
        "geoid", "member"
    )
    areas = neighbors.unionByName(counties.withColumn("member", col("geoid")))
    supply = measures.facility_counts(spark, location).join(
        measures.read_populations(spark, location), "geoid", "full"
    )
    is_own_county = col("member") == col("geoid")
    return (
        lookup_join(
            areas, supply.withColumnRenamed("geoid", "member"), ["member"], "left"
        )
        .fillna({"n_facilities": 0, "population": 0})
        .groupBy("geoid")
        .agg(
            F.count("*").alias("n_counties"),
            F.sum(when(is_own_county, col("n_facilities"))).alias("own_facilities"),
            F.sum("n_facilities").alias("area_facilities"),
            F.sum("population").alias("area_population"),
        )
        # Drop counties without a boundary record: they are not members of their own area, so this is null.
        .filter(col("own_facilities").isNotNull())
        .withColumn("per_100k", per_100k("area_facilities", "area_population"))
    )


def hops_to_care(spark: SparkSession, location: str) -> DataFrame:
    """Count adjacency graph hops from each county to the nearest county with urgent care, with no depth limit."""
    counties = measures.read_counties(spark, location).select("geoid")
    with_care = (
        read_table(spark, location, "care_facilities")
        .select(format_geoid("fips").alias("geoid"))
        .distinct()
    )
    edges = symmetrize_edges(
        induced_subgraph_edges(measures.read_borders(spark, location), counties)
    )
    reachable = nearest_sources(edges, counties.join(with_care, "geoid"))
    return counties.join(
        reachable.toDF("geoid", "hops", "nearest_geoid"), "geoid", "left"
    )


def nearest_facilities(
    spark: SparkSession, location: str, count: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Rank each county's nearest facilities, ignoring borders. ``place`` is 0 if none is within the radius."""
    counties = measures.read_county_points(spark, location)
    centers = counties.filter(is_valid_coordinate("lon", "lat"))
    nearest = nearest_sites(
        centers, _facility_sites(spark, location), "facility_id", count, radius_km
    )
    return (
        lookup_join(counties, nearest, ["lon", "lat"], "left")
        .select("geoid", "place", "facility_id", "distance_km")
        .fillna({"place": 0})
    )


def catchment_access(
    spark: SparkSession, location: str, radius_km: float = 30.0
) -> DataFrame:
    """Compute two-step floating catchment area (2SFCA) scores, dividing each facility by its catchment population.

    Both steps join distinct points and aggregate immediately, so the pairs are never shuffled or materialized.
    """
    point_cols = ["lon", "lat"]
    site_cols = ["site_lon", "site_lat"]
    valid_points = measures.read_county_points(spark, location).filter(
        is_valid_coordinate(*point_cols)
    )
    counties = materialize(
        valid_points.join(measures.read_populations(spark, location), "geoid")
    )
    centers = counties.groupBy(*point_cols).agg(F.sum("population").alias("people"))
    sites = _facility_sites(spark, location).groupBy(*site_cols).count()

    supply_ratios = (
        join_within_radius(centers, sites, radius_km)
        .groupBy(*site_cols, "count")
        .agg(per_100k("count", F.sum("people")).alias("share"))
    )
    scores = (
        join_within_radius(centers, supply_ratios, radius_km)
        .groupBy(*point_cols)
        .agg(
            F.sum("count").alias("n_facilities"),
            F.sum("share").alias("access_per_100k"),
        )
    )
    return (
        lookup_join(counties, scores, point_cols, "left")
        .select("geoid", "population", "n_facilities", "access_per_100k")
        .fillna({"n_facilities": 0, "access_per_100k": 0.0})
    )


def facility_site_gains(
    spark: SparkSession, location: str, radius_km: float = 15.0
) -> DataFrame:
    """Compute the unserved population that one new urgent care facility in each county would cover.

    Counties with no coverage gain are omitted. Gains overlap, so rerun this after choosing a site.
    """
    point_cols = ["lon", "lat"]
    counties = measures.read_county_points(spark, location).filter(
        is_valid_coordinate(*point_cols)
    )
    served = nearest_sites(
        counties, _facility_sites(spark, location), "facility_id", 1, radius_km
    )
    unserved = (
        lookup_join(
            counties.join(measures.read_populations(spark, location), "geoid"),
            served,
            point_cols,
            "left_anti",
        )
        .groupBy(col("lon").alias("site_lon"), col("lat").alias("site_lat"))
        .agg(F.count("*").alias("n_counties"), F.sum("population").alias("people"))
    )
    gains = (
        join_within_radius(counties.select(*point_cols).distinct(), unserved, radius_km)
        .groupBy(*point_cols)
        .agg(
            F.sum("n_counties").alias("counties_gained"),
            F.sum("people").alias("people_gained"),
        )
    )
    return lookup_join(counties, gains, point_cols).drop(*point_cols)


def _facility_sites(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate facilities by ID, keeping the smallest valid (longitude, latitude) pair for each."""
    point = struct(col("x_26").alias("site_lon"), col("y_27").alias("site_lat"))
    return (
        read_table(spark, location, "care_facilities")
        .filter(col("id").isNotNull() & is_valid_coordinate("x_26", "y_27"))
        .groupBy(col("id").alias("facility_id"))
        .agg(F.min(point).alias("point"))
        .select("facility_id", "point.*")
    )
