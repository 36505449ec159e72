"""County adjacency, state outlines, connected components, outbreak clusters and service regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, flatten, lit, when

from countyworks.functions.geo import is_valid_coordinate, parse_wkt_polygons
from countyworks.functions.numbers import min_count_for_rate
from countyworks.operators.dissolve import dissolve
from countyworks.operators.frames import hint_shuffle_join, spread
from countyworks.operators.graphs import (
    component_labels,
    connected_components,
    induced_subgraph_edges,
    relabel,
)
from countyworks.operators.joins import fan_out_join, lookup_join
from countyworks.operators.regions import build_regions
from countyworks.operators.skew import range_partition
from countyworks.operators.weeks import map_weekdays, explode_days
from countyworks.plans import measures
from countyworks.scratch import materialize
from countyworks.sources.tables import read_table

_DAY_SHIFT = 60


def adjacency_from_boundaries(spark: SparkSession, location: str) -> DataFrame:
    """Return county pairs that share vertices or are listed as neighbors, to reconcile the two sources.

    The self-join pairs only counties that share a vertex, and every such pair is an output row. Skewed vertices
    shared by many counties, as with duplicate geometries, are distributed across tasks.
    """
    counties = measures.read_counties(spark, location)
    points = spread(counties).select(
        "geoid",
        explode(flatten(flatten(parse_wkt_polygons("county_geom")))).alias("at"),
    )
    vertices = materialize(
        points.selectExpr("geoid AS a", "at[0] AS x", "at[1] AS y").distinct()
    )
    adjacent_pairs = (
        fan_out_join(vertices, vertices.toDF("b", "x", "y"), ["x", "y"], spread_by="a")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared"))
    )
    listed_pairs = induced_subgraph_edges(
        measures.read_borders(spark, location), counties.select("geoid")
    )
    return (
        adjacent_pairs.join(
            listed_pairs.withColumn("is_listed", lit(True)), ["a", "b"], "full"
        )
        .fillna({"n_shared": 0, "is_listed": False})
        .withColumnsRenamed({"a": "geoid_a", "b": "geoid_b"})
    )


def state_outlines(
    spark: SparkSession, location: str, tolerance_degrees: float = 0.01
) -> DataFrame:
    """Dissolve each state's counties into simplified WKT boundary lines, with one row per map tile they intersect.

    The state lies to the left of its lines, which close into rings around its mainland, islands, lakes and enclaves.
    The default tolerance is about 1 km. A state without parseable geometry has one row with a null outline.
    """
    counties = measures.read_counties(spark, location)
    states = counties.groupBy("state_fips_code").agg(
        F.max("state_name").alias("state_name"), count("*").alias("state_counties")
    )
    outlines = dissolve(
        spread(counties), "geoid", "state_fips_code", "county_geom", tolerance_degrees
    )
    return lookup_join(outlines, states, ["state_fips_code"], "right").select(
        *states.columns, *outlines.columns[1:]
    )


def adjacency_components(spark: SparkSession, location: str) -> DataFrame:
    """Label each geoid in the edge list with its connected component (land mass), identified by its lowest geoid."""
    endpoints = explode(array("fipscounty", "fipsneighbor"))
    geoids = (
        read_table(spark, location, "county_neighbors")
        .select(endpoints)
        .dropna()
        .distinct()
    )
    return connected_components(geoids, measures.read_borders(spark, location)).toDF(
        "geoid", "component", "component_size"
    )


def outbreak_clusters(
    spark: SparkSession,
    location: str,
    threshold: int = measures.HIGH_INCIDENCE_THRESHOLD,
) -> DataFrame:
    """Find daily clusters of adjacent counties with high seven-day incidence.

    All days are processed together as one graph whose nodes are the high-incidence county-days (hotspots).
    """
    weekly_cases = measures.weekly_rises(spark, location).withColumn(
        "hot_from", min_count_for_rate("population", threshold)
    )
    hotspot_cases = map_weekdays(
        "new_cases_7d", lambda new_cases: when(new_cases >= col("hot_from"), new_cases)
    )
    hotspot_weeks = weekly_cases.filter("array_max(new_cases_7d) >= hot_from").select(
        "week_start", "geoid", "population", hotspot_cases.alias("new_cases_7d")
    )
    # Integer node IDs increase by county within each day, which colocates a day's edges in the same tasks.
    node_ids = expr(
        f"transform(new_cases_7d, (rise, day) -> nvl2(rise, (bigint(day) << {_DAY_SHIFT}) + _serial, NULL))"
    )
    hotspots = range_partition(
        materialize(hotspot_weeks), ["week_start", "geoid"]
    ).withColumn("node", node_ids)

    endpoints = hotspots.select("geoid", "week_start", "node")
    edges = lookup_join(
        measures.read_borders(spark, location),
        endpoints.toDF("a", "week_start", "node_a"),
        ["a"],
    )
    edges = lookup_join(
        edges, endpoints.toDF("b", "week_start", "node_b"), ["b", "week_start"]
    )
    labels = component_labels(
        explode_days(edges, "node_a", "node_b")
        .select("node_a", "node_b")
        .toDF("a", "b")
    )
    return (
        relabel(explode_days(hotspots, "node", "new_cases_7d"), "node", labels)
        .groupBy("date", "node")
        .agg(
            F.min("geoid").alias("cluster_geoid"),
            count("*").alias("n_counties"),
            F.sum("population").alias("population"),
            F.sum("new_cases_7d").alias("new_cases_7d"),
        )
        .drop("node")
    )


def service_regions(
    spark: SparkSession,
    location: str,
    target_population: int = 500_000,
    balancing_passes: int = 4,
) -> DataFrame:
    """Assign every county to a contiguous, compact region with urgent care and roughly the target population.

    A region is identified by its lowest geoid. Counties are never split, so a large city exceeds the target.
    ``meets_goal`` is false only for an isolated component with no facility or too small a population. Each balancing
    pass may move one border county from a region to a smaller one; more passes give more even populations.
    """
    # Regions stop growing at this size; on average the final merge brings them up to the target.
    min_population = target_population * 2 // 3
    has_valid_coords = is_valid_coordinate("lon", "lat")
    county_nodes = (
        measures.read_county_points(spark, location)
        .withColumns(
            {name: when(has_valid_coords, col(name)) for name in ("lon", "lat")}
        )
        .join(
            hint_shuffle_join(
                measures.read_populations(spark, location).drop("state_fips_code")
            ),
            "geoid",
            "left",
        )
        .join(
            hint_shuffle_join(measures.facility_counts(spark, location)),
            "geoid",
            "left",
        )
        .fillna({"population": 0, "n_facilities": 0})
        .withColumnRenamed("geoid", "node")
    )
    geoids = measures.read_counties(spark, location).select("geoid")
    edges = induced_subgraph_edges(
        measures.read_borders(spark, location), hint_shuffle_join(geoids)
    )
    members = build_regions(
        county_nodes, materialize(edges), min_population, balancing_passes
    )
    regions = members.groupBy("region").agg(
        F.min("node").alias("region_geoid"),
        count("*").alias("region_counties"),
        F.sum("population").alias("region_population"),
        F.sum("n_facilities").alias("region_facilities"),
    )
    meets_goal = (col("region_population") >= min_population) & (
        col("region_facilities") > 0
    )
    assignments = (
        lookup_join(members, hint_shuffle_join(regions), ["region"])
        .drop("region")
        .withColumnRenamed("node", "geoid")
    )
    return assignments.withColumn("meets_goal", meets_goal)
