"""Spatial joins, implemented as equi-joins on grid cells followed by an exact spatial predicate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asin,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    radians,
    sequence,
    transform,
    when,
)

from countyworks.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    ring_segments,
    polygon_covers_point,
    parse_wkt_polygons,
)
from countyworks.operators.frames import evaluate_once
from countyworks.operators.grouping import top_n_per_key
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

_SMALLEST_CELL_DEGREES = 4.0**-10
_SIDES_PER_BAND = 64
_MAX_BANDS = 8


def join_covering_areas(
    points: DataFrame, areas: DataFrame, key_col: str, wkt_col: str
) -> DataFrame:
    """Join points (``lon``, ``lat``) to the ``key_col`` of each covering area, using a planar point-in-polygon test.

    Each polygon is indexed on a grid scaled to its extent, so very large or very small polygons do not degrade
    the join. Each cell keeps only the segments that a ray cast from inside it can intersect.
    """
    polygons = areas.select(
        key_col, explode(parse_wkt_polygons(wkt_col)).alias("rings")
    )
    with_segments = evaluate_once(
        polygons, sides=flatten(transform("rings", ring_segments))
    )
    with_bbox = evaluate_once(
        with_segments.drop("rings"),
        west=greatest(array_min("sides.x1"), lit(-180.0)),
        east=least(array_max("sides.x1"), lit(180.0)),
        south=greatest(array_min("sides.y1"), lit(-90.0)),
        north=least(array_max("sides.y1"), lit(90.0)),
    ).filter("west <= east AND south <= north")

    # Cell sizes are powers of four, which keeps division exact and the number of distinct sizes small.
    extent = greatest(
        col("east") - col("west"),
        col("north") - col("south"),
        lit(_SMALLEST_CELL_DEGREES),
    )
    n_bands = least(ceil(F.size("sides") / _SIDES_PER_BAND), lit(_MAX_BANDS))
    size = col("cell_size")

    def explode_cell_range(min_col: str, max_col: str) -> Column:
        return explode(sequence(floor(col(min_col) / size), floor(col(max_col) / size)))

    def overlaps_band(segment: Column) -> Column:
        bottom = col("cell_y") * size
        return (greatest(segment.y1, segment.y2) >= bottom) & (
            least(segment.y1, segment.y2) <= bottom + size
        )

    def is_not_west_of_cell(segment: Column) -> Column:
        return greatest(segment.x1, segment.x2) >= col("cell_x") * size

    cell_keys = ["cell_size", "cell_x", "cell_y"]
    cells = materialize(
        with_bbox.withColumn(
            "cell_size", F.pow(4.0, F.round(log(4.0, extent / n_bands)))
        )
        .withColumn("cell_y", explode_cell_range("south", "north"))
        .withColumn("sides", F.filter("sides", overlaps_band))
        .withColumn("cell_x", explode_cell_range("west", "east"))
        .select(
            key_col,
            *cell_keys,
            "west",
            "east",
            "south",
            "north",
            F.filter("sides", is_not_west_of_cell).alias("sides"),
        )
    )
    sizes = [
        cell_size for (cell_size,) in cells.select("cell_size").distinct().collect()
    ]
    probes = points.withColumn(
        "cell_size", explode(lit(sizes).cast("array<double>"))
    ).withColumns(
        {
            "cell_x": floor(col("lon") / size),
            "cell_y": floor(col("lat") / size),
        }
    )
    in_bbox = lookup_join(probes, cells, cell_keys).filter(
        "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    )
    return in_bbox.filter(polygon_covers_point("sides", col("lon"), col("lat"))).select(
        *points.columns, key_col
    )


def join_within_radius(
    centers: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join centers (``lon``, ``lat``) to sites (``site_lon``, ``site_lat``) within the radius, adding ``distance_km``.

    The globe is divided into latitude bands one radius high, and each band into roughly square cells. Each site
    maps to one cell; each center probes all cells its search circle overlaps, including across the poles and
    the antimeridian.
    """
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    n_cells = greatest(
        floor(cos(radians((col("band") + 0.5) * radius_deg)) * (360 / radius_deg)),
        lit(1),
    )

    def get_band_index(lat: Column) -> Column:
        return floor(lat / radius_deg)

    def get_cell_index(lon: Column) -> Column:
        return floor((lon + 180) / 360 * n_cells)

    lon, lat = col("lon"), col("lat")
    half_width = when(F.abs(lat) + radius_deg >= 90, 180.0).otherwise(
        degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(lat))))
    )
    first_cell = get_cell_index(lon - half_width)
    last_cell = least(get_cell_index(lon + half_width), first_cell + n_cells - 1)
    probes = (
        centers.withColumn(
            "band",
            explode(
                sequence(
                    get_band_index(lat - radius_deg), get_band_index(lat + radius_deg)
                )
            ),
        )
        .withColumn("cell", explode(sequence(first_cell, last_cell)))
        .withColumn("cell", pmod("cell", n_cells))
    )
    indexed_sites = sites.withColumn("band", get_band_index(col("site_lat")))
    indexed_sites = indexed_sites.withColumn(
        "cell", pmod(get_cell_index(col("site_lon")), n_cells)
    )
    return (
        lookup_join(indexed_sites, probes, ["band", "cell"])
        .filter(F.abs(lat - col("site_lat")) <= radius_deg)
        .withColumn("distance_km", distance_km("lon", "lat", "site_lon", "site_lat"))
        .filter(col("distance_km") <= radius_km)
        .drop("band", "cell")
    )


def nearest_sites(
    centers: DataFrame, sites: DataFrame, site_id_col: str, k: int, radius_km: float
) -> DataFrame:
    """Return the ``k`` nearest sites within ``radius_km`` of each distinct center (``lon``, ``lat``).

    ``place`` is the rank by distance, with ties broken by site ID. Co-located sites beyond the first ``k`` can
    never qualify, so they are pruned up front. Centers with ``k`` matches in a smaller radius skip the
    full-radius search, which avoids most candidate pairs in dense areas.
    """
    point_cols = ["lon", "lat"]
    centers = centers.select(*point_cols).distinct()
    sites = materialize(
        top_n_per_key(sites, ["site_lon", "site_lat"], [site_id_col], k).drop("place")
    )

    def find_nearest(query_points: DataFrame, radius: float) -> DataFrame:
        pairs = join_within_radius(query_points, sites, radius).select(
            *point_cols, site_id_col, "distance_km"
        )
        return top_n_per_key(pairs, point_cols, ["distance_km", site_id_col], k)

    nearby = find_nearest(centers, radius_km / 4).withColumn(
        "n_found", count("*").over(Window.partitionBy(*point_cols))
    )
    resolved = materialize(nearby.filter(col("n_found") == k).drop("n_found"))
    return resolved.unionByName(
        find_nearest(
            centers.join(resolved.filter("place = 1"), point_cols, "left_anti"),
            radius_km,
        )
    )
