"""Points, distances and polygons in longitude and latitude.

A point is a ``struct<lon, lat>``. A vertex is an array ``[lon, lat]``, a ring is a closed array of
vertices, and a polygon is an array of rings: the exterior ring followed by any holes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    exists,
    least,
    lit,
    radians,
    regexp_extract_all,
    regexp_replace,
    sin,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from countyworks.functions.expressions import as_column
from countyworks.functions.numbers import finite_or_null

EARTH_RADIUS_KM = 6371.0


def _list_pattern(item: str) -> str:
    return rf"\(\s*+{item}\s*+(?:,\s*+{item}\s*+)*+\)"


# Well-known text (WKT) patterns. Possessive quantifiers avoid regex recursion regardless of ring length.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_POLYGON = _list_pattern(_list_pattern(rf"{_NUMBER}\s++{_NUMBER}"))
_AREA_WKT = rf"(?i)\A\s*+(?:POLYGON\s*+{_POLYGON}|MULTIPOLYGON\s*+{_list_pattern(_POLYGON)})\s*+\z"


def geo_point(lon: Column | str, lat: Column | str) -> Column:
    """Build a point, or return null if a coordinate is missing or the latitude is outside [-90, 90]."""
    lon, lat = as_column(lon), as_column(lat)
    return when(
        finite_or_null(lon).isNotNull() & lat.between(-90, 90),
        struct(lon.alias("lon"), lat.alias("lat")),
    )


def is_valid_coordinate(lon: Column | str, lat: Column | str) -> Column:
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def distance_km(
    lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin((radians(lat_b) - radians(lat_a)) / 2)
    sin_half_dlon = sin((radians(lon_b) - radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def parse_wkt_polygons(wkt: Column | str) -> Column:
    """Parse a WKT POLYGON or MULTIPOLYGON into an array of polygons. Return null for any other input."""
    wkt = as_column(wkt)

    def parse_vertex(text: Column) -> Column:
        return split(trim(text), " ", 2).cast("array<double>")

    def parse_polygon(text: Column) -> Column:
        rings = regexp_extract_all(text, lit(r"\(([^()]+)"))
        return transform(rings, lambda ring: transform(split(ring, ","), parse_vertex))

    normalized_wkt = regexp_replace(regexp_replace(wkt, r"[\t-\r]", " "), r"\( +", "(")
    return when(
        wkt.rlike(_AREA_WKT),
        transform(split(normalized_wkt, r"\) *\) *,"), parse_polygon),
    )


def ring_segments(ring: Column) -> Column:
    """Return a ring's segments as ``struct<x1, y1, x2, y2>``, including the closing segment."""
    next_vertices = concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1))
    return zip_with(
        ring,
        next_vertices,
        lambda start, end: struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        ),
    )


def polygon_covers_point(segments: Column | str, lon: Column, lat: Column) -> Column:
    """Check whether the polygon defined by ``segments`` covers a point, including boundaries and excluding holes.

    Uses ray casting: the point is inside if an eastward ray from it crosses an odd number of segments.
    Segments entirely north, south or west of the point may be omitted.
    """

    def cross_product(seg: Column) -> Column:
        return (seg.x2 - seg.x1) * (lat - seg.y1) - (seg.y2 - seg.y1) * (lon - seg.x1)

    def crosses_ray(seg: Column) -> Column:
        return ((seg.y1 > lat) != (seg.y2 > lat)) & (
            (cross_product(seg) > 0) == (seg.y2 > seg.y1)
        )

    def contains_point(seg: Column) -> Column:
        in_bbox = ((seg.y1 - lat) * (seg.y2 - lat) <= 0) & (
            (seg.x1 - lon) * (seg.x2 - lon) <= 0
        )
        return in_bbox & (cross_product(seg) == 0)

    return (size(F.filter(segments, crosses_ray)) % 2 == 1) | exists(
        segments, contains_point
    )
