"""Dissolve areas that tile a region into the region's simplified boundary lines.

With consistent ring orientation, a segment shared by two areas of one region appears once in each direction and
cancels out in a sum. The remaining segments are merged only where they are consecutive in one area's ring,
so no step holds a region's entire outline in memory. This requires adjacent areas to have identical vertices along
their shared border, as areas from the same boundary file do.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    reverse,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from countyworks.functions.geo import ring_segments, parse_wkt_polygons
from countyworks.operators.grouping import collect_sorted


def dissolve(
    areas: DataFrame, key_col: str, region_col: str, wkt_col: str, tolerance: float
) -> DataFrame:
    """Return the boundary lines and their ``n_vertices`` per region and one-degree tile (``tile_lon``, ``tile_lat``).

    Each line belongs to the tile where it starts. ``outline`` is a WKT MULTILINESTRING with the region on its left.
    Every dropped vertex is within ``tolerance`` degrees of it. A border between two regions is simplified once for
    both, so maps show neither gaps nor overlaps.
    """
    if tolerance < 0:
        raise ValueError("the tolerance cannot be negative")
    lines = _merge_segments(
        _extract_boundary_segments(areas, key_col, region_col, wkt_col)
    ).withColumn("line", _simplify_line("line", tolerance))
    line = when(col("is_on_left"), col("line")).otherwise(reverse("line"))
    oriented_lines = lines.select("line", inline("regions")).select(
        region_col, line.alias("line")
    )

    tile = [
        floor(col("line")[0][axis]).alias(name)
        for axis, name in enumerate(("tile_lon", "tile_lat"))
    ]
    coords_wkt = array_join(
        transform("line", lambda vertex: array_join(vertex.cast("array<string>"), " ")),
        ", ",
    )
    outline = format_string(
        "MULTILINESTRING((%s))",
        array_join(sort_array(collect_list(coords_wkt)), "), ("),
    )
    return oriented_lines.groupBy(region_col, *tile).agg(
        outline.alias("outline"), F.sum(size("line") - 1).alias("n_vertices")
    )


def _extract_boundary_segments(
    areas: DataFrame, key_col: str, region_col: str, wkt_col: str
) -> DataFrame:
    """Return each boundary segment with its ``regions``. Direction and index (``place``) come from its first ``ring``."""
    polygons = areas.select(
        key_col,
        region_col,
        posexplode(parse_wkt_polygons(wkt_col)).alias("polygon_no", "rings"),
    )
    rings = polygons.select(
        "*", posexplode(transform("rings", ring_segments)).alias("ring_no", "sides")
    )
    twice_area = aggregate(
        "sides",
        lit(0.0),
        lambda acc, segment: acc
        + (segment.x1 - segment.x2) * (segment.y1 + segment.y2),
    )
    start = array("side.x1", "side.y1")
    end = array("side.x2", "side.y2")
    ring = struct(key_col, "polygon_no", "ring_no").alias("ring")
    directed_segment = struct(ring, "place", start.alias("start"), end.alias("end"))
    direction_sign = when((start < end) == col("keeps_left"), 1).otherwise(-1)
    is_ascending = col("walk.start") < col("walk.end")

    def resolve_region_side(entry: Column) -> Column:
        return struct(
            entry[region_col].alias(region_col),
            ((entry["balance"] > 0) == is_ascending).alias("is_on_left"),
        )

    return (
        rings.withColumn("keeps_left", (twice_area > 0) == (col("ring_no") == 0))
        .select(
            key_col,
            region_col,
            "polygon_no",
            "ring_no",
            "keeps_left",
            posexplode("sides").alias("place", "side"),
        )
        .filter(start != end)
        .groupBy(
            region_col,
            least(start, end).alias("low"),
            greatest(start, end).alias("high"),
        )
        .agg(
            F.sum(direction_sign).alias("balance"),
            F.min(directed_segment).alias("walk"),
        )
        .filter("balance != 0")
        .groupBy("low", "high")
        .agg(
            F.min("walk").alias("walk"),
            sort_array(collect_list(struct(region_col, "balance"))).alias("regions"),
        )
        .select("walk.*", transform("regions", resolve_region_side).alias("regions"))
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments of a ring that bound the same ``regions`` into one ``line``."""
    run_id = col("place") - row_number().over(
        Window.partitionBy("ring", "regions").orderBy("place")
    )
    runs = collect_sorted(
        segments.withColumn("run", run_id),
        ["ring", "regions", "run"],
        struct("place", "start", "end"),
        "sides",
    )
    return runs.select(
        "regions", array_prepend("sides.end", col("sides")[0]["start"]).alias("line")
    )


def _simplify_line(line_col: str, tolerance: float) -> Column:
    """Apply vectorized Douglas-Peucker. The first splits are forced so that small islands keep a nonzero area."""

    def simplify_batch(lines: pa.Array) -> pa.Array:
        vertices = lines.flatten()
        bounds = np.append(0, np.cumsum(lines.value_lengths()))
        points = vertices.flatten().to_numpy().view(complex)
        keep_mask = np.isin(np.arange(len(points)), [bounds[:-1], bounds[1:] - 1])
        min_depth = np.repeat(
            1 + (points[bounds[:-1]] == points[bounds[1:] - 1]), np.diff(bounds)
        )
        for depth in count():
            anchors = np.flatnonzero(keep_mask)
            span_ids = np.cumsum(keep_mask) - 1
            chords = np.diff(points[anchors], append=0)[span_ids]
            offsets = points - points[anchors][span_ids]
            distances = np.abs(
                offsets
                - np.clip((offsets / np.where(chords, chords, 1)).real, 0, 1) * chords
            )
            is_farthest = distances == np.maximum.reduceat(distances, anchors)[span_ids]
            splits = np.flatnonzero(
                is_farthest
                & (distances > np.where(depth < min_depth, 1e-12, tolerance))
            )
            if not len(splits):
                return pa.ListArray.from_arrays(
                    np.searchsorted(anchors, bounds), vertices.take(anchors)
                )
            keep_mask[splits[np.unique(span_ids[splits], return_index=True)[1]]] = True

    return arrow_udf(simplify_batch, "array<array<double>>")(line_col)
