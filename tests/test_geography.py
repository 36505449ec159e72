"""Test geospatial and graph jobs against Python reference code, or by invariants when the result is not unique."""

import json
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean, median

import numpy as np
import pytest

from countyworks.plans import care_access, facilities, facilities_sql, geography
from countyworks.plans.measures_sql import WITH_MEASURES
from tests.support import plain_maps
from tests.support.compare import assert_same_rows, records, tuples
from tests.support.plain_maps import (
    build_adjacency,
    connected_components,
    geoid,
    read_neighbor_pairs,
)
from tests.support.plans import capture_physical_plans
from tests.support.tables import at, read_rows, run_sql


def read_county_shapes(location) -> dict[str, list]:
    counties = read_rows(location, "county_boundaries")
    return {
        county["county_fips_code"]: plain_maps.parse_polygons(county["county_geom"])
        for county in counties
    }


def measure(location, statement: str) -> list[tuple]:
    return tuples(run_sql(location, WITH_MEASURES + statement))


def square_wkt(x: float, y: float, side: float = 1) -> str:
    return f"({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y})"


def county(code: str, geometry: str | None = None, **extra_columns) -> dict:
    return {
        "county_fips_code": code,
        "state_fips_code": code[:-3],
        "county_geom": geometry,
        **extra_columns,
    }


def test_adjacency_components(spark, location):
    pairs = read_neighbor_pairs(location)
    components = connected_components(
        {code for pair in pairs for code in pair} - {None}, build_adjacency(pairs)
    )
    expected = [
        (code, min(component), len(component))
        for component in components
        for code in component
    ]
    assert_same_rows(geography.adjacency_components(spark, location), expected)


def test_outbreak_clusters(spark, location):
    hotspots_by_day = defaultdict(dict)
    neighbors = build_adjacency(read_neighbor_pairs(location))
    for day, code, population, new_cases in measure(
        location, "SELECT date, geoid, population, new_cases_7d FROM weekly_rises"
    ):
        if 100_000 * new_cases >= 250 * population:
            hotspots_by_day[day][code] = (population, new_cases)
    expected = [
        (day, min(cluster), len(cluster), *map(sum, zip(*map(counties.get, cluster))))
        for day, counties in hotspots_by_day.items()
        for cluster in connected_components(counties, neighbors)
    ]
    assert_same_rows(geography.outbreak_clusters(spark, location), expected)


def test_hops_to_care(spark, location):
    counties = read_county_shapes(location)
    facility_geoids = {
        geoid(facility["fips"]) for facility in read_rows(location, "care_facilities")
    } & set(counties)
    nearest = plain_maps.propagate_values(
        {code: code for code in facility_geoids},
        build_adjacency(read_neighbor_pairs(location), counties),
        min,
    )
    expected = [(code, *nearest.get(code, (None, None))) for code in counties]
    assert_same_rows(care_access.hops_to_care(spark, location), expected)


def test_imputed_physician_rates(spark, location):
    counties = read_county_shapes(location)
    rates = measure(
        location,
        "FROM physician_rates SEMI JOIN counties USING (geoid) WHERE physician_rate IS NOT NULL",
    )
    imputed = plain_maps.propagate_values(
        dict(rates), build_adjacency(read_neighbor_pairs(location), counties), fmean
    )
    expected = [(code, *imputed.get(code, (None, None))[::-1]) for code in counties]
    assert_same_rows(care_access.impute_physician_rates(spark, location), expected)


def test_adjacency_from_shared_vertices(spark, location):
    counties = read_county_shapes(location)
    counties_by_vertex = defaultdict(set)
    for code, shape in counties.items():
        for vertex in (
            vertex for polygon in shape for ring in polygon for vertex in ring
        ):
            counties_by_vertex[tuple(vertex)].add(code)
    vertex_counts = Counter(
        pair
        for codes in counties_by_vertex.values()
        for pair in combinations(sorted(codes), 2)
    )
    declared_pairs = {
        (a, b)
        for a, neighbors in build_adjacency(
            read_neighbor_pairs(location), counties
        ).items()
        for b in neighbors
        if a < b
    }
    expected = [
        (*pair, vertex_counts[pair], pair in declared_pairs)
        for pair in declared_pairs | set(vertex_counts)
    ]
    assert_same_rows(geography.adjacency_from_boundaries(spark, location), expected)


def make_locator(location):
    polygons = [
        (code, polygon)
        for code, shape in read_county_shapes(location).items()
        for polygon in shape
    ]
    min_xy, max_xy = (
        np.array([bound(polygon[0], axis=0) for _, polygon in polygons])
        for bound in (np.min, np.max)
    )

    def locate(x, y, fips):
        if x is None or y is None or not math.isfinite(x) or not math.isfinite(y):
            return None, "no_point"
        if abs(x) > 180 or abs(y) > 90:
            return None, "bad_point"
        candidates = (
            polygons[i]
            for i in np.flatnonzero(
                ((min_xy <= (x, y)) & (max_xy >= (x, y))).all(axis=1)
            )
        )
        if not (
            code := min(
                (
                    code
                    for code, polygon in candidates
                    if plain_maps.covers(polygon, x, y)
                ),
                default=None,
            )
        ):
            return None, "outside"
        return code, (
            "recovered"
            if fips is None
            else "agrees" if geoid(fips) == code else "differs"
        )

    return locate


def test_locate_facilities(spark, location):
    locate = make_locator(location)
    rows = [
        (row["id"], row["x_26"], row["y_27"], row["fips"])
        for row in read_rows(location, "care_facilities")
    ]
    assert_same_rows(
        facilities.locate_facilities(spark, location),
        [(*row, *locate(*row[1:])) for row in rows],
    )


def test_clean_facility_registry(spark, location, warehouse):
    locate = make_locator(location)
    counties = read_county_shapes(location)
    registry = read_rows(location, "care_facilities")
    group_by_facility = {
        row[0]: row[1]
        for row in tuples(run_sql(location, facilities_sql.FACILITY_DUPLICATE_GROUPS))
    }

    def resolve_location(row):
        candidates = {
            "point": (row["x_26"], row["y_27"]),
            "swapped": (row["y_27"], row["x_26"]),
        }
        matches = (
            (*point, code, method)
            for method, point in candidates.items()
            if (code := locate(*point, None)[0])
        )
        stated = geoid(row["fips"])
        return next(
            matches,
            (
                (None, None, stated, "stated")
                if stated in counties
                else (None, None, None, "none")
            ),
        )

    def dedup_sort_key(row):
        values = [
            row[name] for name in ("id", "name", "address", "x_26", "y_27", "fips")
        ]
        tiebreakers = [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in values
        ]
        return resolve_location(row)[0] is None, row["name"] is None, tiebreakers

    groups = defaultdict(list)
    for row in sorted(
        (row for row in registry if row["id"] is not None), key=dedup_sort_key
    ):
        groups[group_by_facility[row["id"]]].append(row)
    expected = [
        (
            group,
            sorted({row["id"] for row in rows}),
            rows[0]["name"],
            rows[0]["address"],
            *resolve_location(rows[0]),
        )
        for group, rows in groups.items()
    ]
    assert_same_rows(
        facilities.clean_facility_registry(spark, location, warehouse), expected
    )
    assert warehouse.read(facilities.FACILITIES_WITHOUT_ID).count() == sum(
        row["id"] is None for row in registry
    )


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark, tables):
    counties = [
        county("01003", f"POLYGON({square_wkt(0, 0, 4)}, {square_wkt(1, 1)})"),
        county(
            "01001",
            f"multipolygon ( ({square_wkt(4, 0, 4)}) , ({square_wkt(20, 20, 0.0001)}) )",
        ),
        county("01005", "POLYGON((-170 -80, -10 -80, -10 80, -170 -80))"),
        # Synthetic invalid input: truncated WKT and a non-polygon geometry.
        county("01000", "POLYGON((0 0, 9 0, 9 9"),
        county("01002", "LINESTRING(0 0, 9 9)"),
    ]
    points = {
        (0.0, 0.0): "01003",
        (2.0, 4.0): "01003",
        (0.5, 1.0): "01003",
        (1.0, 1.5): "01003",
        (1.5, 1.5): None,
        (4.0, 2.0): "01001",
        (20.00005, 20.00005): "01001",
        (-90.0, 0.0): "01005",
        (-90.0, 0.001): None,
        (-1.0, 4.0): None,
    }
    location = tables(
        county_boundaries=counties,
        care_facilities=[{"x_26": x, "y_27": y} for x, y in points],
    )
    located_df = facilities.locate_facilities(spark, location).select(
        "x_26", "y_27", "located_geoid"
    )
    assert_same_rows(located_df, [(*point, code) for point, code in points.items()])


def test_json_export_round_trip(spark, location, tables):
    edge_case = {
        "id": 2**62,
        "name": 'Pe\u00f1a "q" \\',
        "x_26": 1e-7,
        "directions": "a\r\nb\N{LINE SEPARATOR}c\x00",
    }
    location = tables(
        care_facilities=[*read_rows(location, "care_facilities"), edge_case],
        county_neighbors=read_rows(location, "county_neighbors"),
    )
    neighbors_by_county = defaultdict(set)
    expected = []
    for code, neighbor in (
        pair for pair in read_neighbor_pairs(location) if None not in pair
    ):
        neighbors_by_county[code].add(neighbor)
    for row in read_rows(location, "care_facilities"):
        point = [
            value if value is not None and math.isfinite(value) else None
            for value in (row["x_26"], row["y_27"])
        ]
        neighbors = sorted(neighbors_by_county[geoid(row["fips"])])
        expected.append(
            (row["id"], row["name"], *point, row["fips"], row["directions"], neighbors)
        )

    exported_df = facilities.export_json_records(spark, location)
    assert_same_rows(exported_df.drop("json_record"), expected)
    for row in records(exported_df):
        (line,) = row.pop("json_record").splitlines()
        assert json.loads(line) == row


def outline_edges(outlines_df) -> dict[str, list[tuple]]:
    """Return each state's directed edges, with vertices represented as complex numbers."""
    edges = defaultdict(list)
    for state, wkt in tuples(outlines_df, "state_fips_code", "outline"):
        lines = (
            [complex(*vertex) for vertex in line]
            for line in plain_maps.parse_polygons(wkt)
        )
        edges[state] += [edge for line in lines for edge in pairwise(line)]
    return edges


def enclosed_area(edges: list[tuple]) -> float:
    assert Counter(start for start, _ in edges) == Counter(
        end for _, end in edges
    ), "the lines do not close"
    return (
        sum((start.real - end.real) * (start.imag + end.imag) for start, end in edges)
        / 2
    )


def test_outlines_preserve_area_and_stay_within_tolerance(spark, location):
    areas = Counter()
    for code, shape in read_county_shapes(location).items():
        areas[code[:-3]] += plain_maps.area(shape)

    exact, simplified = (
        outline_edges(geography.state_outlines(spark, location, tolerance))
        for tolerance in (0.0, 0.01)
    )
    assert exact.keys() == simplified.keys() == areas.keys()
    assert len(str(simplified)) < len(str(exact)) / 2
    for state in (state for state in areas if areas[state]):
        assert (
            enclosed_area(exact[state]) == pytest.approx(areas[state])
            and enclosed_area(simplified[state]) > 0
        )
        start, end = np.transpose(simplified[state])
        offsets = np.array(exact[state])[:, :1] - start
        projections = np.clip((offsets / (end - start)).real, 0, 1) * (end - start)
        assert np.abs(offsets - projections).min(axis=1).max() <= 0.01


def test_outline_of_state_with_enclave(spark, tables):
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    counties = [
        county(f"01{index:03d}", f"POLYGON({square_wkt(x, y)})")
        for index, (x, y) in enumerate(cells)
    ]
    counties += [
        county("01100", "POLYGON((3 3, 3 4, 4 4, 4 3, 3 3))"),
        county("02001", f"POLYGON({square_wkt(1, 1)})"),
        county("03001"),
    ]
    outlines_df = geography.state_outlines(spark, tables(county_boundaries=counties))
    areas = {
        state: enclosed_area(edges)
        for state, edges in outline_edges(outlines_df).items()
    }
    assert areas == {"01": 9, "02": 1, "03": 0}
    vertex_counts_df = outlines_df.groupBy("state_fips_code", "state_counties").sum(
        "n_vertices"
    )
    assert_same_rows(
        vertex_counts_df, [("01", 9, 12 + 4 + 4), ("02", 1, 4), ("03", 1, None)]
    )


def test_adjacent_states_share_simplified_border(spark, tables):
    border = ", ".join(
        f"{round(math.sin(step) / 50, 4) + 0.0} {step / 50}" for step in range(151)
    )
    counties = [
        county(f"0{n}001", f"POLYGON(({border}, {x} 3, {x} 0, 0.0 0.0))")
        for n, x in ((1, -2), (2, 2))
    ]
    outlines = outline_edges(
        geography.state_outlines(spark, tables(county_boundaries=counties))
    )
    west, east = (
        {start for start, _ in edges if abs(start.real) < 1}
        for edges in outlines.values()
    )
    assert west == east and 10 < len(west) < 100


def test_service_regions_do_not_depend_on_partitioning(
    spark, small_location, configure
):
    expected = geography.service_regions(spark, small_location, 150_000).toArrow()
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_same_rows(
        geography.service_regions(spark, small_location, 150_000), expected
    )


def test_service_regions_use_no_broadcast_exchange(spark, small_location):
    plans = capture_physical_plans(
        spark,
        lambda: geography.service_regions(spark, small_location, 150_000).collect(),
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_service_regions_are_connected_and_meet_goal_unless_isolated(spark, location):
    counties = read_county_shapes(location)
    rows_by_region = defaultdict(list)
    neighbors = build_adjacency(read_neighbor_pairs(location), counties)
    assignments = records(geography.service_regions(spark, location, 300_000))
    assert sorted(row["geoid"] for row in assignments) == sorted(counties)
    for row in assignments:
        rows_by_region[row["region_geoid"]].append(row)
    for region_geoid, rows in rows_by_region.items():
        codes = {row["geoid"] for row in rows}
        assert (
            region_geoid == min(codes)
            and len(connected_components(codes, neighbors)) == 1
        )
        population, n_facilities = (
            sum(row[column] for row in rows)
            for column in ("population", "n_facilities")
        )
        assert (rows[0]["region_population"], rows[0]["region_facilities"]) == (
            population,
            n_facilities,
        )
        assert rows[0]["meets_goal"] == (population >= 200_000 and n_facilities > 0)
        assert rows[0]["meets_goal"] or all(neighbors[code] <= codes for code in codes)


def test_service_regions_without_a_large_city_have_similar_populations(
    spark, data_root
):
    assignments = geography.service_regions(spark, str(data_root / "sf0.1")).toPandas()
    region_stats = (
        assignments[assignments.meets_goal]
        .groupby("region_geoid")
        .population.agg(["sum", "max"])
    )
    populations = region_stats[region_stats["max"] < 500_000]["sum"]
    assert populations.std() < 0.2 * populations.mean()


def test_service_regions_on_uniform_grid_are_balanced_and_compact(spark, tables):
    codes = {(x, y): f"{10 + x}{y:03d}" for x in range(40) for y in range(40)}
    common_fields = {"pop_total": 20_000, "ingestion_time": at()}
    location = tables(
        county_boundaries=[
            county(code, int_point_lon=x / 10, int_point_lat=y / 10)
            for (x, y), code in codes.items()
        ],
        county_neighbors=[
            {"fipscounty": code, "fipsneighbor": codes.get(neighbor)}
            for (x, y), code in codes.items()
            for neighbor in ((x + 1, y), (x, y + 1))
        ],
        population_history=[
            {"state_fips_code": code[:2], "county_fips_code": code[2:], **common_fields}
            for code in codes.values()
        ],
        care_facilities=[
            {"id": 1, "fips": int(code)} for code in list(codes.values())[::7]
        ],
    )
    region_by_county = dict(
        tuples(geography.service_regions(spark, location), "geoid", "region_geoid")
    )
    cells = defaultdict(list)
    for cell, code in codes.items():
        cells[region_by_county[code]].append(cell)
    populations = [20_000 * len(region) for region in cells.values()]
    assert (
        min(populations) > 333_000
        and max(populations) < 1_100_000
        and 400_000 < median(populations) < 700_000
    )
    assert (
        fmean(
            len(region) / np.prod(np.ptp(region, axis=0) + 1)
            for region in cells.values()
        )
        > 0.6
    )
