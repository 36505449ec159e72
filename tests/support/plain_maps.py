"""Plain Python reference implementations of graph and polygon operations."""

import json
import re
from collections import defaultdict
from fractions import Fraction

from tests.support.tables import read_rows


def geoid(code: int | None) -> str | None:
    return None if code is None else str(code).rjust(5, "0")


def build_adjacency(edges, allowed_nodes=None) -> dict:
    neighbors = defaultdict(set)
    for a, b in edges:
        if (
            None not in (a, b)
            and a != b
            and (allowed_nodes is None or (a in allowed_nodes and b in allowed_nodes))
        ):
            neighbors[a].add(b)
            neighbors[b].add(a)
    return neighbors


def read_neighbor_pairs(location) -> list[tuple]:
    return [
        (edge["fipscounty"], edge["fipsneighbor"])
        for edge in read_rows(location, "county_neighbors")
    ]


def connected_components(nodes, neighbors) -> list[set]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = neighbors[node] & unvisited
            unvisited -= discovered
            component += discovered
        components.append(set(component))
    return components


def propagate_values(seed_values: dict, neighbors, combine) -> dict:
    """Return ``(depth, value)`` per reachable node, combining neighbor values from earlier breadth-first levels."""
    visited, frontier, depth = (
        {node: (0, value) for node, value in seed_values.items()},
        set(seed_values),
        0,
    )
    while frontier := {
        neighbor
        for node in frontier
        for neighbor in neighbors[node]
        if neighbor not in visited
    }:
        depth += 1
        inputs = {
            node: [
                visited[neighbor][1]
                for neighbor in neighbors[node]
                if neighbor in visited
            ]
            for node in frontier
        }
        visited |= {
            node: (depth, combine(neighbor_values))
            for node, neighbor_values in inputs.items()
        }
    return visited


def parse_polygons(wkt: str | None) -> list:
    if not wkt or "(" not in wkt:
        return []
    coords_json = re.sub(
        r"([-\d.eE]+) ([-\d.eE]+)", r"[\1, \2]", wkt[wkt.index("(") :]
    ).translate(str.maketrans("()", "[]"))
    return (
        json.loads(coords_json)
        if wkt.startswith("MULTI")
        else [json.loads(coords_json)]
    )


def covers(polygon: list, x: float, y: float) -> bool:
    """Return whether the point is inside the polygon or on its boundary, using exact arithmetic."""
    inside = False
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
                return True
            if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
                x1, y1, x2, y2 = map(Fraction, (x1, y1, x2, y2))
                crossing_x = x1 + (Fraction(y) - y1) * (x2 - x1) / (y2 - y1)
                if crossing_x == x:
                    return True
                inside ^= crossing_x > x and y < max(y1, y2)
    return inside


def area(polygons: list) -> float:
    def ring_area(ring):
        return (
            abs(
                sum((x1 - x2) * (y1 + y2) for (x1, y1), (x2, y2) in zip(ring, ring[1:]))
            )
            / 2
        )

    return sum(
        ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in polygons
    )
