"""Merge adjacent places into compact regions with a minimum population and at least one facility.

The same rule applies across the whole map. In each iteration, every undersized region selects the neighbour
that gives the smallest, most compact result, and merges into it unless a conflicting merge has higher priority.
Regions are then rebalanced by moving boundary places from large regions to small ones. All sums are over integers
and ties are broken by ID, so the result is independent of partitioning. Every table scales with the map, so none
is broadcast.
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    length,
    lit,
    size,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from countyworks.concurrency import map_concurrently
from countyworks.functions.geo import distance_km
from countyworks.operators.frames import hint_shuffle_join
from countyworks.operators.graphs import symmetrize_edges, contract_edges, relabel
from countyworks.operators.grouping import collect_sorted, top_n_per_key
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

_STEPS_PER_DEGREE = 100_000
_SUM_COLUMNS = ("population", "n_facilities", "n_located", "lon_steps", "lat_steps")
# Maximum ratio of a moved place's distance from its new region's centroid to that from its current one.
_MAX_DETOUR = 2


def build_regions(
    places: DataFrame, borders: DataFrame, min_population: int, balancing_passes: int
) -> DataFrame:
    """Assign a ``region`` to each place (``node``, ``lon``, ``lat``, ``population``, ``n_facilities``) and drop its coordinates.

    Every region is connected through ``borders``, which must be materialized and distinct, with ``a`` < ``b``.
    Each has at least ``min_population`` and one facility, unless its entire connected component does not.
    """
    fixed_point_coords = {
        f"{axis}_steps": coalesce(floor(col(axis) * _STEPS_PER_DEGREE), lit(0))
        for axis in ("lon", "lat")
    }
    initial_members = places.withColumns(
        {
            **fixed_point_coords,
            "n_located": isnotnull("lon").cast("bigint"),
            "region": col("node"),
        }
    )
    members = _merge_undersized_regions(
        materialize(initial_members.select("node", "region", *_SUM_COLUMNS)),
        borders,
        min_population,
    )
    for _ in range(balancing_passes):
        members = materialize(members)
        if (moves := materialize(_select_boundary_moves(members, borders))).isEmpty():
            break
        members = members.join(hint_shuffle_join(moves), "node", "left")
        members = members.withColumn("region", coalesce("taker", "region")).drop(
            "taker"
        )
    return members.select("node", "population", "n_facilities", "region")


def _merge_undersized_regions(
    members: DataFrame, edges: DataFrame, min_population: int
) -> DataFrame:
    """Iteratively contract the region graph until no undersized region has a neighbour."""
    regions, merge_history = members.drop("node"), []
    for iteration in count():
        if (
            merges := materialize(
                _select_merges(regions, edges, min_population, iteration)
            )
        ).isEmpty():
            break
        merge_history.append(merges)
        contracted = _aggregate_region_totals(
            relabel(regions, "region", hint_shuffle_join(merges))
        ), contract_edges(edges, hint_shuffle_join(merges))
        regions, edges = map_concurrently(members.sparkSession, materialize, contracted)
    if not merge_history:
        return members

    # Compose the merges in reverse, starting with the smallest, so the places are shuffled only once.
    targets = merge_history.pop()
    for merges in reversed(merge_history):
        targets = materialize(
            relabel(merges, "target", hint_shuffle_join(targets)).union(targets)
        )
    return relabel(members, "region", hint_shuffle_join(targets))


def _select_merges(
    regions: DataFrame, edges: DataFrame, min_population: int, iteration: int
) -> DataFrame:
    """Return this iteration's merges as ``region`` and ``target``. No target is itself merged in the same iteration."""

    def merge_priority(endpoint: str) -> Column:
        """Rank smaller regions first, ordering similar sizes by hash to avoid long dependency chains."""
        population = col(f"at_{endpoint}.population")
        n_facilities = col(f"at_{endpoint}.n_facilities")
        sort_keys = (
            length(F.bin(population)).alias("size"),
            xxhash64(endpoint, lit(iteration)).alias("lot"),
            col(endpoint).alias("id"),
        )
        return when(
            (population < min_population) | (n_facilities == 0), struct(*sort_keys)
        )

    candidates = (
        _with_region_totals(symmetrize_edges(edges), regions, "a", "b")
        .withColumn("rank", merge_priority("a"))
        .dropna()
    )
    cost = (col("at_a.population") + col("at_b.population") + 1) * coalesce(
        _centroid_distance_km("at_a", "at_b"), lit(1.0)
    )
    proposals = candidates.groupBy("a", "rank").agg(
        F.min(struct(cost, "b", merge_priority("b").alias("rank"))).alias("pick")
    )

    target = when(coalesce(col("rank") < col("pick.rank"), lit(True)), col("pick.b"))
    proposals_by_region = proposals.select(
        "rank",
        stack(lit(2), "a", target, "pick.b", lit(None)).alias("region", "target"),
    )
    top_proposals = proposals_by_region.groupBy("region").agg(
        F.min(struct("rank", "target"))["target"].alias("target")
    )
    return top_proposals.dropna()


def _select_boundary_moves(members: DataFrame, borders: DataFrame) -> DataFrame:
    """Return the moves (``node`` to region ``taker``) that best reduce population imbalance for both regions involved."""
    labelled_edges = borders
    for endpoint in "ab":
        labelled_edges = lookup_join(
            labelled_edges,
            hint_shuffle_join(
                members.select("node", "region").toDF(endpoint, f"in_{endpoint}")
            ),
            [endpoint],
        )
    both_directions = stack(lit(2), "a", "b", "in_a", "in_b", "b", "a", "in_b", "in_a")
    directed_edges = materialize(labelled_edges).select(
        both_directions.alias("node", "neighbor", "giver", "taker")
    )
    node_totals = members.select("node", struct(*_SUM_COLUMNS).alias("own"))
    boundary_edges = lookup_join(
        directed_edges.filter("giver != taker"),
        hint_shuffle_join(node_totals),
        ["node"],
    )

    population = col("own.population")
    gain = population.cast("double") * (
        col("at_giver.population") - col("at_taker.population") - population
    )
    moves = (
        _with_region_totals(
            boundary_edges, _aggregate_region_totals(members), "giver", "taker"
        )
        .filter((gain > 0) & (col("at_giver.n_facilities") > col("own.n_facilities")))
        .filter(
            _centroid_distance_km("own", "at_taker")
            <= _MAX_DETOUR * _centroid_distance_km("own", "at_giver")
        )
    )
    moves = lookup_join(
        moves,
        hint_shuffle_join(
            _find_removable_nodes(directed_edges.filter("giver = taker"), borders)
        ),
        ["node"],
        "left_semi",
    )
    move = struct(gain, "node", "taker").alias("move")
    moves_by_region = moves.select(
        explode(array("giver", "taker")).alias("region"), move
    )
    best_moves = moves_by_region.groupBy("region").agg(F.max("move").alias("move"))
    return (
        best_moves.groupBy("move.node", "move.taker")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def _find_removable_nodes(internal_edges: DataFrame, borders: DataFrame) -> DataFrame:
    """Return nodes that can be removed without disconnecting their region.

    The check is conservative: a node's neighbours in the region must form a connected subgraph of at most three nodes.
    """
    adjacency = collect_sorted(
        top_n_per_key(internal_edges, ["node"], ["neighbor"], 4),
        ["node"],
        col("neighbor"),
        "around",
    )
    endpoints = (
        (get("around", a).alias("a"), get("around", b).alias("b"))
        for a, b in combinations(range(3), 2)
    )
    pairs = array(*(struct(*pair) for pair in endpoints))
    low_degree_nodes = adjacency.withColumn("n_around", size("around")).filter(
        "n_around <= 3"
    )
    neighbor_pairs = low_degree_nodes.select(
        "node", "n_around", inline(F.slice(pairs, 1, "n_around"))
    )
    flagged_pairs = lookup_join(
        neighbor_pairs,
        hint_shuffle_join(borders.withColumn("adjoin", lit(True))),
        ["a", "b"],
        "left",
    )
    return (
        flagged_pairs.groupBy("node", "n_around")
        .agg(F.count("adjoin").alias("n_links"))
        .filter("n_links >= n_around - 1")
    )


def _aggregate_region_totals(members: DataFrame) -> DataFrame:
    return members.groupBy("region").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _with_region_totals(df: DataFrame, regions: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        totals = regions.select(
            col("region").alias(column), struct(*_SUM_COLUMNS).alias(f"at_{column}")
        )
        df = lookup_join(df, hint_shuffle_join(totals), [column])
    return df


def _centroid_distance_km(*totals_cols: str) -> Column:
    """Return the distance in kilometres between two centroids, or null if either has no place with coordinates."""
    sums = (
        (f"{column}.{axis}_steps", col(f"{column}.n_located"))
        for column in totals_cols
        for axis in ("lon", "lat")
    )
    return distance_km(
        *(try_divide(steps, n_located * _STEPS_PER_DEGREE) for steps, n_located in sums)
    )
