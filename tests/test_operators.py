"""Check generic operators against brute-force results, using random input that forces their distributed code paths."""

import math
import random
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from countyworks.operators import frontiers, graphs, joins, sequences, skew, spatial
from countyworks.operators.similarity import similar_texts
from tests.support import plain_maps
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import at


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def many_tasks(configure, monkeypatch):
    """Split small inputs across multiple tasks and chunks to mimic execution on large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 200)


@pytest.fixture(
    params=[1, 100, 10_000], ids=["all crowded", "some crowded", "none crowded"]
)
def crowding(request, many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "CROWDED_ROWS", request.param)


@pytest.fixture
def readings(dice):
    """Return (key, time, value) rows for dense, sparse, single-row and constant series, with repeated values."""
    minutes = {
        "dense": dice.sample(range(400), 300),
        "sparse": dice.sample(range(9000), 40),
        "single": [3],
    }
    varying = [
        (key, at(minute), dice.choice([1, 1, 1, 2, None]))
        for key in minutes
        for minute in sorted(minutes[key])
    ]
    return varying + [(None, at(minute), 7) for minute in range(500)]


@pytest.fixture
def reading_frame(spark, dice, readings):
    """Return the readings as a randomly ordered DataFrame, adding duplicates and null values at existing timestamps."""
    rows = (
        readings
        + dice.choices(readings, k=30)
        + [(*row[:2], None) for row in dice.sample(readings, 30)]
    )
    return spark.createDataFrame(
        dice.sample(rows, len(rows)), "key string, time timestamp, value int"
    )


@pytest.fixture
def winding_graph(dice):
    """Return an edge list containing a long path with shortcuts, a hub node and a sparse random subgraph."""
    path_edges = [
        *pairwise(range(400)),
        *((node, node + 3) for node in dice.sample(range(390), 30)),
    ]
    random_edges = [tuple(dice.sample(range(600, 700), 2)) for _ in range(40)]
    return path_edges + [(200, leaf) for leaf in range(400, 600)] + random_edges


def test_skewed_keys_are_isolated_and_evenly_range_partitioned(spark, many_tasks):
    df = spark.range(450_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 1000) AS key")
    non_skewed_df, skewed_df = skew.split_skewed_keys(df, ["key"])
    assert (non_skewed_df.count(), non_skewed_df.filter("key IS NULL").count()) == (
        300_000,
        0,
    )
    sizes = [
        size
        for _, size in tuples(
            skew.range_partition(skewed_df, ["key", "id"]).groupBy("_range").count()
        )
    ]
    assert sum(sizes) == 150_000 and max(sizes) < 50_000
    assert skew.split_skewed_keys(non_skewed_df, ["key"])[1] is None


def test_with_previous_adds_preceding_row_per_key(readings, reading_frame, crowding):
    expected = [
        (
            *row,
            (
                {"time": previous[1], "value": previous[2]}
                if previous[0] == row[0]
                else None
            ),
        )
        for previous, row in pairwise([[0], *readings])
    ]
    assert_same_rows(
        sequences.with_previous(reading_frame, ["key"], ["time"], ["value"]), expected
    )


def test_runs_are_collapsed_and_numbered(readings, reading_frame, crowding):
    expected = []
    for key, rows in groupby(readings, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            expected.append(
                (
                    key,
                    run[0][2],
                    run[0][1],
                    len(run),
                    next_run and next_run[0][1],
                    run_number,
                )
            )
    assert_same_rows(
        sequences.collapse_runs(reading_frame, ["key"], "time", ["value"]), expected
    )


def test_global_row_numbering(spark, dice, many_tasks):
    values = dice.sample(range(10_000), 500)
    numbered_df, count = sequences.number_globally(
        spark.createDataFrame(values, "int"), ["value"], "position"
    )
    assert count == 500
    assert tuples(numbered_df, "position", "value") == list(enumerate(sorted(values)))


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, dice, forward, crowding):
    events = [
        (dice.choice("ab"), at(dice.randrange(20, 100)), number) for number in range(30)
    ]
    probes = [(dice.choice("abc"), at(dice.randrange(120))) for _ in range(300)]

    def find_match(key, time):
        candidates = [event[1:] for event in events if event[0] == key]
        candidates = [
            event
            for event in candidates
            if (event[0] >= time if forward else event[0] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    joined_df = sequences.add_global_row_number(
        spark.createDataFrame(probes, "key string, asked timestamp"),
        spark.createDataFrame(events, "key string, time timestamp, number int"),
        ["key"],
        probe_time="asked",
        event_order=["time", "number"],
        forward=forward,
    )
    assert_same_rows(joined_df, [(*probe, *find_match(*probe)) for probe in probes])


def test_prefix_join(spark):
    prefixes = [(1, ""), (1, "ab"), (1, "ab"), (1, "abcd"), (2, "b"), (3, "a")]
    names = [(1, "a"), (1, "ab"), (1, "abc"), (1, "Abc"), (2, "abc"), (2, "b")]
    input_dfs = spark.createDataFrame(
        prefixes, ["key", "prefix"]
    ), spark.createDataFrame(names, ["key", "name"])
    expected = {
        (*row, name)
        for row in prefixes
        for key, name in names
        if key == row[0] and name.startswith(row[1])
    }
    assert_same_rows(
        joins.prefix_join(*input_dfs, "key", "prefix", "name"), list(expected)
    )


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    min_values_df = df.groupBy("key").agg(F.min("value").alias("least"))

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(count_if(col("value") > col("least")))
        result_df.collect()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(joins.lookup_join(df, min_values_df, ["key"]))
    assert not uses_skew_join(df.join(min_values_df, "key"))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(spark.range(1), spark.range(1).selectExpr("int(id)"), ["id"])


@pytest.mark.parametrize("n_partners", [1, 30])
def test_fan_out_join_spreads_hot_key_across_partitions(spark, n_partners):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    payloads_df = spark.range(490 * n_partners).selectExpr(
        "id % 490 AS key", "if(key = 0, 1e6, 1e2) AS weight"
    )
    joined_df = joins.fan_out_join(
        df, payloads_df, ["key"], payload_bytes=col("weight"), spread_by="id"
    )
    assert_same_rows(joined_df, df.join(payloads_df, "key"))
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id()).sum("weight").collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_connected_components(spark, dice, winding_graph, many_tasks):
    shuffled_nodes = dice.sample(range(1000, 2000), 1000)
    edges = winding_graph + list(pairwise(shuffled_nodes))
    result_df = graphs.connected_components(
        spark.range(2000), spark.createDataFrame(edges, "a long, b long")
    )
    components = plain_maps.connected_components(
        range(2000), plain_maps.build_adjacency(edges)
    )
    assert_same_rows(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_nearest_sources(spark, winding_graph, many_tasks):
    sources = [0, 2, 399, 650, 9999]
    edges_df = graphs.symmetrize_edges(
        spark.createDataFrame(winding_graph, "a long, b long")
    )
    reached = plain_maps.propagate_values(
        dict(zip(sources, sources)), plain_maps.build_adjacency(winding_graph), min
    )
    result_df = frontiers.nearest_sources(
        edges_df, spark.createDataFrame(sources, "long")
    )
    assert_same_rows(result_df, [(node, *nearest) for node, nearest in reached.items()])


def test_each_iteration_visits_only_frontier_partitions(spark, many_tasks, monkeypatch):
    visited_edges = spark.sparkContext.accumulator(0)
    relax = frontiers._shortened_distances
    monkeypatch.setattr(
        frontiers,
        "_shortened_distances",
        lambda part: visited_edges.add(len(part.a)) or relax(part),
    )
    path_df = spark.range(1200).selectExpr("id AS a", "id + 1 AS b")
    assert tuples(frontiers.nearest_sources(path_df, spark.range(1))) == [
        (node, node, 0) for node in range(1201)
    ]
    assert visited_edges.value == 1200


def test_means_propagate_through_hub_split_across_tasks(
    spark, dice, winding_graph, many_tasks
):
    seed_values = {node: dice.random() for node in (0, 399, *range(400, 600))}
    neighbors = plain_maps.build_adjacency(winding_graph)
    reached = plain_maps.propagate_values(seed_values, neighbors, fmean)
    dag_edges = [
        (a, b) for a in reached for b in neighbors[a] if reached[a][0] < reached[b][0]
    ]
    seeds_df = spark.createDataFrame(
        list(seed_values.items()), "node long, value double"
    )
    result_df = frontiers.propagate_means(
        spark.createDataFrame(dag_edges, "a long, b long"), seeds_df
    )
    assert_same_rows(result_df, [(node, value) for node, (_, value) in reached.items()])
    with pytest.raises(ValueError, match="cycle"):
        frontiers.propagate_means(
            spark.createDataFrame([(1, 2), (2, 1)], "a long, b long"), seeds_df
        )


def test_distance_joins_across_poles_and_date_line(spark, dice):
    def generate_points(count):
        anchors = [(180, 0), (0, 0), (-180, 70)]
        points = [
            ((x + dice.uniform(179, 181)) % 360 - 180, y + dice.uniform(-1, 1))
            for x, y in anchors * count
        ]
        polar_points = [
            (dice.uniform(-180, 180), sign * dice.uniform(89, 90))
            for sign in (1, -1) * count
        ]
        return [*points, *polar_points, (180.0, 0.0), (-180.0, 0.0), (10.0, 90.0)]

    def great_circle_km(point_a, point_b):
        lon, lat = (list(map(math.radians, axis)) for axis in zip(point_a, point_b))
        unit_vectors = [
            (math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y))
            for x, y in zip(lon, lat)
        ]
        return 2 * 6371 * math.asin(math.dist(*unit_vectors) / 2)

    centers = generate_points(20)
    points = generate_points(60)[:-2]
    sites = list(enumerate(points + [points[0]] * 5))
    centers_df = spark.createDataFrame(centers, "lon double, lat double")
    sites_df = spark.createDataFrame(
        [(key, *point) for key, point in sites], ["site", "site_lon", "site_lat"]
    )
    ranked = {
        center: sorted((great_circle_km(center, point), key) for key, point in sites)
        for center in centers
    }
    within_radius = [
        (*center, key, rank)
        for center in centers
        for rank, (km, key) in enumerate(ranked[center], 1)
        if km <= 80
    ]

    pairs_df = spatial.join_within_radius(centers_df, sites_df, 80)
    assert_same_rows(
        pairs_df.select("lon", "lat", "site"), [row[:3] for row in within_radius]
    )
    nearest_df = spatial.nearest_sites(centers_df, sites_df, "site", 3, 80)
    assert_same_rows(
        nearest_df.drop("distance_km"), [row for row in within_radius if row[3] <= 3]
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_texts_matches_brute_force_jaccard(spark, dice, threshold):
    rows = {
        (
            dice.randrange(2),
            "".join(dice.choices("ab\N{HOSPITAL}", k=dice.randint(3, 16))),
        )
        for _ in range(400)
    }
    expected = []
    for (scope_a, text_a), (scope_b, text_b) in combinations(sorted(rows), 2):
        a, b = (
            {text[start : start + 3] for start in range(len(text) - 2)}
            for text in (text_a, text_b)
        )
        if scope_a == scope_b and Fraction(len(a & b), len(a | b)) >= threshold:
            expected.append((scope_a, [text_a, text_b], len(a & b) / len(a | b)))
    result_df = similar_texts(
        spark.createDataFrame(list(rows), "scope int, name string"),
        "scope",
        "name",
        threshold,
    )
    assert_same_rows(
        result_df.selectExpr(
            "scope", "sort_array(array(text_a, text_b))", "similarity"
        ),
        expected,
    )


def test_small_graph_is_partitioned_across_all_cores(spark):
    edges_df = spark.createDataFrame(list(pairwise(range(400))), "a bigint, b bigint")
    chunks_df = graphs.repartition_into_chunks(edges_df, graphs.count_chunks(edges_df))
    assert (
        chunks_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert tuples(
        graphs.component_labels(edges_df).groupBy("label").count(), "count"
    ) == [(400,)]
    assert_same_rows(
        frontiers.nearest_sources(edges_df, spark.range(1)),
        [(node, node, 0) for node in range(400)],
    )
