"""Test nearest-neighbor search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from countyworks.llm import jobs
from countyworks.llm.dimension_scan import ColumnBlocks, DimensionScan, directions
from countyworks.llm.neighbors import SearchSettings, nearest_neighbors
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import assert_same_rows, tuples
from tests.support.tables import read_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbors_df, vectors: np.ndarray, query_ids) -> float:
    cosines = directions(vectors) @ directions(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    ground_truth = {
        (query, neighbor)
        for query in query_ids
        for neighbor in np.argsort(-cosines[query].round(12), stable=True)[:5]
    }
    rows = tuples(neighbors_df)
    assert [row[:2] for row in rows] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [cosines[query, neighbor] for query, _, neighbor, _ in rows], abs=1e-12
    )
    return len(
        ground_truth & {(query, neighbor) for query, _, neighbor, _ in rows}
    ) / len(ground_truth)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_job_meets_recall_threshold(spark, data_root, dataset):
    location = str(data_root / dataset)
    rows = sorted(read_rows(location, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            jobs.embedding_neighbors(spark, location),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.9
    )


def test_recall_with_clusters_duplicate_vectors_and_small_tiles(spark, small_batches):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6, 48))[
        rng.integers(6, size=1500)
    ] + 0.4 * rng.standard_normal((1500, 48))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = SearchSettings(sample_size=300, tile_vectors=30, tile_queries=20)
    neighbors_df = nearest_neighbors(
        df, df.filter("vec_id % 10 = 0"), 5, settings=settings
    )
    assert recall(neighbors_df, vectors, range(0, 1500, 10)) >= 0.95


def test_pruning_thresholds_retain_neighbors_and_reject_distant_vectors_early():
    rng = np.random.default_rng(2)
    scan = DimensionScan(128, 16, 0.01, seed=0)
    table = pa.table(
        {"id": range(8000), "vector": rng.standard_normal((8000, 128)).tolist()}
    )
    block_diffs = (
        block[::2] - block[1::2] for block in ColumnBlocks(table, scan).blocks
    )
    partial_sq_distances = np.cumsum(
        [(diff**2).sum(axis=1) for diff in block_diffs], axis=0
    )
    critical_ratios = np.array(scan.critical_shares)[:, None]
    assert (partial_sq_distances > critical_ratios * partial_sq_distances[-1]).mean(
        axis=1
    ).max() < 0.02
    assert (partial_sq_distances > critical_ratios * partial_sq_distances[-1] / 4)[
        0
    ].mean() > 0.9


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    valid_vectors = [[1.0, 0.0], [2.0, 0.0], [1e300, 0.0], [4.0], [0.0, 1.0]]
    rows = [
        *enumerate(valid_vectors + invalid_vectors),
        (4, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    neighbors_df = nearest_neighbors(df, df.filter("vec_id NOT IN (0, 2, 3, 4)"), 5)
    assert_same_rows(
        neighbors_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0), (1, 4, 4, 0.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_no_candidates(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbors(df, df, 5).count() == 0
