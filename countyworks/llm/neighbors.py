"""Approximate nearest neighbour search by cosine similarity, using inverted lists (IVF) and an adaptive dimension scan.

Centroids are fitted on a bounded sample, and each vector is assigned to the list of its nearest centroid. The number
of lists to probe is calibrated as the minimum that reaches the target recall on trial queries, whose ground truth is
computed by brute force over all vectors. Lists and queries are then cogrouped into tiles of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from countyworks.llm.batches import share
from countyworks.llm.dimension_scan import (
    ColumnBlocks,
    DimensionScan,
    TopKNeighbors,
    as_matrix,
    directions,
)
from countyworks.operators.frames import (
    empty_frame,
    repartition_full_parallelism,
    union_by_name,
)
from countyworks.scratch import materialize

_log = logging.getLogger(__name__)

_KMEANS_ITERATIONS = 8
_ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Centroids are fitted on ``sample_size`` vectors; recall is measured on ``trial_queries`` queries.

    ``significance`` is the probability that a single test prunes a true neighbour. Each tile is limited to roughly
    ``tile_vectors`` vectors and ``tile_queries`` queries.
    """

    target_recall: float = 0.97
    significance: float = 1e-3
    block_width: int = 16
    max_lists: int = 2048
    sample_size: int = 20_000
    trial_queries: int = 256
    tile_vectors: int = 4096
    tile_queries: int = 16_384
    seed: int = 0


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id. Rows
    are dropped if the id is null, or if the vector is null, empty, all zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    vectors = materialize(_limit_duplicate_vectors(_prepare_vectors(vectors), k))
    queries = materialize(_prepare_vectors(queries))
    size_aggs = (count("*"), F.max(F.size("vector")))
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        vectors.agg(*size_aggs).first(),
        queries.agg(*size_aggs).first(),
    )
    if not n_vectors or not n_queries:
        return empty_frame(
            spark, "query_id bigint, rank int, vec_id bigint, score double"
        )

    scan = DimensionScan(
        max(vector_dim, query_dim),
        settings.block_width,
        settings.significance,
        settings.seed,
    )
    sample = _sample_unit_vectors(
        vectors, settings.sample_size, scan.dimension, settings.seed
    )[1]
    centroids = share(
        spark, _fit_centroids(sample, min(math.isqrt(n_vectors), settings.max_lists))
    )
    indexed_vectors = materialize(
        vectors.withColumn("list", _nearest_lists(centroids, 1)[0])
    )
    trial_queries = _sample_unit_vectors(
        queries, settings.trial_queries, scan.dimension, settings.seed + 1
    )
    n_probes = _estimate_n_probes(
        indexed_vectors,
        trial_queries,
        centroids,
        k,
        exclude_self,
        settings.target_recall,
    )
    # No list is empty, so k + 1 lists always contain at least k candidates other than the query itself.
    query_probes = materialize(
        queries.withColumn("lists", _nearest_lists(centroids, max(n_probes, k + 1)))
    )

    candidates = _scan_tiles(
        *_assign_tiles(indexed_vectors, query_probes, n_queries, settings),
        scan,
        k,
        exclude_self,
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates always tie, so the results are unchanged."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("copy", row_number).filter(col("copy") <= k + 1).drop("copy")
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)


def _sample_unit_vectors(
    df: DataFrame, size: int, dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = df.orderBy(xxhash64("id", lit(seed))).limit(size).toArrow()
    return sample["id"].to_numpy(), directions(
        as_matrix(sample["vector"].combine_chunks(), dimension)
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping empty clusters."""

    def assign_clusters(centroids: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in _split_into_chunks(sample)
            ]
        )

    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-9
        np.add.at(sums, assign_clusters(centroids), sample)
        centroids = directions(sums)
    return centroids[np.unique(assign_clusters(centroids))]


def _split_into_chunks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_ROWS_PER_STEP, len(matrix), _ROWS_PER_STEP))


def _nearest_lists(centroids: Broadcast, n: int) -> Column:
    def find_nearest_centroids(vectors: pa.Array) -> pa.Array:
        n_lists, dimension = centroids.value.shape
        top_n = min(n, n_lists)
        chunks = _split_into_chunks(directions(as_matrix(vectors, dimension)))
        list_ids = [
            np.argpartition(-chunk @ centroids.value.T, top_n - 1)[:, :top_n].astype(
                np.int32
            )
            for chunk in chunks
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * top_n, np.concatenate(list_ids).ravel()
        )

    return arrow_udf(find_nearest_centroids, "array<int>")("vector")


def _estimate_n_probes(
    indexed_vectors: DataFrame,
    trial_queries: tuple[np.ndarray, ...],
    centroids: Broadcast,
    k: int,
    exclude_self: bool,
    target_recall: float,
) -> int:
    """Return the minimum number of lists to probe to reach ``target_recall`` on the trial queries."""
    trial_ids, trial_vectors = trial_queries

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                trial_vectors
                @ directions(as_matrix(batch["vector"], trial_vectors.shape[1])).T
            )
            scores[(trial_ids[:, None] == batch["id"].to_numpy()) & exclude_self] = (
                -np.inf
            )
            top_n = min(k, len(batch))
            row = np.arange(len(trial_ids)).repeat(top_n)
            column = np.argpartition(scores, -top_n)[:, -top_n:].ravel()
            neighbors = {
                "vec_id": batch["id"].take(column),
                "list": batch["list"].take(column),
            }
            yield pa.record_batch(
                {"query_id": row, **neighbors, "score": scores[row, column]}
            )

    pairs = indexed_vectors.mapInArrow(
        brute_force_search, "query_id bigint, vec_id bigint, list int, score double"
    )
    ground_truth = _select_top_k(pairs.filter(col("score") > -math.inf), k).toArrow()
    if not len(ground_truth):
        return 1
    probe_ranks = np.argsort(np.argsort(-trial_vectors @ centroids.value.T))
    required_probes = (
        probe_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["list"].to_numpy()
        ]
        + 1
    )
    n_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    _log.info(
        "probing %d of %d lists, with recall %.3f",
        n_probes,
        len(centroids.value),
        np.mean(required_probes <= n_probes),
    )
    return n_probes


def _assign_tiles(
    indexed_vectors: DataFrame,
    query_probes: DataFrame,
    n_queries: int,
    settings: SearchSettings,
) -> list[DataFrame]:
    """Add the tile key columns ``shelf``, ``part`` and ``turn`` to the vectors and queries.

    Small lists are combined into one bucket (``shelf``). If a bucket has too many vectors, they are salted by ``part``
    and its queries are replicated to every part. If it has too many queries, they are salted by ``turn`` and its
    vectors are replicated likewise.
    """
    assignments = [
        indexed_vectors.select("list", lit(1).alias("held")),
        query_probes.select(explode("lists").alias("list")),
    ]
    list_counts = (
        union_by_name(assignments)
        .groupBy("list")
        .agg(count("held"), count_if(isnull("held")))
        .collect()
    )
    vector_counts, query_counts = np.zeros((2, max(row[0] for row in list_counts) + 1))
    for list_id, *counts in list_counts:
        vector_counts[list_id], query_counts[list_id] = counts

    bucket_ids = np.unique(
        (np.cumsum(vector_counts) - vector_counts) // (settings.tile_vectors / 2),
        return_inverse=True,
    )[1]
    split_factors = {
        "parts": np.bincount(bucket_ids, vector_counts) / settings.tile_vectors,
        "turns": np.minimum(np.bincount(bucket_ids, query_counts), n_queries)
        / settings.tile_queries,
    }
    n_vector_salts, n_query_salts = (
        lit(np.ceil(factor).clip(1).astype(np.int32))[col("shelf")]
        for factor in split_factors.values()
    )
    bucket_by_list = lit(bucket_ids.astype(np.int32))

    def assign_salt(n: Column) -> Column:
        return pmod(F.hash("id"), n)

    def explode_salts(n: Column) -> Column:
        return explode(sequence(lit(0), n - 1))

    vectors = indexed_vectors.withColumn("shelf", bucket_by_list[col("list")])
    queries = query_probes.withColumn(
        "shelf",
        explode(array_distinct(transform("lists", lambda x: bucket_by_list[x]))),
    )
    queries = queries.withColumn(
        "lists", F.filter("lists", lambda x: bucket_by_list[x] == col("shelf"))
    )
    return [
        vectors.withColumn("part", assign_salt(n_vector_salts)).withColumn(
            "turn", explode_salts(n_query_salts)
        ),
        queries.withColumn("part", explode_salts(n_vector_salts)).withColumn(
            "turn", assign_salt(n_query_salts)
        ),
    ]


def _scan_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    scan: DimensionScan,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    def scan_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        vector_blocks = ColumnBlocks(tile_vectors, scan)
        query_blocks = ColumnBlocks(tile_queries, scan)
        top_k = TopKNeighbors(query_blocks, scan, k, exclude_self)
        vector_lists = tile_vectors["list"].to_numpy()
        probes = tile_queries["lists"].combine_chunks()
        query_indices = pc.list_parent_indices(probes).to_numpy()
        probed_lists = probes.flatten().to_numpy()
        for list_id in np.intersect1d(probed_lists, vector_lists):
            top_k.offer(
                query_indices[probed_lists == list_id],
                vector_blocks,
                np.flatnonzero(vector_lists == list_id),
            )
        pairs = {
            "query_id": query_blocks.ids.repeat(k),
            "vec_id": top_k.ids.ravel(),
            "score": top_k.scores.ravel(),
        }
        return pa.table(pairs).filter(np.isfinite(pairs["score"]))

    tile_keys = ["shelf", "part", "turn"]
    grouped_vectors, grouped_queries = (
        repartition_full_parallelism(df, *tile_keys).groupBy(tile_keys)
        for df in (vectors, queries)
    )
    return grouped_vectors.cogroup(grouped_queries).applyInArrow(
        scan_tile, "query_id bigint, vec_id bigint, score double"
    )
