"""Nearest-neighbour scan that prunes candidates early using partial distances.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions follows
Beta(d/2, (D-d)/2). After each column block, the scan tests the hypothesis that a candidate is as close as the
current k-th nearest neighbour, and prunes it if its partial distance is too large (based on Gao and Long,
"High-Dimensional Approximate Nearest Neighbor Search", 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from countyworks.llm.batches import expand_run_indices

_ROUNDING_TOLERANCE = 1e-12
_QUERIES_PER_STEP = 128
_CANDIDATES_PER_STEP = 256
# Above this fraction of active pairs in a batch, a dense matrix product is cheaper than indexing individual pairs.
_DENSITY_THRESHOLD = 0.1


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Each row is scaled by a power of two, which avoids overflow and preserves cosine similarity.
    """
    matrix = np.zeros((len(vectors), dimension))
    matrix[expand_run_indices(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def directions(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class DimensionScan:
    """Scan parameters: a random rotation, column block boundaries, and the critical value for each block's test."""

    def __init__(
        self, dimension: int, block_width: int, significance: float, seed: int
    ) -> None:
        self.dimension = dimension
        self.rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimension, dimension))
        )[0]
        self.cuts = list(range(block_width, dimension, block_width))
        quantiles = (
            _beta_quantile(n_dims / 2, (dimension - n_dims) / 2, 1 - significance)
            for n_dims in self.cuts
        )
        self.critical_shares = [*quantiles, 1.0]


class ColumnBlocks:
    """Vectors and their IDs, stored both unrotated and as rotated unit vectors in contiguous column blocks."""

    def __init__(self, rows: pa.Table, scan: DimensionScan) -> None:
        self.ids = rows["id"].to_numpy()
        self.original = as_matrix(rows["vector"].combine_chunks(), scan.dimension)
        self.lengths = np.linalg.norm(self.original, axis=1)
        rotated = directions(self.original) @ scan.rotation
        self.blocks = [
            np.ascontiguousarray(block)
            for block in np.split(rotated, scan.cuts, axis=1)
        ]
        self.squares = [(block**2).sum(axis=1) for block in self.blocks]


class TopKNeighbors:
    """Track the ``ids`` and cosine ``scores`` of each query's top ``k`` candidates, in descending score order."""

    def __init__(
        self, queries: ColumnBlocks, scan: DimensionScan, k: int, exclude_self: bool
    ) -> None:
        self._queries = queries
        self._scan = scan
        self._skip_own_id = exclude_self
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        candidates: ColumnBlocks,
        candidate_indices: np.ndarray,
    ) -> None:
        """Compare the selected queries with the selected candidates and update the top-k results."""
        for rows in np.split(
            query_indices,
            range(_QUERIES_PER_STEP, len(query_indices), _QUERIES_PER_STEP),
        ):
            for columns in np.split(
                candidate_indices,
                range(
                    _CANDIDATES_PER_STEP, len(candidate_indices), _CANDIDATES_PER_STEP
                ),
            ):
                self._keep_best(candidates, *self._survivors(rows, candidates, columns))

    def _survivors(
        self, rows: np.ndarray, candidates: ColumnBlocks, columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, candidate) index pairs that pass every pruning test and rank in the batch's top ``k``."""
        queries, k = self._queries, self.ids.shape[1]
        kth_distances = 2 - 2 * self.scores[rows, -1:]
        distances = np.zeros((len(rows), len(columns)))
        active = (queries.ids[rows, None] != candidates.ids[columns]) | (
            not self._skip_own_id
        )
        for block, critical_value in enumerate(self._scan.critical_shares):
            query_block = queries.blocks[block]
            candidate_block = candidates.blocks[block]
            if np.count_nonzero(active) > _DENSITY_THRESHOLD * active.size:
                distances += (
                    queries.squares[block][rows, None]
                    + candidates.squares[block][columns]
                )
                distances -= 2 * query_block[rows] @ candidate_block[columns].T
            else:
                row, column = np.nonzero(active)
                distances[row, column] += (
                    (query_block[rows[row]] - candidate_block[columns[column]]) ** 2
                ).sum(axis=1)
            active &= distances <= critical_value * kth_distances + _ROUNDING_TOLERANCE

        if (rows_over_k := np.flatnonzero(np.count_nonzero(active, axis=1) > k)).size:
            masked_distances = np.where(
                active[rows_over_k], distances[rows_over_k], np.inf
            )
            active[rows_over_k] = (
                masked_distances
                <= np.partition(masked_distances, k - 1)[:, k - 1 : k]
                + _ROUNDING_TOLERANCE
            )
        row, column = np.nonzero(active)
        return rows[row], columns[column]

    def _keep_best(
        self, candidates: ColumnBlocks, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        queries = self._queries
        k = self.ids.shape[1]
        updated_rows = np.unique(rows)
        products = (queries.original[rows] * candidates.original[columns]).sum(axis=1)
        scores = np.append(
            products / (queries.lengths[rows] * candidates.lengths[columns]),
            self.scores[updated_rows],
        )
        ids = np.append(candidates.ids[columns], self.ids[updated_rows])
        query_indices = np.append(rows, updated_rows.repeat(k))
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = scores[top_k], ids[top_k]


def _beta_quantile(
    a: float, b: float, probability: float, n_steps: int = 100_000
) -> float:
    points = (np.arange(n_steps) + 0.5) / n_steps
    log_density = (a - 1) * np.log(points) + (b - 1) * np.log1p(-points)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        int(np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])) + 1
    ) / n_steps
