"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with its own context tree over the preceding bytes. A
node counts the zeros and ones seen in its context. Its weighted probability is the mean of its Krichevsky-Trofimov
(KT) estimate and the product of its children's weighted probabilities, so the root is a mixture over all depths,
weighted by how well each fits the training data.

The model is derived entirely from n-gram counts. An n-gram is a byte and its full context, packed into one integer
with the oldest byte most significant. N-grams that share their two most recent context bytes form a subtree, which
is processed by a single task. The top two levels have at most 65,535 nodes for any corpus and are broadcast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from countyworks.llm.batches import share, get_text_buffers
from countyworks.llm.key_counts import KeyExtractor
from countyworks.operators.frames import repartition_full_parallelism

# This byte never occurs in UTF-8. It pads the context before a text and is encoded as the end-of-text marker.
BOUNDARY = 0xFF
MAX_DEPTH = 6

_SPLIT_DEPTH = 2
_GRAMS_PER_TASK = 100_000


class _Nodes(NamedTuple):
    """Nodes at one depth. Each key packs the context, a sentinel 1 bit and the current byte's preceding bits."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


class _Level(NamedTuple):
    """A tree level: its nodes, the mixture weight of each node's KT estimate, and each child row's parent index."""

    nodes: _Nodes
    own_share: np.ndarray
    parent_of: np.ndarray


def byte_grams(depth: int) -> KeyExtractor:
    """Build an extractor that emits each byte and the end-of-text marker with ``depth`` bytes of preceding context.

    ASCII letters are lowercased first.
    """
    if not _SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {_SPLIT_DEPTH} to {MAX_DEPTH}")

    def extract_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_text_buffers(pc.ascii_lower(texts))
        stream = np.concatenate(
            [np.zeros(7, np.uint8), np.insert(data, offsets[1:], BOUNDARY)]
        )
        offsets = offsets + np.arange(len(offsets))
        ngram_mask = 256 ** (depth + 1) - 1
        ngrams = np.ndarray(offsets[-1], ">i8", stream, strides=(1,)) & ngram_mask
        for position in range(depth):
            ngrams[
                offsets[:-1][np.diff(offsets) > position] + position
            ] |= ngram_mask - (256 ** (position + 1) - 1)
        return pa.array(ngrams), offsets

    return KeyExtractor(extract_ngrams, "bigint")


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length, in bits, of each n-gram's last byte.

    Expects the columns ``key``, ``count`` and ``training_count``, and returns ``key``, ``count`` and ``bits``.

    Rows are distinct n-grams, so repeated occurrences of a context add no skew, and a subtree has at most
    ``256 ** (depth - 1)`` rows. The input is read three times and should be materialized.
    """
    n_groups = max(math.ceil(ngram_counts.count() / _GRAMS_PER_TASK), 1)
    subtree_key = shiftright("key", 8).bitwiseAND(256**_SPLIT_DEPTH - 1)
    counts_with_group = ngram_counts.withColumn(
        "group", pmod(xxhash64(subtree_key), n_groups)
    )
    groups = repartition_full_parallelism(counts_with_group, "group").groupBy("group")

    def aggregate_subtree_roots(ngrams: pa.Table) -> pa.Table:
        root_levels = (
            _build_levels_bottom_up(
                _get_bit_decisions(ngrams, bit_index)[0],
                depth,
                _SPLIT_DEPTH,
                from_leaves=True,
            )[-1]
            for bit_index in range(8)
        )
        return pa.concat_tables(
            pa.table(_aggregate_nodes(level.nodes, _SPLIT_DEPTH - 1)[0]._asdict())
            for level in root_levels
        )

    roots = groups.applyInArrow(
        aggregate_subtree_roots,
        "keys bigint, zeros double, ones double, log_weighted double",
    )
    children = roots.groupBy("keys").sum("zeros", "ones", "log_weighted").toArrow()
    top_mixtures = share(
        ngram_counts.sparkSession,
        _compute_top_mixtures(
            _Nodes(*(column.to_numpy() for column in children.columns))
        ),
    )

    def compute_group_code_lengths(ngrams: pa.Table) -> pa.Table:
        code_lengths = np.zeros(len(ngrams))
        for bit_index in range(8):
            leaves, bit_values = _get_bit_decisions(ngrams, bit_index)
            levels = _build_levels_bottom_up(
                leaves, depth, _SPLIT_DEPTH, from_leaves=True
            )
            mixtures = _propagate_mixtures_down(
                levels, top_mixtures.value[:, levels[-1].nodes.keys % 256**_SPLIT_DEPTH]
            )
            code_lengths -= np.log2(np.where(bit_values, mixtures[1], mixtures[0]))
        return ngrams.select(["key", "count"]).append_column(
            "bits", pa.array(code_lengths)
        )

    return groups.applyInArrow(
        compute_group_code_lengths, "key bigint, count bigint, bits double"
    )


def _get_bit_decisions(ngrams: pa.Table, bit_index: int) -> tuple[_Nodes, np.ndarray]:
    """Return each n-gram's contribution to the leaf counts for one bit of its last byte, and that bit's value."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["training_count"].to_numpy()
    bit_values = keys >> (7 - bit_index) & 1
    leaf_keys = keys & ~255 | (256 | keys & 255) >> (8 - bit_index)
    return (
        _Nodes(
            leaf_keys,
            counts * (1 - bit_values),
            counts * bit_values,
            np.zeros(len(keys)),
        ),
        bit_values,
    )


def _aggregate_nodes(rows: _Nodes, depth: int) -> tuple[_Nodes, np.ndarray]:
    """Sum rows by their node at ``depth``, returning the aggregated nodes and each row's node index."""
    keys, node_indices = np.unique(rows.keys % 256 ** (depth + 1), return_inverse=True)
    return (
        _Nodes(keys, *(np.bincount(node_indices, column) for column in rows[1:])),
        node_indices,
    )


def _build_levels_bottom_up(
    rows: _Nodes, max_depth: int, min_depth: int, from_leaves: bool
) -> list[_Level]:
    levels = []
    for depth in range(max_depth, min_depth - 1, -1):
        nodes, parent_indices = _aggregate_nodes(rows, depth)
        log_kt_term = _log_kt_estimate(nodes.zeros, nodes.ones)
        if from_leaves and depth == max_depth:
            log_weighted = log_kt_term
        else:
            log_kt_term = log_kt_term - math.log(2)
            log_weighted = np.logaddexp(log_kt_term, nodes.log_weighted - math.log(2))
        rows = nodes._replace(log_weighted=log_weighted)
        levels.append(_Level(rows, np.exp(log_kt_term - log_weighted), parent_indices))
    return levels


def _propagate_mixtures_down(levels: list[_Level], mixtures: np.ndarray) -> np.ndarray:
    """Propagate mixtures down the tree. Their three rows hold accumulated P(0), P(1) and the remaining weight."""
    for nodes, kt_weight, parent_indices in reversed(levels):
        totals = nodes.zeros + nodes.ones + 1
        estimate = np.stack(
            [
                (nodes.zeros + 0.5) / totals,
                (nodes.ones + 0.5) / totals,
                np.full(len(totals), -1.0),
            ]
        )
        mixtures = (mixtures + mixtures[2] * kt_weight * estimate)[:, parent_indices]
    return mixtures


def _compute_top_mixtures(children: _Nodes) -> np.ndarray:
    """Compute the partial mixtures of the levels above the subtrees, indexed by each subtree's parent key."""
    levels = _build_levels_bottom_up(children, _SPLIT_DEPTH - 1, 0, from_leaves=False)
    mixtures = np.zeros((3, 256**_SPLIT_DEPTH))
    mixtures[:, children.keys] = _propagate_mixtures_down(
        levels, np.array([[0.0], [0.0], [1.0]])
    )
    return mixtures


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])[
        encoded.indices.to_numpy()
    ]
