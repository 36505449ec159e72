"""Graph algorithms over an edge list with columns ``a`` and ``b``.

Geographic graphs have long paths, so advancing one hop per Spark job would take thousands of jobs. Instead,
edges are range-partitioned to co-locate nearby codes, and each task iterates to a fixed point on its local
edges with NumPy. An aggregation then merges the partial results. Tasks process edges in chunks of bounded
size, and a high-degree node's edges may span many tasks. Each iteration is materialized to shared storage,
so losing an executor only requires recomputing part of one iteration.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.select(
        inline(
            array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
        )
    )


def induced_subgraph_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``, a single-column DataFrame."""
    for endpoint in "ab":
        edges = lookup_join(edges, nodes.toDF(endpoint), [endpoint], "left_semi")
    return edges.select("a", "b")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every node adjacent to another. The label is an arbitrary node in its component.

    Each iteration contracts the components within a chunk to their node with the lowest random rank. This
    removes a constant fraction of the nodes even without locality, so the number of iterations is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Only nodes
    that span multiple chunks produce edges for the next iteration, linking their roots in those chunks.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    edges = edges.select("a", "b")
    contractions = []
    for seed in count():
        edges = materialize(edges.filter("a != b"))
        n_chunks = count_chunks(edges, is_contracted=seed > 0)
        ranked = edges.withColumns(
            {f"rank_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
        )
        roots = materialize(
            _find_chunk_roots(
                repartition_into_chunks(ranked, n_chunks),
                f"node {node_type}, leader {node_type}",
            )
        )
        if n_chunks == 1:
            contractions.append(roots.toDF("node", "label"))
            break
        is_shared = (F.min("leader") < F.max("leader")).alias("is_shared")
        labels = materialize(
            roots.groupBy("node").agg(F.min("leader").alias("label"), is_shared)
        )
        contractions.append(labels.drop("is_shared"))
        if (shared_nodes := labels.filter("is_shared")).isEmpty():
            break
        edges = (
            lookup_join(roots, shared_nodes, ["node"])
            .select("label", "leader")
            .toDF("a", "b")
            .distinct()
        )

    # Compose the label mappings in reverse, from the smallest graph to the largest.
    labels = contractions.pop()
    for previous_labels in reversed(contractions):
        labels = relabel(previous_labels, "label", labels)
    return labels


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(rows, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(rows.columns)


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints, drop self-loops and return the distinct edges with ``a`` < ``b``."""
    contracted = relabel(relabel(edges, "a", labels), "b", labels).filter("a != b")
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's smallest node ID (``least``) and ``size``.

    ``nodes`` is a single-column DataFrame of distinct nodes.
    """
    members = relabel(
        nodes.toDF("node").withColumn("label", col("node")),
        "label",
        component_labels(edges),
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return lookup_join(members, components, ["label"]).drop("label")


def count_chunks(edges: DataFrame, *, is_contracted: bool = False) -> int:
    """Return a chunk count that bounds chunk size and uses every core. A small contracted graph may use just one chunk."""
    min_chunks = (
        1 if is_contracted else edges.sparkSession.sparkContext.defaultParallelism
    )
    return max(math.ceil(edges.count() / EDGES_PER_CHUNK), min_chunks)


def repartition_into_chunks(edges: DataFrame, n_chunks: int) -> DataFrame:
    """Range-partition the edges into ``n_chunks`` partitions so the task count scales with the graph."""
    return edges.repartitionByRange(n_chunks, "a", "b")


def _find_chunk_roots(edges: DataFrame, schema: str) -> DataFrame:
    # Range boundaries are sampled and cannot split duplicate edges, so some partitions exceed the target size.
    max_edges = 2 * EDGES_PER_CHUNK

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= max_edges:
                yield _find_local_roots(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _find_local_roots(pa.concat_batches(buffer))

    return edges.mapInArrow(process_partition, schema)


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    nodes, (a, b) = endpoints.dictionary, np.split(endpoints.indices.to_numpy(), 2)
    ranks = np.empty(len(nodes), np.int64)
    ranks[a], ranks[b] = edges["rank_a"], edges["rank_b"]
    rank_order = np.argsort(ranks)
    positions = np.argsort(rank_order)
    nodes = nodes.take(rank_order)
    a = positions[a]
    b = positions[b]

    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return pa.record_batch({"node": nodes, "leader": nodes.take(parent)})
