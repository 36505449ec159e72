"""Frontier-based value propagation over a directed edge list with columns ``a`` and ``b``.

Edges are range-partitioned by ``a`` and materialized once, with one directory per ``part``. A partition is
processed only when one of its nodes has new messages. It propagates them through its local edges with NumPy
and emits the updates, which are stored as messages to the partitions holding the updated nodes' edges. Each
iteration therefore reads and shuffles only the frontier, and a path takes one iteration per partition it enters.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    struct,
)

from countyworks.operators.frames import union_by_name
from countyworks.operators.graphs import count_chunks, repartition_into_chunks
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel partition that receives one copy of every update. The final result is read from it.
_RECORD = -1


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` for every node reachable from a source.

    ``sources`` is a single-column DataFrame of distinct nodes. Ties go to the smallest source ID.
    """
    start = materialize(
        sources.toDF("node").withColumns({"hops": lit(0), "source": col("node")})
    )
    traversable_edges = lookup_join(
        edges, start.select(col("node").alias("b")), ["b"], "left_anti"
    )
    return _propagate_until_converged(
        materialize(traversable_edges),
        start,
        _shortened_distances,
        F.min(struct("hops", "source")),
    )


def propagate_means(edges: DataFrame, known_values: DataFrame) -> DataFrame:
    """Propagate ``node`` and ``value`` through a DAG, assigning each node the mean of its predecessors.

    ``known_values`` must contain exactly the nodes with no incoming edges.
    """
    in_degrees = edges.groupBy("b").agg(count("*").alias("n_inputs"))
    edges = materialize(lookup_join(edges.select("a", "b"), in_degrees, ["b"]))
    start = known_values.selectExpr(
        "node", "value AS total", "1L AS n_known", "1L AS n_inputs"
    )
    merge_expr = expr(
        "struct(sum(total) AS total, sum(n_known) AS n_known, max(n_inputs) AS n_inputs)"
    )
    sums = materialize(
        _propagate_until_converged(
            edges, start, _propagate_partition_values, merge_expr
        )
    )
    if (
        sums.agg(F.sum("n_known")).first()[0] or 0
    ) != edges.count() + known_values.count():
        raise ValueError("the edges have a cycle, or start at a node without a value")
    return sums.select("node", (col("total") / col("n_inputs")).alias("value"))


class _GraphPartition:
    """A partition's edges and full message history, with nodes encoded as local integer indices."""

    def __init__(self, edges: pa.Table, messages: pa.Table) -> None:
        self.edges, self.news = edges, messages
        node_ids = pa.chunked_array(
            [*edges["a"].chunks, *edges["b"].chunks, *messages["node"].chunks]
        ).combine_chunks()
        node_indices = node_ids.dictionary_encode().indices.to_numpy()
        self.n_nodes = node_indices.max() + 1
        self.a, self.b, self.about = np.split(
            node_indices, [len(edges), 2 * len(edges)]
        )
        self.is_fresh = np.asarray(messages["is_fresh"])

    def report(self, has_changed: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the indices of the changed destination nodes, with their ``node`` and ``parts`` columns."""
        incoming_indices = np.flatnonzero(has_changed[self.b])
        changed, first_indices = np.unique(self.b[incoming_indices], return_index=True)
        rows = self.edges.take(incoming_indices[first_indices])
        return changed, {"node": rows["b"], "parts": rows["parts"]}


def _propagate_until_converged(
    edges: DataFrame,
    start: DataFrame,
    compute_updates: Callable[[_GraphPartition], pa.Table],
    merge_expr: Column,
) -> DataFrame:
    """Iterate until no partition has new messages. ``merge_expr`` aggregates a node's updates, which have the schema of ``start``."""

    def process_partition(partition_edges: pa.Table, messages: pa.Table) -> pa.Table:
        return compute_updates(_GraphPartition(partition_edges, messages))

    edges, routing_table = _partition_edges(edges)
    updates = start.join(routing_table, "node", "left")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in updates.dtypes)
    history: list[tuple[DataFrame, set[int]]] = []
    while True:
        target_partitions = coalesce(
            sequence(get("parts", 0), get("parts", 1)), array()
        )
        routed_updates = updates.withColumn(
            "part", explode(array_append(target_partitions, _RECORD))
        ).drop("parts")
        new_messages = materialize(routed_updates, partition_by="part")
        frontier = {
            part
            for (part,) in new_messages.filter(col("part") != _RECORD)
            .select("part")
            .distinct()
            .collect()
        }
        prior_messages = [messages for messages, parts in history if parts & frontier]
        history.append((new_messages, frontier))
        if not frontier:
            break
        messages = union_by_name(
            df.withColumn("is_fresh", lit(df is new_messages))
            for df in (*prior_messages, new_messages)
        )
        grouped_edges, grouped_messages = (
            df.filter(col("part").isin(frontier)).groupBy("part")
            for df in (edges, messages)
        )
        partition_updates = grouped_edges.cogroup(grouped_messages).applyInArrow(
            process_partition, schema
        )
        updates = (
            partition_updates.groupBy("node", "parts")
            .agg(merge_expr.alias("merged"))
            .select("node", "parts", "merged.*")
        )

    all_updates = union_by_name(
        messages.filter(col("part") == _RECORD) for messages, _ in history
    )
    return (
        all_updates.groupBy("node")
        .agg(merge_expr.alias("merged"))
        .select("node", "merged.*")
    )


def _partition_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges materialized by ``part``, and a routing table from ``node`` to ``parts``.

    ``parts`` is the first and last partition holding a node's outgoing edges. Each edge also carries
    the ``parts`` of its destination, or null if no other partition needs updates for that node.
    """
    partitioned_edges = materialize(
        repartition_into_chunks(edges, count_chunks(edges)).withColumn(
            "part", spark_partition_id()
        )
    )
    routing_table = partitioned_edges.groupBy(col("a").alias("node")).agg(
        array(F.min("part"), F.max("part")).alias("parts")
    )
    routed_edges = lookup_join(
        partitioned_edges, routing_table.toDF("b", "parts"), ["b"], "left"
    )
    return (
        materialize(
            routed_edges.withColumn("parts", nullif("parts", array("part", "part"))),
            "part",
        ),
        routing_table,
    )


def _shortened_distances(part: _GraphPartition) -> pa.Table:
    sources = part.news["source"].unique().sort()
    # Pack hops and source index into one integer so that a single minimum orders by both.
    hop_cost = len(sources)
    message_costs = (
        np.asarray(part.news["hops"], np.int64) * hop_cost
        + pc.index_in(part.news["source"], sources).to_numpy()
    )
    cost = np.full(part.n_nodes, np.iinfo(np.int64).max)
    for message_mask in (~part.is_fresh, part.is_fresh):
        previous_cost = cost.copy()
        np.minimum.at(cost, part.about[message_mask], message_costs[message_mask])
        cost_before_relaxation = cost.copy()
        while (active := (cost < previous_cost)[part.a]).any():
            previous_cost = cost.copy()
            np.minimum.at(cost, part.b[active], cost[part.a[active]] + hop_cost)
    changed, columns = part.report(cost < cost_before_relaxation)
    hops, source_indices = np.divmod(cost[changed], hop_cost)
    return pa.table(
        {
            **columns,
            "hops": hops.astype(np.int32),
            "source": sources.take(source_indices),
        }
    )


def _propagate_partition_values(part: _GraphPartition) -> pa.Table:
    def sum_by_node(
        nodes: np.ndarray, totals: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(nodes, weights, part.n_nodes) for weights in (totals, counts)]
        )

    n_inputs = np.full(part.n_nodes, -1)
    is_local = np.zeros(part.n_nodes, bool)
    n_inputs[part.b], n_inputs[part.about] = (
        part.edges["n_inputs"],
        part.news["n_inputs"],
    )
    is_local[part.b] = part.edges["parts"].is_null()
    received = np.zeros((2, part.n_nodes))
    is_traversed = np.zeros(len(part.a), bool)
    for message_mask in (~part.is_fresh, part.is_fresh):
        received += sum_by_node(
            part.about[message_mask],
            *(
                np.asarray(part.news[name])[message_mask]
                for name in ("total", "n_known")
            ),
        )
        propagated = np.zeros_like(received)
        while (ready := (received[1] == n_inputs)[part.a] & ~is_traversed).any():
            contributions = sum_by_node(
                part.b[ready], (received[0] / n_inputs)[part.a[ready]]
            )
            # Contributions to nodes with edges in other partitions return as messages, so avoid double counting.
            received += contributions * is_local
            propagated += contributions
            is_traversed |= ready
    changed, columns = part.report(propagated[1] > 0)
    total, n_known = propagated[:, changed]
    return pa.table(
        {
            **columns,
            "total": total,
            "n_known": n_known.astype(np.int64),
            "n_inputs": n_inputs[changed],
        }
    )
