"""Select conversations from reply trees using only DataFrame operations.

A message has ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Trees are traversed by
pointer doubling, so a tree of depth ``d`` takes about ``log2(d)`` self-joins. The joins carry only ids and sums:
no row stores a full path, and message text is joined once, to the selected branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nanvl,
    nullif,
    struct,
    when,
)

from countyworks.operators.frames import union_by_name
from countyworks.operators.joins import lookup_join
from countyworks.scratch import materialize

_MESSAGE_KEY = ["tree", "message_id"]


def convert_turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to trees where each row replies to the previous one.

    Every row becomes a message, including duplicates. Nulls sort first, and ties are broken by role and text.
    """
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    messages = turns.select(
        col("conv_id").alias("tree_id"), row_number.alias("message_id"), "role", "text"
    )
    return messages.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` root-to-leaf paths of each tree, or on all paths if ``None``.

    Output columns are ``tree_id``, the path's ``rank``, ``leaf_id`` and ``branch_score``, then zero-based
    ``position``, ``role`` and ``text``. Paths rank by mean score, then length, then smallest leaf id; null and NaN
    scores count as zero. A message with a null or missing parent is a root, and null is a valid tree id. Messages
    with a null id, or in or below a cycle, are dropped. Rows with the same id are deduplicated, keeping the
    highest score. Other columns are ignored.
    """
    nodes = materialize(_deduplicate_messages(messages))
    levels = _build_ancestor_jump_tables(nodes)
    resolved = union_by_name(levels).filter(isnull("ancestor"))
    parents = nodes.select("tree", col("parent_id").alias("message_id")).distinct()
    leaves = resolved.join(parents, _MESSAGE_KEY, "left_anti").withColumn(
        "branch_score", col("total") / col("length")
    )

    rank_window = Window.partitionBy("tree").orderBy(
        desc("branch_score"), desc("length"), "message_id"
    )
    ranked_leaves = leaves.withColumn("rank", F.row_number().over(rank_window))
    if per_tree is not None:
        ranked_leaves = ranked_leaves.filter(col("rank") <= per_tree)
    selected_leaves = ranked_leaves.withColumns(
        {"leaf_id": col("message_id"), "position": col("length") - 1}
    )

    branch_columns = ["rank", "leaf_id", "branch_score", "position"]
    # Neither DataFrame carries text. Materializing them stops AQE from replanning all joins after each one.
    selected_leaves = materialize(
        selected_leaves.select(*_MESSAGE_KEY, *branch_columns)
    )
    branch_nodes = materialize(_with_ancestors(selected_leaves, levels))
    return lookup_join(branch_nodes, nodes, _MESSAGE_KEY).select(
        "tree.tree_id", *branch_columns, "role", "text"
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    parent_id = (
        col("parent_id").cast(messages.schema["message_id"].dataType).alias("parent_id")
    )
    return (
        messages.filter(isnotnull("message_id"))
        # Wrap the tree id in a struct to make the join key null-safe.
        .groupBy(struct("tree_id").alias("tree"), "message_id")
        .agg(F.max(struct(score, parent_id, "role", "text")).alias("message"))
        .select(*_MESSAGE_KEY, "message.*")
    )


def _build_ancestor_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables where level ``k`` maps each unresolved message to its ``ancestor`` ``2 ** k`` steps up.

    ``length`` and ``total`` are the count and score sum from the message up to, but excluding, that ancestor. A
    message with no such ancestor is resolved to its root and is omitted from later levels.
    """
    parent_lookup = nodes.select(
        "tree",
        col("message_id").alias("parent_id"),
        col("message_id").alias("ancestor"),
    )
    base_level = lookup_join(nodes, parent_lookup, ["tree", "parent_id"], "left")
    initial_sums = [lit(1).cast("bigint").alias("length"), col("score").alias("total")]
    levels = [materialize(base_level.select(*_MESSAGE_KEY, "ancestor", *initial_sums))]
    while _needs_next_level(levels[-1]):
        latest_jumps = union_by_name(
            [*(level.filter(isnull("ancestor")) for level in levels[:-1]), levels[-1]]
        )
        ancestor_jumps = latest_jumps.toDF(
            "tree", "ancestor", "further", "length_above", "total_above"
        )
        next_level = lookup_join(
            levels[-1].filter(isnotnull("ancestor")),
            ancestor_jumps,
            ["tree", "ancestor"],
        ).select(
            *_MESSAGE_KEY,
            col("further").alias("ancestor"),
            (col("length") + col("length_above")).alias("length"),
            (col("total") + col("total_above")).alias("total"),
        )
        levels.append(materialize(next_level))
    return levels


def _needs_next_level(level: DataFrame) -> bool:
    """Return whether this level resolved some, but not all, of its messages.

    Depths are contiguous, so if no message reaches its root, the remaining ones are in or below cycles.
    """
    n_unresolved, n_total = level.agg(count("ancestor"), count("*")).first()
    return 0 < n_unresolved < n_total


def _with_ancestors(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add all ancestors by binary lifting. Taking or skipping each jump, longest first, visits each exactly once."""
    for k, level in reversed(list(enumerate(levels[:-1]))):
        current = struct("message_id", "position")
        ancestor = struct(
            col("ancestor").alias("message_id"),
            (col("position") - 2**k).alias("position"),
        )
        targets = when(isnull("ancestor"), array(current)).otherwise(
            array(current, ancestor)
        )
        jumps = lookup_join(
            nodes,
            level.select(*_MESSAGE_KEY, "ancestor").filter(isnotnull("ancestor")),
            _MESSAGE_KEY,
            "left",
        )
        nodes = jumps.select(
            *nodes.drop("message_id", "position").columns, inline(targets)
        )
    return nodes
