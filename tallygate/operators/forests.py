"""Compute roots, depths, path sums and subtree sums for parent-child hierarchies of any depth.

Uses pointer jumping (doubling). After k iterations, each node has summed the 2^k nodes from itself
toward the root and its descendants fewer than 2^k edges below, and points to its 2^k-th ancestor.
A tree of depth d takes log2(d) iterations, without materializing ancestor-descendant pairs. If no
node reaches a root during an iteration, the remaining nodes are in a cycle or descend from one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tallygate.functions.nulls import all_not_null, null_to_zero
from tallygate.operators.joins import lookup_join
from tallygate.operators.small_groups import MAX_ROWS_PER_TASK, split_by_size
from tallygate.workspace import IterationState, materialize


def traverse_forest(
    nodes: DataFrame,
    group_cols: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Traverse the `parent` links of every `node` within its group, accumulating `weight`.

    A node is a root if its parent is null or missing from the group. The result has `group_cols`,
    `node`, `weight` and the following columns, which are null for nodes that never reach a root:

    * `root` and `orphaned`: the root node, and whether it references a missing parent;
    * `path_nodes` and `path_weight`: totals from the root to the node, inclusive;
    * `subtree_nodes` and `subtree_weight`: totals for the node and all its descendants.
    """
    nodes = materialize(nodes.select(*group_cols, "node", "parent", "weight"))
    initial_state = nodes.withColumnRenamed("parent", "up").withColumns(
        {
            "root": col("node"),
            "orphaned": all_not_null("up"),
            "path_nodes": lit(1).cast("bigint"),
            "path_weight": col("weight"),
            "subtree_nodes": lit(1).cast("bigint"),
            "subtree_weight": col("weight"),
        }
    )
    buckets, large_groups = split_by_size(initial_state, group_cols, max_rows_per_task)
    state = buckets.applyInArrow(
        _make_bucket_solver(list(group_cols)), initial_state.schema.toNullable()
    )
    if large_groups is not None:
        state = state.unionByName(_pointer_jump_with_joins(large_groups, group_cols))
    derived_cols = [
        name for name in initial_state.columns if name not in (*nodes.columns, "up")
    ]
    has_root = isnull("up")
    return state.withColumns(
        {name: when(has_root, col(name)) for name in derived_cols}
    ).drop("up")


def _pointer_jump_with_joins(state: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    iteration = IterationState()
    unresolved_count = state.filter(all_not_null("up")).count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        state = iteration.advance(_pointer_jump_step(state, group_cols))
        unresolved_count, previous_count = (
            state.filter(all_not_null("up")).count(),
            unresolved_count,
        )
    return state


def _pointer_jump_step(state: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Resolved nodes join to themselves to avoid skew on a null join key.
    keyed_state = state.withColumn("_target", coalesce("up", "node"))
    path = struct("up", "root", "orphaned", "path_nodes", "path_weight").alias("above")
    ancestors = state.select(*group_cols, col("node").alias("_target"), path)
    descendant_totals = (
        state.filter(all_not_null("up"))
        .groupBy(*group_cols, col("up").alias("node"))
        .agg(
            F.sum("subtree_nodes").alias("_nodes"),
            F.sum("subtree_weight").alias("_weight"),
        )
    )
    joined_df = lookup_join(
        keyed_state, descendant_totals, [*group_cols, "node"], "left"
    )
    joined_df = lookup_join(joined_df, ancestors, [*group_cols, "_target"], "left")
    ancestor = when(all_not_null("up"), col("above"))
    return joined_df.withColumns(
        {
            "up": ancestor["up"],
            "root": coalesce(ancestor["root"], "root"),
            "orphaned": coalesce(ancestor["orphaned"], "orphaned"),
            "path_nodes": col("path_nodes") + null_to_zero(ancestor["path_nodes"]),
            "path_weight": col("path_weight") + null_to_zero(ancestor["path_weight"]),
            "subtree_nodes": col("subtree_nodes") + null_to_zero("_nodes"),
            "subtree_weight": col("subtree_weight") + null_to_zero("_weight"),
        }
    ).select(*state.columns)


def _make_bucket_solver(group_cols: list[str]) -> Callable[[pa.Table], pa.Table]:
    # Closures are serialized by value, so executors don't need this package installed.
    def traverse_bucket(state: pa.Table) -> pa.Table:
        num_nodes = len(state)
        indexed = state.select([*group_cols, "node", "up"]).append_column(
            "row", [np.arange(num_nodes)]
        )
        parents = indexed.select([*group_cols, "node", "row"]).rename_columns(
            [*group_cols, "up", "up_row"]
        )
        joined = indexed.join(parents, [*group_cols, "up"], use_threads=False).sort_by(
            "row"
        )
        pointers = np.copy(joined["up_row"].fill_null(-1).to_numpy())
        roots = np.arange(num_nodes)
        path_sums, subtree_sums = (
            {
                name: np.copy(state[name].to_numpy())
                for name in (f"{prefix}_nodes", f"{prefix}_weight")
            }
            for prefix in ("path", "subtree")
        )
        for _ in range(num_nodes.bit_length()):
            unresolved = np.flatnonzero(pointers >= 0)
            ancestors = pointers[unresolved]
            for sums in path_sums.values():
                sums[unresolved] += sums[ancestors]
            for sums in subtree_sums.values():
                np.add.at(sums, ancestors, sums[unresolved])
            roots[unresolved], pointers[unresolved] = (
                roots[ancestors],
                pointers[ancestors],
            )
        updated_columns = {
            "up": state["node"].take(pa.array(pointers, mask=pointers < 0)),
            "root": state["node"].take(roots),
            "orphaned": state["orphaned"].take(roots),
        }
        columns = {
            name: state[name] for name in state.column_names if name != "_bundle"
        }
        return pa.table(columns | updated_columns | path_sums | subtree_sums)

    return traverse_bucket
