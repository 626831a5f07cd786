"""Compute connected components of graphs whose edges never cross group boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from tallygate.operators.joins import lookup_join
from tallygate.operators.small_groups import MAX_ROWS_PER_TASK, split_by_size
from tallygate.workspace import IterationState


def connected_components(
    edges: DataFrame,
    group_cols: Sequence[str],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Label each `node` with its `component`, given undirected edges between `a` and `b`.

    The label is the smallest node in the component. Self-loops are not allowed. `edges` is read
    more than once and should be materialized.
    """
    edges = edges.select(*group_cols, "a", "b")
    schema = edges.toDF(*group_cols, "node", "component").schema.toNullable()
    buckets, large_groups = split_by_size(edges, group_cols, max_rows_per_task)
    labels = buckets.applyInArrow(_make_bucket_solver(list(group_cols)), schema)
    return (
        labels
        if large_groups is None
        else labels.union(_contract_to_stars(large_groups, group_cols))
    )


def _contract_to_stars(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Alternate large-star and small-star steps until each component is a star.

    From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step
    adds edges, and long chains shrink geometrically. Edges point from `a` to a smaller `b`.
    """
    iteration = IterationState()
    while True:
        symmetric_edges = _with_min_neighbor(
            edges.union(edges.select(*group_cols, "b", "a")), group_cols
        )
        large_star = symmetric_edges.filter(col("b") > col("a")).select(
            *group_cols, "b", "least"
        )
        edges = iteration.advance(large_star.toDF(*group_cols, "a", "b").distinct())

        small_star = _with_min_neighbor(edges, group_cols).select(
            *group_cols, explode(array("a", "b")), "least"
        )
        edges = iteration.advance(
            small_star.toDF(*group_cols, "a", "b")
            .filter(col("a") != col("b"))
            .distinct()
        )

        labels = edges.union(edges.select(*group_cols, "b", "b")).distinct()
        if labels.groupBy(*group_cols, "a").count().filter(col("count") > 1).isEmpty():
            return labels


def _with_min_neighbor(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `least`, the minimum of each edge's source `a` and all its outgoing neighbors."""
    min_neighbors = edges.groupBy(*group_cols, "a").agg(
        least(F.min("b"), "a").alias("least")
    )
    return lookup_join(edges, min_neighbors, [*group_cols, "a"], "left")


def _make_bucket_solver(group_cols: list[str]) -> Callable[[pa.Table], pa.Table]:
    # Closures are serialized by value, so executors don't need this package installed.
    def label_components(edges: pa.Table) -> pa.Table:
        key_cols = [*group_cols, "node"]
        endpoints = pa.concat_tables(
            [
                edges.select([*group_cols, endpoint]).rename_columns(key_cols)
                for endpoint in ("a", "b")
            ],
            promote_options="default",
        )
        nodes = (
            endpoints.group_by(key_cols, use_threads=False)
            .aggregate([])
            .sort_by("node")
        )
        labels = np.arange(len(nodes))
        indexed_endpoints = endpoints.append_column(
            "end", [np.arange(len(endpoints))]
        ).join(nodes.append_column("number", [labels]), key_cols, use_threads=False)
        a, b = np.array(indexed_endpoints.sort_by("end")["number"]).reshape(2, -1)
        while (labels[a] != labels[b]).any():
            np.minimum.at(
                labels,
                np.maximum(labels[a], labels[b]),
                np.minimum(labels[a], labels[b]),
            )
            while (labels != labels[labels]).any():
                labels = labels[labels]
        return nodes.append_column("component", nodes["node"].take(labels))

    return label_components
