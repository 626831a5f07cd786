"""Join-based connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tallygate.operators.joins import lookup_join
from tallygate.workspace import IterationState


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each edge is a row with a `node` and a smaller `root`. Each iteration makes a node's smallest
    neighbour its parent, points the node at its grandparent, and rewires its other edges to the
    parents of both endpoints. The edge count never grows, and each component converges to a star.
    See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components"
    (SOSA 2019).
    """
    state = IterationState()
    edges = state.advance(edges.select("node", "root"))
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("near"))
        with_parents = lookup_join(edges, parents, ["node"])
        with_parents = lookup_join(
            with_parents, parents.toDF("root", "far"), ["root"], "left"
        )
        src_parent = col("near")
        dst_parent = coalesce("far", "root")
        rewired = with_parents.select(
            when(col("root") == src_parent, col("node")).otherwise(
                greatest(src_parent, dst_parent)
            ),
            least(src_parent, dst_parent),
            least(src_parent, dst_parent) != col("root"),
        ).toDF("node", "root", "moved")
        no_self_loops = rewired.filter(col("node") != col("root"))
        edges = state.advance(
            no_self_loops.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
