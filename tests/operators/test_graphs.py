"""Groups over the task limit run distributed. Both code paths must match a Python reference."""

import random

import pytest

from tallygate.operators.components import connected_components
from tallygate.operators.forests import traverse_forest
from tests.comparison import assert_same_rows, records, values

TRAVERSAL_COLUMNS = (
    "root",
    "orphaned",
    "path_nodes",
    "path_weight",
    "subtree_nodes",
    "subtree_weight",
)


def make_forests() -> dict[str, dict]:
    """Return a node-to-parent mapping for each group."""
    rng = random.Random(8)
    forests = {
        "chain": {n: n - 1 if n else None for n in range(33)},
        "star": {n: 0 if n else 99 for n in range(20)},
        "ring with a tail": {n: (n + 1) % 8 if n < 8 else n - 1 for n in range(14)},
        "own parent": {0: 0},
    }
    for size in (3, 5, 9, 40, 60):
        forests[f"random {size}"] = {
            n: rng.choice([None, *range(size + 1)]) for n in range(size)
        }
    return forests


def reference_traversal(group: str, parents: dict) -> list[dict]:
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    rows = []
    for node in parents:
        traversal_values = [None] * len(TRAVERSAL_COLUMNS)
        if path := paths.get(node):
            subtree = [
                other for other, other_path in paths.items() if node in other_path
            ]
            root = path[-1]
            traversal_values = [
                root,
                parents[root] is not None,
                len(path),
                sum(path),
                len(subtree),
                sum(subtree),
            ]
        base_row = {"name": group, "node": node, "weight": node}
        rows.append(
            base_row | dict(zip(TRAVERSAL_COLUMNS, traversal_values, strict=True))
        )
    return rows


@pytest.mark.parametrize("task_limit", [10, 1000])
def test_traverse_forest_handles_arbitrary_depth(spark, task_limit):
    forests = make_forests()
    rows = [
        (name, n, parent, n)
        for name, parents in forests.items()
        for n, parent in parents.items()
    ]
    nodes_df = spark.createDataFrame(
        rows, "name string, node int, parent int, weight bigint"
    )
    expected = [
        row
        for name, parents in forests.items()
        for row in reference_traversal(name, parents)
    ]
    assert_same_rows(records(traverse_forest(nodes_df, ["name"], task_limit)), expected)


@pytest.mark.parametrize("task_limit", [10, 1000])
def test_connected_components_are_labelled_by_min_node_id(spark, task_limit):
    rng = random.Random(9)
    chain = rng.sample(range(100), 24)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [("star", 50, n) for n in range(20)]
    edges += [
        (f"random {n}", *rng.sample(range(2 * n), 2))
        for n in (4, 8, 40)
        for _ in range(n)
    ]

    labels = {(name, node): node for name, *endpoints in edges for node in endpoints}
    for name, a, b in edges * len(edges):
        labels[name, a] = labels[name, b] = min(labels[name, a], labels[name, b])

    edges_df = spark.createDataFrame(edges, "name string, a int, b int")
    components_df = connected_components(edges_df, ["name"], task_limit)
    expected = sorted((*node, label) for node, label in labels.items())
    assert values(components_df, "name", "node", "component") == expected
