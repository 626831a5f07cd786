"""Find all 64-bit codes within a small Hamming distance, with a Gray-order hierarchical index.

Codes are sorted by Gray rank, which places codes that share many bits next to each other. Each node
covers a contiguous range of codes and stores a `mask` of their common bits and the `pattern` of
those bits. A query accumulates its distance from the patterns as it descends, and prunes a subtree
as soon as the distance exceeds the limit. Based on Tang et al., "Efficient Processing of Hamming-
Distance-Based Similarity-Search Queries Over MapReduce" (EDBT 2015).

The search is distributed in two ways. First, codes within distance `d` match exactly in at least
one of `d + 1` bands, so each band gets a tree with that band rotated to the front, and a query only
visits its own top-level node. Second, the upper nodes are DataFrame rows: queries descend them with
joins until a subtree and its queries fit in one task, which indexes the remaining levels in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tallygate.llm.kernels.arrays import run_offsets
from tallygate.llm.tasks import map_groups
from tallygate.operators.joins import lookup_join
from tallygate.workspace import materialize

# Maximum number of queries per node sent to a task. Larger nodes are split further.
MAX_NODE_SIZE = 50_000

_NODE_KEYS = ["tree", "depth", "prefix"]
_BITS_PER_DESCENT = 6
_FANOUT = 4
# Maximum number of (query, node) pairs tested per batch.
_MAX_FRONTIER_SIZE = 1 << 18
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def find_spanning_edges(
    codes: DataFrame, max_distance: int, max_node_size: int = MAX_NODE_SIZE
) -> DataFrame:
    """Return edges from `node` to a smaller `root` that span each component of matching codes.

    `codes` must have distinct `fingerprint` values and is scanned several times. Two codes match if
    they differ in at most `max_distance` bits. Tasks find every pair but emit only a spanning forest.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    band_bits = 64 // (max_distance + 1)
    rotated_codes = array(
        *(
            _rotate_left(col("fingerprint"), band * band_bits)
            for band in range(max_distance + 1)
        )
    )
    queries = codes.select(
        "fingerprint", posexplode(rotated_codes).alias("tree", "code")
    )
    routed = _route_queries(queries, band_bits, max_distance, max_node_size)

    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    bucket_id = pmod(
        xxhash64(*_NODE_KEYS), lit(codes.count() // max_node_size + parallelism)
    )
    is_member = (_code_prefix(col("depth")) == col("prefix")).alias("resident")
    bucketed = routed.select(
        "tree", bucket_id.alias("bundle"), "fingerprint", "code", is_member
    )

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _find_bucket_edges(bucket, max_distance, band_bits)

    return map_groups(bucketed.groupBy("tree", "bundle"), find_edges, _EDGE_SCHEMA)


def _route_queries(
    queries: DataFrame, depth: int, max_distance: int, max_node_size: int
) -> DataFrame:
    """Route each query to all nodes that may contain a match and are small enough for one task.

    A node is a range of Gray ranks with a common prefix, or equivalently, of codes with one.
    """
    queries = queries.withColumns(
        {"depth": lit(depth), "prefix": _code_prefix(lit(depth))}
    )
    routed = []
    while depth < 64:
        node_counts = queries.groupBy(*_NODE_KEYS).count()
        oversized_nodes = materialize(
            node_counts.filter(col("count") > max_node_size).drop("count")
        )
        if oversized_nodes.isEmpty():
            break
        routed.append(lookup_join(queries, oversized_nodes, _NODE_KEYS, "left_anti"))
        pending = lookup_join(queries, oversized_nodes, _NODE_KEYS, "left_semi")
        depth = min(depth + _BITS_PER_DESCENT, 64)
        query_prefix = _code_prefix(lit(depth))
        members = pending.filter(_code_prefix(col("depth")) == col("prefix"))
        children = members.groupBy(*_NODE_KEYS, query_prefix.alias("child")).agg(
            bitwise_not(bit_and("code").bitwiseXOR(bit_or("code"))).alias("mask"),
            bit_and("code").alias("pattern"),
        )
        diff_bits = col("code").bitwiseXOR(col("pattern")).bitwiseAND(col("mask"))
        # Matching is symmetric, so each pair only needs to be found in one direction.
        is_candidate = (bit_count(diff_bits) <= max_distance) & (
            query_prefix <= col("child")
        )
        candidates = lookup_join(pending, children, _NODE_KEYS).filter(is_candidate)
        child_queries = candidates.withColumns(
            {"depth": lit(depth), "prefix": col("child")}
        )
        queries = materialize(child_queries.select(queries.columns))
    return reduce(DataFrame.union, routed, queries)


def _code_prefix(depth: Column) -> Column:
    return call_function("shiftright", col("code"), 64 - depth)


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(shiftrightunsigned(code, -bits % 64))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayTree:
    """In-memory index over codes that are already sorted by Gray rank."""

    def __init__(self, codes: np.ndarray) -> None:
        ones, zeros = codes, ~codes
        # (masks, patterns) per level, root first. Masks exclude the bits fixed by the parent.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FANOUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            )
            parent_masks = (parent_ones | parent_zeros).repeat(_FANOUT)[: len(ones)]
            self._levels.insert(0, ((ones | zeros) & ~parent_masks, ones))
            ones, zeros = parent_ones, parent_zeros
        self._levels.insert(0, (ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, code) indices within `max_distance` and equal on `exact_mask`."""
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros)]
        while stack:
            level, query_ids, parent_ids, distances = stack.pop()
            if level == len(self._levels):
                yield query_ids, parent_ids
                continue
            masks, patterns = self._levels[level]
            node_ids = (parent_ids[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            valid = np.flatnonzero(node_ids < len(masks))
            query_ids = query_ids[valid // _FANOUT]
            node_ids = node_ids[valid]
            distances = distances[valid // _FANOUT]
            diff_bits = (queries[query_ids] ^ patterns[node_ids]) & masks[node_ids]
            distances = distances + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distances <= max_distance) & (diff_bits & exact_mask == 0)
            )
            for start in range(0, len(candidates), _MAX_FRONTIER_SIZE // _FANOUT):
                batch = candidates[start : start + _MAX_FRONTIER_SIZE // _FANOUT]
                stack.append(
                    (level + 1, query_ids[batch], node_ids[batch], distances[batch])
                )


def _find_bucket_edges(
    queries: pa.Table, max_distance: int, band_bits: int
) -> pa.Table:
    """Index the member codes of one bucket of nodes, run its queries and return spanning edges."""
    codes = queries["code"].to_numpy().view(np.uint64)
    is_member = queries["resident"].to_numpy()
    order = np.lexsort((~is_member, gray_rank(codes)))
    order = order[run_offsets(codes[order])[:-1]]
    codes = codes[order]
    member_indices = np.flatnonzero(is_member[order])
    fingerprints, fingerprint_ids = np.unique(
        queries["fingerprint"].to_numpy()[order], return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    band_mask = (1 << 64) - (1 << 64 - band_bits)
    for query_ids, match_ids in GrayTree(codes[member_indices]).search(
        codes, max_distance, band_mask
    ):
        roots = _union_sets(
            roots,
            fingerprint_ids[query_ids],
            fingerprint_ids[member_indices[match_ids]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {"node": fingerprints[non_roots], "root": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return the smallest member of every element's set."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
