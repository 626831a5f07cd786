import random

import numpy as np
import pytest
import xxhash

from tallygate.llm.components import find_component_roots
from tallygate.llm.hamming import GrayTree, gray_rank, find_spanning_edges
from tallygate.llm.simhash import drop_near_duplicates, mark_near_duplicates
from tests.comparison import values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    random_text,
    split,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = split(text)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_roots(codes, max_distance: int) -> dict[int, int]:
    """Map each code to the smallest code in its connected component by comparing all pairs."""
    roots = {}
    for root in sorted(codes):
        stack = [] if root in roots else [root]
        while stack:
            roots[code := stack.pop()] = root
            neighbours = (
                other
                for other in codes
                if ((code ^ other) % 2**64).bit_count() <= max_distance
            )
            stack += [other for other in neighbours if other not in roots]
    return roots


def clustered_codes(rng: random.Random) -> set[int]:
    """Generate random walks flipping 1-4 bits per step; start codes often share the top 32 bits."""
    codes = set()
    for _ in range(40):
        code = rng.getrandbits(rng.choice([32, 64]))
        for _ in range(15):
            code ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
            )
            codes.add(code)
    return codes


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_gray_tree_finds_exactly_the_pairs_within_hamming_distance(distance):
    codes = np.array(list(clustered_codes(random.Random(1))), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    actual = np.hstack(list(GrayTree(codes).search(codes, distance))).T
    expected = np.argwhere(np.bitwise_count(codes[:, None] ^ codes) <= distance)
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.parametrize(("distance", "node_limit"), [(2, 20), (3, 50_000)])
def test_node_splitting_preserves_connected_components(spark, distance, node_limit):
    codes = {to_signed_int64(code) for code in clustered_codes(random.Random(distance))}
    fingerprints_df = spark.createDataFrame(
        [(code,) for code in codes], "fingerprint long"
    ).cache()
    roots_df = find_component_roots(
        find_spanning_edges(fingerprints_df, distance, node_limit)
    )
    expected = [
        pair for pair in reference_roots(codes, distance).items() if pair[0] != pair[1]
    ]
    assert values(roots_df, "node", "root") == sorted(expected)


def test_long_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert values(roots_df, "node", "root") == [(node, 0) for node in range(1, 200)]


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    base_texts = [random_text(rng, 600) for _ in range(12)]
    rows = [
        (n, f"{base_texts[n % 12]} {random_text(rng, n // 24)}".upper())
        for n in range(96)
    ]
    rows += [*EDGE_CASE_ROWS, (100, "two words"), (101, f"{LONG_TEXT} {LONG_TEXT}")]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_roots(set(fingerprints), 2)
    doc_ids_by_root = {root: [] for root in roots.values()}
    for row, code in zip(rows, fingerprints, strict=True):
        doc_ids_by_root[roots[code]] += [row[0]] * (row[0] is not None)
    component_ids = {
        root: min(ids, default=None) for root, ids in doc_ids_by_root.items()
    }
    assert len(component_ids) < len(roots) - 10

    marked_df = mark_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    assert_columns_preserved(marked_df, "fingerprint", "component_id", "kept")
    expected = [
        (rows[n][0], code, component_ids[roots[code]])
        for n, code in enumerate(fingerprints)
    ]
    assert sort_rows(
        values(marked_df, "doc_id", "fingerprint", "component_id")
    ) == sort_rows(expected)
    kept_rows = values(marked_df.filter("kept"), "doc_id", "component_id")
    assert sort_rows(kept_rows) == sort_rows(
        (component_id, component_id) for component_id in component_ids.values()
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_columns_preserved(deduplicated_df)
    assert values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        9001,
        9004,
        9005,
        9005,
        9006,
        2**63 - 1,
    ]
