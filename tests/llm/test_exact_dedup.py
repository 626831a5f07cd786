import random
from collections import defaultdict

import pytest

from tallygate.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    mark_exact_duplicates,
    polynomial_fingerprints,
)
from tests.comparison import values
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def reference_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    ranked = [
        sorted(ids, key=lambda n: (n is None, -(n or 0))) for ids in groups.values()
    ]
    return sort_rows(
        (n, ids[0], len(ids), i == 0) for ids in ranked for i, n in enumerate(ids)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 15])
def test_chunked_fingerprint_matches_full_text_hash(spark, chunk_bytes):
    data = "Chunks may cut a character like 字 or 😀 in two.".encode()
    full_hashes = [
        sum(b * x**i for i, b in enumerate(data)) % prime for x, prime in POLYNOMIALS
    ]
    corpus = documents(spark, [(1, data.decode()), (1, data.decode()), (2, None)])
    fingerprints = values(polynomial_fingerprints(corpus, chunk_bytes), "fingerprint")
    assert fingerprints == [[0, 0, 0], [len(data), *full_hashes]]


def test_only_identical_texts_are_grouped(spark):
    variants = [
        LONG_TEXT,
        LONG_TEXT[:-1] + "!",
        "One",
        "one ",
        "one",
        "\x00",
        "é",
        "é",
    ]
    rows = [
        *enumerate(variants),
        *((n, "a hot text") for n in range(100, 600)),
        *EDGE_CASE_ROWS,
    ]
    marked = mark_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_columns_preserved(marked, *RESULT_COLUMNS)
    assert sort_rows(values(marked, "doc_id", *RESULT_COLUMNS)) == reference_groups(
        rows
    )


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    rng = random.Random(1)
    rows = [(n, "same start " + "".join(rng.choices("ab", k=3))) for n in range(400)]
    marked = mark_exact_duplicates(
        documents(spark, rows), chunk_bytes=4, polynomials=[(2, 3)]
    )
    assert sort_rows(values(marked, "doc_id", *RESULT_COLUMNS)) == reference_groups(
        rows
    )


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_columns_preserved(deduplicated)
    assert values(deduplicated, "text") == sorted(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
