import random

import pytest

from tallygate.llm.decontamination import PositionalIndex, drop_contaminated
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

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_minimal_spans(window: list[str], words: list[str], slop: int) -> list[range]:
    """Return the minimal spans that contain `window` in order, with at most `slop` extra words."""

    def contains_window(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(term in remaining for term in window)

    spans = (
        (i, i + len(window) + extra)
        for i in range(len(words))
        for extra in range(slop + 1)
    )
    matches = ((i, j) for i, j in spans if contains_window(i, j))
    return [
        range(i, j)
        for i, j in matches
        if not contains_window(i + 1, j) and not contains_window(i, j - 1)
    ]


def reference_search(rows, items, window_size: int, slop: int) -> list[tuple]:
    results = []
    for doc_id, text, *_ in rows:
        words = split(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for item_id, terms in (
            (item_id, split(item, WORD_PATTERN)) for item_id, item in items
        ):
            for start in range(max(len(terms) - window_size + 1, bool(terms))):
                for span in find_minimal_spans(
                    terms[start : start + window_size], words, slop
                ):
                    hit_positions.update(span)
                    matched_ids.add("" if item_id is None else str(item_id))
        results.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))
    return sort_rows(results)


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 200), (2, 1 << 20)])
def test_phrase_and_proximity_search_match_brute_force(spark, slop, block_bytes):
    rng = random.Random(slop)
    rows = [
        (n, random_text(rng, rng.randrange(40), vocabulary=6)) for n in range(80)
    ] + EDGE_CASE_ROWS[:-1]
    rows.append((80, "w1 " * 30))
    items = [
        (n, random_text(rng, rng.randrange(3, 9), vocabulary=6)) for n in range(12)
    ]
    items += [(2, "W1, w1; w1-w1 w1"), (None, "the SAME"), (20, None), (21, "?!")]
    items += [(22, "cÖde 字"), (23, "cöde 字")]
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=500)
    result = index.search(benchmark(spark, items + items[:1]), 4, slop, block_bytes)
    expected = reference_search(rows, items, 4, slop)
    assert 20 < sum(row[2] > 0 for row in expected) < len(rows) - 5
    assert (
        sort_rows(values(result, "doc_id", "n_words", "n_hit", "item_ids")) == expected
    )


def test_persisted_index_finds_passages_only_within_document_boundaries(
    spark, tmp_path
):
    passage = "a b c d e f g h i j k l".split()
    halves = (" ".join(passage[:6]), " ".join(passage[6:]))
    rows = [
        *enumerate(halves),
        (2, f"x y {' '.join(passage[1:])} z"),
        (3, " ".join(passage[:9])),
    ]
    PositionalIndex.build(documents(spark, rows).coalesce(1), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    result = index.search(benchmark(spark, [(7, " ".join(passage))])).filter(
        "n_hit > 0"
    )
    assert values(
        result.selectExpr("doc_id", "inline(matches)"), "doc_id", "start", "end"
    ) == [(2, 2, 13)]
    assert values(index.search(benchmark(spark, [])), "n_hit") == [0] * 4


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    items = benchmark(spark, [(1, "the same row"), (2, LONG_TEXT[-100:])])
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        with_conflicting_columns(items),
    )
    assert_columns_preserved(clean_df)
    expected = (
        row[:2]
        for row in EDGE_CASE_ROWS
        if row[1] not in ("twice the same row", LONG_TEXT)
    )
    assert sort_rows(values(clean_df, "doc_id", "text")) == sort_rows(expected)
