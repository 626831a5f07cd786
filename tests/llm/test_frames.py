from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallygate.llm.frames import document_key, filter_kept_rows, join_dedup_results
from tallygate.workspace import materialize
from tests.llm.corpus import documents, sort_rows

ROWS = [
    (1, "one"),
    (1, "one"),
    (1, "other"),
    (None, None),
    (None, ""),
    (2, "two"),
    (2, "two"),
]


@pytest.fixture(scope="module")
def corpus(spark) -> DataFrame:
    return materialize(documents(spark, ROWS))


@pytest.fixture(scope="module")
def verdicts(corpus) -> DataFrame:
    """Return deduplication results that keep every document except doc_id 2."""
    is_kept = ~col("doc_id").eqNullSafe(2)
    return materialize(
        corpus.select(document_key().alias("key"), is_kept.alias("kept")).distinct()
    )


def test_join_and_filter_keep_same_row_per_key(corpus, verdicts):
    marked_rows = join_dedup_results(corpus, verdicts).collect()
    kept_rows = filter_kept_rows(corpus, verdicts).collect()
    assert len(marked_rows) == len(ROWS)
    assert sort_rows(row[:-1] for row in marked_rows if row.kept) == sort_rows(
        kept_rows
    )
    expected = [(1, "one"), (1, "other"), (None, "")]
    assert sort_rows((row.doc_id, row.text or "") for row in kept_rows) == sort_rows(
        expected
    )


def test_texts_are_shuffled_once_after_partial_deduplication(
    corpus, verdicts, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filter_kept_rows(corpus, verdicts).explain()
    corpus_plan = capsys.readouterr().out.partition("FileScan")[0]
    assert corpus_plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in corpus_plan.partition("Exchange")[2]
