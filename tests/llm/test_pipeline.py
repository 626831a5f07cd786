"""Corpus pipeline tests. The documents, toxic term and benchmark question are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)

QUESTION = "Which of these twelve made up words would a model know by heart?"
CLEAN, TOXIC = range(120), range(200, 230)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: random_text(rng, 150) for n in CLEAN} | {
        n: f"{random_text(rng, 150)} zorg" for n in TOXIC
    }
    texts |= {
        300: texts[0],
        301: texts[1].upper(),
        302: f"{random_text(rng, 99)} {QUESTION.lower()}",
    }
    labelled_ids = [*CLEAN, *TOXIC]
    tables = {
        "documents": table((n, text, "en", f"s{n % 2}") for n, text in texts.items()),
        "labels": pa.table(
            {"doc_id": labelled_ids, "toxic": [int(n in TOXIC) for n in labelled_ids]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_removes_intermediate_files(spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [*SCHEMA.names, "shard", "slot"]
    # The first source's 3/4 of the 150% budget is capped at two epochs, leaving 50% for the second.
    assert Counter(values(result_df, "doc_id")) == {n: 2 - n % 2 for n in CLEAN}
    assert len(set(values(result_df, "shard", "slot"))) == 180
    assert (
        len(
            {
                file.parent
                for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
            }
        )
        == 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    added_columns = ("shard", "slot") if name == "sharding" else ()
    assert_columns_preserved(
        stage(
            spark, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), data_dir
        ),
        *added_columns,
    )
    empty_df = stage(spark, documents(spark, []), data_dir)
    assert (empty_df.columns, empty_df.collect()) == (
        [*SCHEMA.names, *added_columns],
        [],
    )
