"""Quality model tests using synthetic texts and ratings, where more spam means a lower grade."""

import random

import numpy as np
import pytest

from tallygate.llm.quality import QualityModel
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)

GRADES = (1, 2, 3, 5)


def generate_rated_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    spam_suffixes = (
        " ".join(rng.choices(["$$$", "buy!!", "|"], k=60 - n % 4 * 20))
        for n in range(count)
    )
    return [
        (n, f"{random_text(rng, 20 + n % 4 * 20)} {suffix}")
        for n, suffix in enumerate(spam_suffixes)
    ]


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    grades = [(n, GRADES[n % 4]) for n in range(400)] + [
        (9001, 1),
        (9005, None),
        (None, 5),
    ]
    return QualityModel.fit(
        documents(spark, generate_rated_documents(1, 400) + EDGE_CASE_ROWS),
        make_ratings_df(spark, grades),
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    assert model.grades == GRADES
    assert list(model.thresholds) == sorted(set(model.thresholds))
    scored_df = model.score(
        documents(spark, generate_rated_documents(2, 200)), at_least=3
    )
    doc_ids, predicted_grades = np.array(
        values(scored_df, "doc_id", "expected_grade")
    ).T
    assert (
        np.abs(predicted_grades - np.array(GRADES)[doc_ids.astype(int) % 4]).mean()
        < 0.2
    )
    assert values(scored_df.filter("selected"), "doc_id") == [
        n for n in range(200) if n % 4 >= 2
    ]


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(spark, model):
    corpus = documents(spark, generate_rated_documents(3, 8))
    scored_dfs = [
        model.score(corpus, at_least=grade).orderBy("doc_id") for grade in range(1, 7)
    ]
    tail_probs = np.array(
        [[row.tail_probability for row in df.collect()] for df in scored_dfs]
    )
    assert (np.diff(tail_probs, axis=0) <= 0).all()
    assert (tail_probs[0] == 1).all() and (tail_probs[-1] == 0).all()
    assert tail_probs.sum(axis=0) == pytest.approx(
        [row.expected_grade for row in scored_dfs[0].collect()]
    )


def test_score_handles_edge_case_rows_and_preserves_columns(spark, model):
    scored_df = model.score(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert_columns_preserved(
        scored_df, "expected_grade", "tail_probability", "selected"
    )
    assert scored_df.filter("expected_grade BETWEEN 1 AND 5").count() == len(
        EDGE_CASE_ROWS
    )
    null_text_grade, empty_text_grade = values(
        model.score(documents(spark, EDGE_CASE_ROWS[:2])), "expected_grade"
    )
    assert null_text_grade == empty_text_grade
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("grades", "expected"), [([], 0), ([(9002, 4), (9005, 4)], 4)])
def test_predictions_are_constant_with_fewer_than_two_distinct_grades(
    spark, grades, expected
):
    corpus = documents(spark, EDGE_CASE_ROWS)
    scored_df = QualityModel.fit(corpus, make_ratings_df(spark, grades)).score(corpus)
    assert set(values(scored_df, "expected_grade", "selected")) == {(expected, True)}
