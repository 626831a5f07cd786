"""Language identification tests using synthetic languages, each with its own small syllable set."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tallygate.llm import language
from tallygate.llm.language import LanguageFilters
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)

# Use more than eight languages so the bitmasks span two bytes.
NUM_LANGUAGES = 11


def generate_language_sample(
    rng: random.Random, language_id: int, words: int = 30
) -> tuple[str, str]:
    syllable_rng = random.Random(language_id)
    syllables = [
        "".join(syllable_rng.choices("abdefgiklmnoprstuäéжя", k=2)) for _ in range(12)
    ]
    return (
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words)),
        f"l{language_id}",
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rng = random.Random(1)
    rows = [(n, *generate_language_sample(rng, n % NUM_LANGUAGES)) for n in range(440)]
    mislabelled_rows = [
        (None, generate_language_sample(rng, language_id)[0], "l0")
        for language_id in range(NUM_LANGUAGES)
    ]
    invalid_rows = [(1, "no language", None), (2, None, "l1"), (3, "123", "digits")]
    return LanguageFilters.fit(documents(spark, rows + mislabelled_rows + invalid_rows))


def test_predicts_language_of_unseen_text_case_insensitively(spark, filters):
    rng = random.Random(2)
    samples = (
        generate_language_sample(rng, n % NUM_LANGUAGES, words=6) for n in range(220)
    )
    predictions_df = filters.predict(
        documents(spark, [(1, text.upper(), lang) for text, lang in samples])
    )
    assert len(filters.languages) == NUM_LANGUAGES
    assert (
        predictions_df.filter("lang_pred = lang AND score BETWEEN 0.6 AND 1").count()
        == 220
    )


def test_predict_corrects_for_false_positives_of_nearly_saturated_filter(
    spark, filters
):
    rng, fill_ratio = random.Random(3), 0.97
    planes = filters.planes.copy()
    rates = filters.false_positive_rates.copy()
    planes[0] |= np.random.default_rng(1).random(planes.shape[1]) < fill_ratio
    rates[0] = fill_ratio**3
    corpus = documents(
        spark,
        [
            (
                1,
                f"{generate_language_sample(rng, 5, 200)[0]} {generate_language_sample(rng, 99, 100)[0]}",
            )
        ],
    )
    uncorrected = replace(filters, planes=planes)
    assert values(uncorrected.predict(corpus), "lang_pred") == [filters.languages[0]]
    corrected = replace(uncorrected, false_positive_rates=rates)
    assert values(corrected.predict(corpus), "lang_pred") == ["l5"]


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions_df = filters.predict(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, (1, "😀 … ½"), (2, "字")])
        )
    )
    assert_columns_preserved(predictions_df, "lang_pred", "score")
    undetermined = values(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(n, 0) for n in (1, 9001, 9002, 9003, 2**63 - 1)]
    assert (
        predictions_df.filter("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_ROWS) + 2
    )
    assert values(predictions_df.filter("doc_id = 2"), "lang_pred") == ["l0"]
    assert values(filters.predict(documents(spark, [(1, None)])), "lang_pred") == [
        "und"
    ]
    assert filters.predict(documents(spark, [])).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    predictions_df = LanguageFilters.fit(documents(spark, [])).predict(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert set(values(predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageFilters.fit(documents(spark, EDGE_CASE_ROWS))
