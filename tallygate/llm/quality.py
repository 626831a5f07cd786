"""Document quality scoring by ordinal regression with a cumulative link (McCullagh, 1980).

All grades share one weight vector over hashed text features, which gives each document a latent
score. Ordered thresholds map it to P(grade > k) = sigmoid(score - threshold[k]). This keeps the
grade probabilities consistent and lets rare grades borrow strength from adjacent ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, lit, make_valid_utf8

from tallygate.llm.frames import text_or_empty
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.arrays import (
    sizes_to_offsets,
    group_sums,
    offsets_to_group_ids,
    splitmix64_finalize,
)
from tallygate.llm.kernels.optimize import minimize, sigmoid
from tallygate.llm.persistence import SerializableMixin
from tallygate.llm.sampling import LabelledSample, SampleLimits, draw_stratified_sample
from tallygate.llm.tasks import make_text_udf

# Words, byte values and text statistics each use a separate range of the weight vector.
_WORD_SLOTS = 1 << 16
_BYTE_SLOTS = 1 << 8
_TRAIT_SLOTS = 1 << 12
_NUM_SLOTS = _WORD_SLOTS + _BYTE_SLOTS + _TRAIT_SLOTS
_TEXT_STAT_VALUE = 0.3
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityModel(SerializableMixin):
    """Ordinal regression model: ascending grades, thresholds between them, and shared weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        grade_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
        l2_penalty: float = 0.05,
    ) -> QualityModel:
        """Fit on a sample, capped by `limits`, of `documents` joined to `ratings` on `doc_id`.

        `l2_penalty` regularises the weights. If only one grade occurs, the model always predicts
        it. With no ratings, it always predicts 0.
        """
        sample = draw_stratified_sample(documents, ratings, grade_col, limits)
        grades, levels = np.unique(sample.labels, return_inverse=True)
        if len(grades) < 2:
            return cls(tuple(grades.tolist()) or (0.0,), (), np.zeros(_NUM_SLOTS))
        thresholds, weights = _fit_cumulative_link(sample, levels, l2_penalty)
        return cls(tuple(grades.tolist()), tuple(thresholds.tolist()), weights)

    def score(
        self,
        documents: DataFrame,
        at_least: float | None = None,
        confidence: float = 0.5,
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` and `selected` columns.

        The tail probability is P(grade >= `at_least`), where `at_least` defaults to the top grade.
        A document is selected if that probability is at least `confidence`. The result depends only
        on the text and needs no shuffle. An empty text is graded as a very short one.
        """
        score_udf = make_text_udf(self._merits, pa.float64(), _SLICE_BYTES)
        latent_score = score_udf(make_valid_utf8(text_or_empty()))
        tail_probs = [
            lit(1.0),
            *(1 / (1 + exp(threshold - latent_score)) for threshold in self.thresholds),
        ]
        grade_deltas = np.diff(self.grades, prepend=0).tolist()
        expected = sum(
            prob * delta for prob, delta in zip(tail_probs, grade_deltas, strict=True)
        )
        min_grade = self.grades[-1] if at_least is None else at_least
        tail_prob = [*tail_probs, lit(0.0)][np.searchsorted(self.grades, min_grade)]
        return documents.withColumns(
            {
                "expected_grade": expected,
                "tail_probability": tail_prob,
                "selected": tail_prob >= confidence,
            }
        )

    def _merits(self, texts: pa.Array) -> pa.Array:
        sizes, slots, values = _features(texts)
        return pa.array(
            group_sums(self.weights[slots] * values, sizes_to_offsets(sizes))
        )


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as (entries per text, slot indices, values)."""
    data, offsets = lexing.flatten_binary_array(texts)
    words = lexing.split_words(texts, lexing.NON_SPACE)
    vocabulary, word_ids = words.encode()
    word_slots = (lexing.hash_words(vocabulary) % _WORD_SLOTS).astype(np.int64)[
        word_ids
    ]
    word_features = _sqrt_term_frequencies(
        offsets_to_group_ids(words.bounds), word_slots
    )
    byte_features = _sqrt_term_frequencies(
        offsets_to_group_ids(offsets), data.astype(np.int64) + _WORD_SLOTS
    )
    distinct_counts = np.bincount(word_features[0], minlength=len(texts))
    line_counts = group_sums(data == ord("\n"), offsets) + 1
    stat_features = _text_stat_features(
        np.diff(words.bounds), distinct_counts, np.diff(offsets), line_counts
    )
    text_ids, slots, values = map(
        np.concatenate, zip(word_features, byte_features, stat_features, strict=True)
    )
    order = np.argsort(text_ids, kind="stable")
    return (
        np.bincount(text_ids),
        slots[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _sqrt_term_frequencies(
    text_ids: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the square root of each slot's relative frequency per text, giving unit L2 norm."""
    keys, counts = np.unique(text_ids * _NUM_SLOTS + slots, return_counts=True)
    return (
        keys // _NUM_SLOTS,
        keys % _NUM_SLOTS,
        np.sqrt(counts / np.bincount(text_ids)[keys // _NUM_SLOTS]),
    )


def _text_stat_features(
    word_counts, distinct_counts, byte_counts, line_counts
) -> tuple[np.ndarray, ...]:
    """Return hashed features for binned text length, repetition, word length and line length."""
    word_counts = np.maximum(word_counts, 1)
    length = np.log2(word_counts)
    repetition = np.log2(word_counts / np.maximum(distinct_counts, 1))
    bins = [
        length,
        2 * repetition,
        np.floor(length) * 256 + 3 * repetition,
        3 * np.log2(1 + byte_counts / word_counts),
        np.log2(1 + word_counts / line_counts),
    ]
    keys = np.stack(bins, axis=1).astype(np.int64) * len(bins) + np.arange(len(bins))
    slots = (
        (splitmix64_finalize(keys.ravel()) % _TRAIT_SLOTS).astype(np.int64)
        + _WORD_SLOTS
        + _BYTE_SLOTS
    )
    return (
        np.arange(len(word_counts)).repeat(len(bins)),
        slots,
        np.full(len(slots), _TEXT_STAT_VALUE),
    )


def _fit_cumulative_link(
    sample: LabelledSample, levels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood.

    Thresholds are cumulative sums of positive increments, which keeps them ordered.
    """
    slices = lexing.iter_text_slices(sample.texts, _SLICE_BYTES)
    feature_batches = zip(
        *(_features(sample.texts[batch]) for batch in slices), strict=True
    )
    sizes, slots, values = map(np.concatenate, feature_batches)
    offsets = sizes_to_offsets(sizes)
    num_thresholds = int(levels.max())

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate([[-np.inf], params[:num_thresholds].cumsum(), [np.inf]])
        weights = params[num_thresholds:]
        scores = group_sums(weights[slots] * values, offsets)
        upper_cdf = sigmoid(edges[levels + 1] - scores)
        lower_cdf = sigmoid(edges[levels] - scores)
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-15)
        upper, lower = (
            sample.weights * cdf * (1 - cdf) / likelihood
            for cdf in (upper_cdf, lower_cdf)
        )
        edge_grad = np.bincount(levels, lower, num_thresholds + 2) - np.bincount(
            levels + 1, upper, num_thresholds + 2
        )
        increment_grad = edge_grad[-2:0:-1].cumsum()[::-1]
        weight_grad = np.bincount(
            slots, (upper - lower).repeat(sizes) * values, _NUM_SLOTS
        )
        objective = (
            l2_penalty / 2 * (weights**2).sum()
            - (sample.weights * np.log(likelihood)).sum()
        )
        return objective, np.concatenate(
            [increment_grad, weight_grad + l2_penalty * weights]
        )

    initial = np.zeros(num_thresholds + _NUM_SLOTS)
    lower_bounds = np.full(num_thresholds + _NUM_SLOTS, -np.inf)
    initial[0], initial[1:num_thresholds], lower_bounds[1:num_thresholds] = (
        (1 - num_thresholds) / 2,
        1.0,
        1e-3,
    )
    fitted = minimize(loss, initial, lower_bounds, steps=100)
    return fitted[:num_thresholds].cumsum(), fitted[num_thresholds:]
