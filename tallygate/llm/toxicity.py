"""Toxicity detection by multiple-instance learning: train on document labels, flag sentences.

A document is toxic if at least one of its sentences is. Each sentence gets a logistic score from
its words and their stems, and the document's score is the noisy-or, 1 - prod(1 - sentence score).
Fitting this to document labels learns sentence scores without sentence-level labels.
Weights are sparse and non-negative, so padding a text with benign words can't lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallygate.llm.frames import text_or_empty
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.arrays import (
    sizes_to_offsets,
    group_sums,
    index_in,
    offsets_to_group_ids,
    run_offsets,
)
from tallygate.llm.kernels.optimize import minimize, sigmoid
from tallygate.llm.persistence import SerializableMixin
from tallygate.llm.sampling import LabelledSample, SampleLimits, draw_stratified_sample
from tallygate.llm.tasks import make_text_udf

THRESHOLD = 0.5

_SENTENCE_ENDS = lexing.byte_class(rb"[.!?\n]")
_STEM_BYTES = (4, 5, 6, 7, 8)
# The log-odds of a sentence with no toxic features. This bias is fixed, and low enough that length
# alone makes no document toxic: a million such sentences score 0.09.
_CLEAN_LOGIT = -16.0
# The maximum sentence score. Because it is below 1, a second offensive sentence still raises the
# label's likelihood, so its words are learned rather than explained away by the first.
_TARGET_STRENGTH = 0.8
# The likelihood has many local optima, so training anneals the bias and strength in stages. Early
# stages reward only features shared by many documents, and these stay dominant later on.
_TRAINING_STAGES = (
    (-4.0, 0.2),
    (-7.0, 0.3),
    (-11.0, 0.5),
    (_CLEAN_LOGIT, _TARGET_STRENGTH),
)
# The probability that a document is labelled toxic regardless of its text.
_LABEL_NOISE = 0.01

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "offending": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class ToxicityModel(SerializableMixin):
    """Noisy-or classifier holding the sorted hashes of toxic words and stems, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        limits: SampleLimits = SampleLimits(),
        l1_penalty: float = 0.2,
    ) -> ToxicityModel:
        """Fit on a sample, capped by `limits`, of `documents` joined to 0/1 `labels` on `doc_id`.

        `l1_penalty` controls sparsity. Without toxic examples the model flags nothing as toxic.
        """
        sample = draw_stratified_sample(documents, labels, label_col, limits)
        features = _select_candidate_features(sample)
        weights = (
            _fit_noisy_or(sample, features, l1_penalty)
            if len(features)
            else np.zeros(0)
        )
        return cls(features[weights > 0], weights[weights > 0])

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if score >= `threshold`) and `offending` columns.

        For a toxic document, `offending` lists the sentences that reach the threshold on their own,
        or else the highest-scoring ones, by zero-based `start` and `end` code point offsets. A text
        with no words scores 0. The result depends only on the text and needs no shuffle.
        """
        result = self._verdict(threshold)
        predicted = (result["score"] >= threshold).cast("int")
        return documents.withColumns(
            {
                "score": result["score"],
                "predicted": predicted,
                "offending": result["offending"],
            }
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unmodified."""
        return documents.filter(self._verdict(threshold)["score"] < threshold)

    def _verdict(self, threshold: float) -> Column:
        predict_udf = make_text_udf(
            lambda texts: self._assess(texts, threshold), _PREDICTION_TYPE
        )
        return predict_udf(make_valid_utf8(text_or_empty()))

    def _assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = _Sentences.of(texts)
        word_weights = np.append(self.weights, 0)[
            index_in(sentences.features, self.features)
        ]
        logits = _CLEAN_LOGIT + group_sums(
            word_weights.sum(1)[sentences.words], sentences.bounds
        )
        sentence_scores = _TARGET_STRENGTH * sigmoid(logits)
        max_scores = np.zeros(len(texts))
        doc_scores = np.abs(
            np.expm1(
                np.bincount(sentences.text, np.log1p(-sentence_scores), len(texts))
            )
        )
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[sentences.text])
        text_ids = sentences.text[flagged]
        start, end = _to_code_point_offsets(
            texts, text_ids, sentences.extents[:, flagged]
        )
        spans = pa.StructArray.from_arrays(
            [start, end, sentence_scores[flagged]], _SPAN_TYPE.names
        )
        span_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_ids, minlength=len(texts))), spans
        )
        return pa.StructArray.from_arrays(
            [doc_scores, span_lists], _PREDICTION_TYPE.names
        )


@dataclass(frozen=True)
class _Sentences:
    """Tokenised sentences from a batch of texts, excluding sentences with no words."""

    # Zero-padded feature hashes for each distinct word, and each token's row index into them.
    features: np.ndarray
    words: np.ndarray
    # Per sentence: its token offsets, the index of its text, and its start and end byte offsets.
    bounds: np.ndarray
    text: np.ndarray
    extents: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        data, offsets = lexing.flatten_binary_array(texts)
        words = lexing.split_words(texts, lexing.ALPHANUMERIC)
        breaks = np.sort(
            np.concatenate([np.flatnonzero(_SENTENCE_ENDS[data]) + 1, offsets])
        )
        ends = breaks[np.searchsorted(breaks, words.starts, "right")]
        bounds = run_offsets(ends)
        first_word = bounds[:-1]
        vocabulary, word_ids = words.encode()
        extents = np.stack([words.starts[first_word], ends[first_word]])
        return cls(
            _word_features(vocabulary),
            word_ids,
            bounds,
            offsets_to_group_ids(words.bounds)[first_word],
            extents,
        )


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    vocabulary = lexing.fold_case(vocabulary)
    data, offsets = lexing.flatten_binary_array(vocabulary)
    stems = [
        lexing.hash_ngrams(data, offsets[:-1], size) * (np.diff(offsets) >= size)
        for size in _STEM_BYTES
    ]
    return np.stack([lexing.hash_words(vocabulary), *stems], axis=1)


def _to_code_point_offsets(
    texts: pa.Array, text_ids: np.ndarray, byte_positions: np.ndarray
) -> np.ndarray:
    """Convert positions in the flattened byte buffer to code point offsets within each text."""
    data, offsets = lexing.flatten_binary_array(texts)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    continuation_counts = np.searchsorted(
        continuations, byte_positions
    ) - np.searchsorted(continuations, offsets[text_ids])
    return byte_positions - offsets[text_ids] - continuation_counts


def _iter_sample_slices(sample: LabelledSample):
    for batch in lexing.iter_text_slices(sample.texts, 1 << 20):
        yield batch.start, _Sentences.of(sample.texts[batch])


def _select_candidate_features(sample: LabelledSample) -> np.ndarray:
    """Select features seen at least twice in toxic texts, at 3x or more their rate in clean ones."""
    keys = np.zeros(0, np.uint64)
    counts = np.zeros((0, 2), np.int64)
    for batch_start, sentences in _iter_sample_slices(sample):
        vocab_size, features_per_word = sentences.features.shape
        # Count each word at most once per text.
        occurrences = np.sort(
            sentences.text[offsets_to_group_ids(sentences.bounds)] * vocab_size
            + sentences.words
        )
        text_ids, word_ids = np.divmod(
            occurrences[run_offsets(occurrences)[:-1]], vocab_size
        )
        doc_freqs = np.bincount(
            2 * word_ids + (sample.labels[batch_start + text_ids] > 0),
            minlength=2 * vocab_size,
        )
        keys = np.concatenate([keys, sentences.features.ravel()])
        counts = np.concatenate(
            [counts, doc_freqs.reshape(-1, 2).repeat(features_per_word, axis=0)]
        )
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        keys = keys[order[offsets[:-1]]]
        counts = group_sums(counts[order], offsets)
    clean_rate, toxic_rate = (counts / np.maximum(counts.sum(axis=0), 1)).T
    return keys[(keys != 0) & (counts[:, 1] >= 2) & (toxic_rate >= 3 * clean_rate)]


def _fit_noisy_or(
    sample: LabelledSample, features: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit non-negative weights to the document labels by penalised maximum likelihood."""
    batches, sentence_offset = [], 0
    for batch_start, sentences in _iter_sample_slices(sample):
        token_features = index_in(sentences.features, features)[sentences.words]
        token_indices, feature_types = np.nonzero(token_features >= 0)
        batch_sentence_ids = (
            sentence_offset + offsets_to_group_ids(sentences.bounds)[token_indices]
        )
        batches.append(
            (
                batch_sentence_ids,
                token_features[token_indices, feature_types],
                batch_start + sentences.text,
            )
        )
        sentence_offset += len(sentences.text)
    sentence_ids, feature_ids, text_ids = map(
        np.concatenate, zip(*batches, strict=True)
    )
    is_toxic = sample.labels > 0

    def loss(weights: np.ndarray, bias: float, strength: float, penalty: np.ndarray):
        prob = sigmoid(
            bias + np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
        )
        # The hazard is -log P(clean); a document's hazard is the sum over its sentences.
        hazard = _LABEL_NOISE - np.bincount(
            text_ids, np.log1p(-strength * prob), len(is_toxic)
        )
        score = -np.expm1(-hazard)
        log_loss = (sample.weights * np.where(is_toxic, -np.log(score), hazard)).sum()
        hazard_grad = sample.weights * np.where(is_toxic, 1 - 1 / score, 1)
        logit_grad = (
            hazard_grad[text_ids] * strength * prob * (1 - prob) / (1 - strength * prob)
        )
        weight_grad = np.bincount(feature_ids, logit_grad[sentence_ids], len(weights))
        return log_loss + (penalty * weights).sum(), weight_grad + penalty

    weights, previous_bias = np.zeros(len(features)), _CLEAN_LOGIT
    for bias, strength in _TRAINING_STAGES:
        weights *= bias / previous_bias
        # Reweight the L1 penalty so that features with large weights are barely penalised.
        stage_loss = partial(
            loss, bias=bias, strength=strength, penalty=l1_penalty / (1 + weights) ** 2
        )
        weights, previous_bias = minimize(stage_loss, weights, 0.0, steps=40), bias
    return weights
