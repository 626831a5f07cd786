"""Phrase and proximity search over the positional posting lists of one index segment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallygate.llm.kernels.arrays import (
    sizes_to_offsets,
    expand_ranges,
    offsets_to_group_ids,
    slice_by_size,
)

# Number of candidate positions processed per batch.
_CANDIDATE_BATCH_SIZE = 1 << 19
# Larger than the distance between any two positions in a segment.
_STRIDE = 1 << 33


class Postings:
    """Sorted positions of each term, built from posting list lengths and delta-encoded gaps."""

    def __init__(self, counts: np.ndarray, gaps: np.ndarray) -> None:
        self._counts = counts
        self._bounds = sizes_to_offsets(counts)
        term_ids = offsets_to_group_ids(self._bounds)
        cumulative_gaps = sizes_to_offsets(gaps)
        # Store all lists in one sorted array so a single binary search can serve many phrases.
        keys = (
            term_ids * _STRIDE
            + cumulative_gaps[1:]
            - cumulative_gaps[self._bounds[term_ids]]
        )
        self._keys = np.concatenate([[-_STRIDE], keys, [(len(counts) + 1) * _STRIDE]])

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (phrase ID, start, end) matches. Each phrase is a row of term IDs.

        A match has the terms in order, with at most `slop` other words between them, and contains
        no shorter match. Candidates come from the posting list of a phrase's rarest term, and are
        intersected with the other lists from rarest to most common, each shifted by its offset.
        """
        phrases, length = phrases.astype(np.int64), phrases.shape[1]
        by_rarity = np.argsort(self._counts[phrases], axis=1, kind="stable")
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        for batch in slice_by_size(self._counts[rarest], _CANDIDATE_BATCH_SIZE):
            phrase_ids, indices = expand_ranges(
                self._bounds[rarest[batch]], self._counts[rarest[batch]]
            )
            phrase_ids += batch.start
            start = self._keys[indices + 1] % _STRIDE - by_rarity[phrase_ids, 0]
            for rank in range(1, length):
                offset = by_rarity[phrase_ids, rank]
                next_position = self._next(
                    phrases[phrase_ids, offset], start + offset - slop
                )
                within_slop = next_position <= start + offset + slop
                phrase_ids = phrase_ids[within_slop]
                start = start[within_slop]
            start, end = self._tighten(
                phrases[phrase_ids], by_rarity[phrase_ids, 0], start
            )
            is_match = (
                (start >= 0) & (end - start >= length) & (end - start <= length + slop)
            )
            yield phrase_ids[is_match], start[is_match], end[is_match]

    def _tighten(self, terms: np.ndarray, anchor: np.ndarray, start: np.ndarray):
        """Shrink the span around each anchor term to the shortest with all terms in order."""
        start = start + anchor
        for offset in reversed(range(terms.shape[1])):
            start = np.where(
                offset < anchor, self._previous(terms[:, offset], start), start
            )
        end = start
        for term in terms.T:
            end = self._next(term, end) + 1
        start = end
        for term in terms.T[::-1]:
            start = self._previous(term, start)
        return start, end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return a term's first position at or after `position`, or a large positive sentinel."""
        keys = self._keys[np.searchsorted(self._keys, term * _STRIDE + position)]
        return np.minimum(keys - term * _STRIDE, _STRIDE // 2)

    def _previous(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return a term's last position before `position`, or a large negative sentinel."""
        keys = self._keys[np.searchsorted(self._keys, term * _STRIDE + position) - 1]
        return np.maximum(keys - term * _STRIDE, -_STRIDE // 2)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans with the same label. The rows of `spans` are label, start and end."""
    label, start, end = spans[:, np.lexsort(spans[::-1])]
    max_end = np.maximum.accumulate(label * _STRIDE + end)
    is_new_span = np.ones(len(label), dtype=bool)
    is_new_span[1:] = (label * _STRIDE + start)[1:] >= max_end[:-1]
    return np.stack(
        [
            label[is_new_span],
            start[is_new_span],
            max_end[np.roll(is_new_span, -1)] % _STRIDE,
        ]
    )
