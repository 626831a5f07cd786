"""Probability estimation, binary layout and lookup for one shard of the trigram trie.

A trigram is keyed by its `last` context word, the `older` one, and the `word` that follows:

    last word -+- word                 log P(word | last)
               +- older word - word    log P(word | older, last)

Context nodes store their log back-off weights. Each level has monotone pointers from each parent to
its first child, the children's ids, and one byte per child indexing a codebook of 256 quantised
values. Ids are offset by the last stored id before their sibling group, so the whole level is
increasing. Both sequences are Elias-Fano encoded. Based on Pibiri and Venturini, "Handling Massive
N-Gram Datasets Efficiently" (TOIS 2019).

N-grams are passed as arrays with one row of 64-bit ids per word position, in the key order above.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallygate.llm.kernels.arrays import (
    bit_width,
    sizes_to_offsets,
    group_sums,
    offsets_to_group_ids,
    run_offsets,
    argsort_rows,
)
from tallygate.llm.ngram import elias_fano

# Maps word ids to their unigram probabilities.
ProbabilityFn = Callable[[np.ndarray], np.ndarray]

_CODEBOOK_SIZE = 256
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.75, 1.25, 1.5)


def build_sort_keys(*ids: np.ndarray) -> np.ndarray:
    """Pack each n-gram's ids into one integer key that preserves their sort order.

    Ids too wide to pack are replaced by their ranks. Keys from different calls are not comparable.
    """
    keys, *rest = ids
    for column in rest:
        if bit_width(keys) + bit_width(column) > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if bit_width(keys) + bit_width(column) > 63:
            column = np.unique(column, return_inverse=True)[1]
        keys = keys << bit_width(column) | column
    return keys


def count_ngrams(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their frequencies, or summed `counts` if given."""
    order = argsort_rows(*ngrams)
    ngrams = ngrams.take(order, axis=1)
    offsets = run_offsets(*ngrams)
    sums = (
        np.diff(offsets)
        if counts is None
        else np.diff(sizes_to_offsets(counts[order])[offsets])
    )
    return ngrams.take(offsets[:-1], axis=1), sums


def count_continuations(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix bigrams of distinct trigrams and how many distinct words precede each."""
    return count_ngrams(trigrams[::2])


def build(
    trigrams: tuple[np.ndarray, np.ndarray],
    bigrams: tuple[np.ndarray, np.ndarray],
    unigram_prob_fn: ProbabilityFn,
) -> np.ndarray:
    """Build a serialized shard from sorted trigram counts and bigram continuation counts."""
    (trigram_ids, trigram_counts), (bigram_ids, bigram_counts) = trigrams, bigrams
    last_offsets = run_offsets(bigram_ids[0])
    context_offsets = run_offsets(*trigram_ids[:2])
    last_ids = bigram_ids[0, last_offsets[:-1]]
    contexts = trigram_ids[:2, context_offsets[:-1]]
    last_backoffs, bigram_probs = _smooth(
        last_offsets, bigram_counts, unigram_prob_fn(bigram_ids[1])
    )
    bigram_keys, suffix_keys = np.split(
        build_sort_keys(*np.hstack([bigram_ids, trigram_ids[::2]])),
        [len(bigram_counts)],
    )
    suffix_idx = np.searchsorted(bigram_keys, suffix_keys)
    context_backoffs, trigram_probs = _smooth(
        context_offsets, trigram_counts, bigram_probs[suffix_idx]
    )
    context_pointers = np.append(
        np.searchsorted(contexts[0], last_ids), len(context_backoffs)
    )
    sections = [
        *_encode_level(np.array([0, len(last_ids)]), last_ids, last_backoffs),
        *_encode_level(last_offsets, bigram_ids[1], bigram_probs),
        *_encode_level(context_pointers, contexts[1], context_backoffs),
        *_encode_level(context_offsets, trigram_ids[2], trigram_probs),
    ]
    section_offsets = sizes_to_offsets([8 * (len(sections) + 1), *map(len, sections)])[
        1:
    ]
    return np.concatenate([section_offsets.astype("<i8").view(np.uint8), *sections])


class Trie:
    """Queries a serialized shard in place, for example in a memory-mapped file."""

    def __init__(self, shard_bytes: np.ndarray) -> None:
        section_offsets = shard_bytes[: shard_bytes[:8].view("<i8")[0]].view("<i8")
        sections = np.split(shard_bytes, section_offsets)[1:-1]
        levels = (_TrieLevel(*sections[i : i + 4]) for i in range(0, len(sections), 4))
        self._lasts, self._bigrams, self._contexts, self._trigrams = levels

    def log_chances(
        self, trigrams: np.ndarray, unigram_prob_fn: ProbabilityFn
    ) -> np.ndarray:
        """Return log10 P(word | older, last), backing off as needed. Fastest on sorted input."""
        last, older, word = trigrams
        last_node = self._lasts.children(np.zeros_like(last), last)
        context_node = self._contexts.children(last_node, older)
        trigram_node = self._trigrams.children(context_node, word)
        log_probs = self._trigrams.values(trigram_node, 0)
        unseen = np.flatnonzero(trigram_node < 0)
        last_node = last_node[unseen]
        context_node = context_node[unseen]
        word = word[unseen]
        backoff_log_probs = np.log10(unigram_prob_fn(word)) + self._lasts.values(
            last_node, 0
        )
        backoff_log_probs = self._bigrams.values(
            self._bigrams.children(last_node, word), backoff_log_probs
        )
        log_probs[unseen] = backoff_log_probs + self._contexts.values(context_node, 0)
        return log_probs


class _TrieLevel:
    def __init__(self, pointers, ids, codes, codebook) -> None:
        self._pointers = elias_fano.EliasFano(pointers)
        self._ids = elias_fano.EliasFano(ids)
        self._codes = codes
        self._codebook = codebook.view("<f8").copy()

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node index for each (parent, id) pair. -1 denotes a missing node."""
        offsets = run_offsets(parents, ids)
        valid_runs = np.flatnonzero(parents[offsets[:-1]] >= 0)
        valid_parents = parents[offsets[valid_runs]]
        target_ids = ids[offsets[valid_runs]]
        group_offsets = run_offsets(valid_parents)
        group_parents = valid_parents[group_offsets[:-1]]
        group_ids = offsets_to_group_ids(group_offsets)
        # The id sequence has a leading zero, so a child's position is its node index plus one.
        positions = self._ids.find(
            self._ids[self._pointers[group_parents]][group_ids] + target_ids + 1
        )
        is_child = (positions > 0) & (
            positions <= self._pointers[group_parents + 1][group_ids]
        )
        nodes = np.full(len(offsets) - 1, -1)
        nodes[valid_runs] = positions * is_child - 1
        return nodes.repeat(np.diff(offsets))

    def values(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self._codes):
            return np.full(nodes.shape, default, np.float64)
        return np.where(nodes >= 0, self._codebook.take(self._codes[nodes]), default)


def _encode_level(
    pointers: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    deltas = np.diff(ids, prepend=0)
    first_children = pointers[pointers < len(ids)]
    deltas[first_children] = ids[first_children] + 1
    codes, codebook = _quantise(np.log10(values))
    sequences = map(elias_fano.encode, (pointers, sizes_to_offsets(deltas)))
    return [*sequences, codes, codebook.astype("<f8").view(np.uint8)]


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise non-positive log values into equal-width bins. Return the codes and bin means."""
    codes = (values * ((_CODEBOOK_SIZE - 1) / values.min(initial=-1.0))).astype(
        np.uint8
    )
    bin_counts = np.maximum(np.bincount(codes, minlength=_CODEBOOK_SIZE), 1)
    return codes, np.bincount(codes, values, _CODEBOOK_SIZE) / bin_counts


def _smooth(
    offsets: np.ndarray, counts: np.ndarray, lower_order_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply modified Kneser-Ney smoothing: discount counts and interpolate with the lower order.

    `offsets` groups the n-grams by context. Returns each context's back-off weight and each
    n-gram's probability.
    """
    context_ids = offsets_to_group_ids(offsets)
    ngram_discounts = np.array(discounts(counts))[np.minimum(counts, 3) - 1]
    totals = group_sums(counts, offsets)
    backoffs = group_sums(ngram_discounts, offsets) / totals
    probs = (counts - ngram_discounts) / totals[context_ids] + backoffs[
        context_ids
    ] * lower_order_probs
    return backoffs, probs


def discounts(counts: np.ndarray) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, following Chen and Goodman."""
    n = np.bincount(np.minimum(counts, 5), minlength=5).tolist()
    if not all(n[1:5]):
        return _DEFAULT_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    # Duplicate documents inflate small counts, which can push the later discounts below the first.
    return tuple(max(k - (k + 1) * base * n[k + 1] / n[k], base) for k in (1, 2, 3))
