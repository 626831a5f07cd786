"""Vectorised word tokenisation over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygate.llm.kernels.arrays import (
    sizes_to_offsets,
    expand_ranges,
    slice_by_size,
    splitmix64_finalize,
)

# Bytes of text processed per slice. Intermediate arrays are roughly twenty times as large.
SLICE_BYTES = 4 << 20


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match a regex."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


# Byte classes that define word characters. Each includes all non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")

_LOWERCASE_TABLE = bytes(range(256)).lower()
# A word of up to this many bytes fits in two 64-bit integers together with its length.
_SHORT_WORD_BYTES = 15
_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, with ASCII letters lowercased."""

    spellings: pa.Array
    # Byte offset of each word in the concatenated texts.
    starts: np.ndarray
    # Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    bounds: np.ndarray

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return the vocabulary and each word's index in it."""
        encoded = self.spellings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class WordIndex:
    """Hash index over a vocabulary of distinct words, built once and reused across lookups.

    `pc.index_in` rehashes its whole value set on every call, so it is only used as a fallback for
    long words and for collisions in the short-word hash table.
    """

    def __init__(self, spellings: pa.Array) -> None:
        self._bits = len(spellings).bit_length() + 2
        first, second, slots = self._keys(spellings)
        short_indices = np.flatnonzero(second >> 56 <= _SHORT_WORD_BYTES)[::-1]
        self._places = np.full(1 << self._bits, -1, np.int32)
        self._places[slots[short_indices]] = short_indices
        # Empty slots (-1) point to a trailing sentinel whose length matches no key.
        self._first, self._second = (
            np.append(half, _PREFIX_MASKS[8]) for half in (first, second)
        )
        fallback_indices = np.flatnonzero(
            self._places[slots] != np.arange(len(spellings))
        )
        self._others = spellings.take(fallback_indices)
        self._other_places = np.append(fallback_indices, -1)

    def places(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is missing."""
        first, second, slots = self._keys(words)
        indices = self._places[slots].astype(np.int64)
        misses = np.flatnonzero(
            (self._first[indices] != first) | (self._second[indices] != second)
        )
        fallback_matches = pc.index_in(words.take(misses), self._others)
        indices[misses] = self._other_places[fallback_matches.fill_null(-1).to_numpy()]
        return indices

    def _keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's first eight bytes, next seven bytes with its length, and hash slot."""
        data, offsets = flatten_binary_array(words)
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        prefixes = np.ndarray(len(data) + 1, "V16", padded, strides=(1,))[
            offsets[:-1]
        ].view("<u8")
        sizes = np.minimum(np.diff(offsets), _SHORT_WORD_BYTES + 1)
        first = prefixes[::2] & _PREFIX_MASKS[np.arange(17).clip(0, 8)][sizes]
        second = prefixes[1::2] & _PREFIX_MASKS[np.arange(-8, 9).clip(0, 7)][sizes]
        second |= sizes.view(np.uint64) << 56
        hashes = (first ^ first >> 29) + second * np.uint64(0x94D049BB133111EB)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return first, second, (hashes >> 64 - self._bits).view(np.int64)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    """Tokenise each text into maximal runs of `word_bytes`."""
    data, offsets = flatten_binary_array(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate(word_bytes.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    separators = np.flatnonzero(~word_bytes).astype(np.uint8).tobytes()
    words = to_binary_array(
        raw.translate(_LOWERCASE_TABLE, separators), sizes_to_offsets(ends - starts)
    )
    return TokenizedTexts(words, starts, np.searchsorted(starts, offsets))


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`. Longer texts get their own slice."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def fold_case(spellings: pa.Array) -> pa.Array:
    """Lowercase words using Unicode rules. The input must be valid UTF-8."""
    return pc.utf8_lower(spellings.cast(pa.string())).cast(pa.binary())


def hash_words(spellings: pa.Array) -> np.ndarray:
    """Hash each word to a 64-bit feature key."""
    data, offsets = flatten_binary_array(spellings)
    _, positions = expand_ranges(np.zeros(len(spellings), np.int64), np.diff(offsets))
    return np.add.reduceat(splitmix64_finalize(positions + 1 << 8 | data), offsets[:-1])


def hash_ngrams(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes (at most eight) at each of `starts` to a 64-bit feature key."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return splitmix64_finalize(windows[starts] & np.uint64((1 << 8 * size) - 1))


def hash_subword_ngrams(
    spellings: pa.Array, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hashes of every word's byte n-grams and their per-word offsets.

    Words are padded with a space on both sides, so prefixes and suffixes get distinct n-grams.
    """
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(b" ", spellings, b" ", b"")
    )
    for size in sizes:
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        yield hash_ngrams(
            data, expand_ranges(offsets[:-1], counts)[1], size
        ), sizes_to_offsets(counts)
