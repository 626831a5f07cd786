"""Elias-Fano encoding: stores `n` sorted integers below `u` in about 2 + log2(u / n) bits each."""

from __future__ import annotations

import numpy as np

from tallygate.llm.kernels.arrays import sizes_to_offsets

# Lookup table for the position of the k-th set bit in each byte value.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").astype(np.uint8).ravel()
)
_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_OF_EACH_BYTE = np.uint64(0x8080808080808080)
# A scan is faster than individual seeks when at least one in this many set bits is requested.
_SCAN_RATIO = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-decreasing sequence of integers in [0, 2**56) as a byte array.

    The low bits of each value are bit-packed. The high bits are unary-coded: value `i` sets bit
    `i + high part`, so the zeros in that bit vector delimit buckets with the same high part.
    """
    size = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
    high = np.zeros(((size + (max_value >> low_width)) // 64 + 1) * 64, np.uint8)
    high[(values >> low_width) + np.arange(size)] = 1
    as_bytes = values.astype("<i8").view(np.uint8).reshape(size, 8)
    low = np.unpackbits(as_bytes, axis=1, count=low_width, bitorder="little")
    packed = [np.packbits(bits, bitorder="little") for bits in (high, low)]
    header = np.array([size, max_value, low_width, len(packed[0])], "<i8").view(
        np.uint8
    )
    return np.concatenate([header, *packed, np.zeros(8, np.uint8)])


class EliasFano:
    """Vectorized random access to an encoded sequence, in place and without fully decoding it."""

    def __init__(self, encoded: np.ndarray) -> None:
        self.size, self._top, self._width, high_bytes = map(
            int, encoded[:32].view("<i8")
        )
        high = encoded[32 : 32 + high_bytes].view("<u8")
        low = encoded[32 + high_bytes :]
        self._ones = _SelectIndex(high)
        self._zeros = _SelectIndex(~high)
        self._low_words = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones.select(indices) - indices << self._width | self._low(indices)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each target, or -1 if it is absent.

        This is a successor search: two zeros delimit the bucket with the target's high part, and
        a binary search on the low bits finds the first value that is not less than the target.
        """
        high = np.minimum(targets, self._top) >> self._width
        low = targets & (1 << self._width) - 1
        start = np.where(
            high > 0, self._zeros.select(np.maximum(high - 1, 0)) - high + 1, 0
        )
        end = self._zeros.select(high) - high
        start = self._successors(start, end, low)
        found = (targets <= self._top) & (start < end) & (self._low(start) == low)
        return np.where(found, start, -1)

    def _successors(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each [start, end) with low bits >= `low`, or `end` if none."""
        n_steps = np.frexp(end - start)[1].astype(np.uint8)
        # Sort by search depth so that the active searches at each step form a contiguous slice.
        order = np.argsort(n_steps, kind="stable")
        cursor = start[order] - 1
        last = end[order] - 1
        low = low[order]
        n_steps = n_steps[order]
        for power in reversed(range(n_steps.max(initial=0))):
            active = slice(np.searchsorted(n_steps, np.uint8(power), "right"), None)
            step = np.minimum(last[active] - cursor[active], 1 << power)
            cursor[active] += step * (self._low(cursor[active] + step) < low[active])
        indices = np.empty_like(cursor)
        indices[order] = cursor + 1
        return indices

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


class _SelectIndex:
    """Finds the k-th set bit of a bit vector using prefix sums of per-word popcounts."""

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        self._before = sizes_to_offsets(np.bitwise_count(words))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        rank_range = (ranks.min(), ranks.max()) if len(ranks) else (0, 0)
        if rank_range[1] - rank_range[0] >= _SCAN_RATIO * len(ranks):
            return self._seek(ranks)
        first, last = np.searchsorted(self._before, rank_range, "right") - 1
        bits = np.unpackbits(
            self._words[first : last + 1].view(np.uint8), bitorder="little"
        )
        return np.flatnonzero(bits.view(bool))[ranks - self._before[first]] + 64 * first

    def _seek(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words[word_idx]
        rank = (ranks - self._before[word_idx]).astype(np.uint64)
        # Each byte of `byte_sums` is an inclusive prefix popcount. Compare all to the rank at once.
        byte_sums = np.bitwise_count(word.view(np.uint8)).view("<u8") * _EACH_BYTE
        skip_mask = (
            rank * _EACH_BYTE | _TOP_OF_EACH_BYTE
        ) - byte_sums & _TOP_OF_EACH_BYTE
        shift = 8 * np.bitwise_count(skip_mask)
        table_idx = (word >> shift & 0xFF) * 8 + rank - (byte_sums << 8 >> shift & 0xFF)
        return 64 * word_idx + shift + _SELECT_IN_BYTE[table_idx.view(np.int64)]
