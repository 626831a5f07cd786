"""Ragged array utilities and compact integer encodings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

_ZSTD = pa.Codec("zstd")
# Minimum row count at which it is worth compressing each byte plane as a separate zstd frame.
_MIN_ROWS_FOR_SEPARATE_FRAMES = 512


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range IDs and values."""
    offsets = sizes_to_offsets(sizes)
    range_ids = offsets_to_group_ids(offsets)
    return range_ids, np.arange(len(range_ids)) + (starts - offsets[:-1])[range_ids]


def run_offsets(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values. A change in any of `others` also ends a run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    for other in others:
        is_boundary[1:-1] |= other[1:] != other[:-1]
    return np.flatnonzero(is_boundary)


def bit_width(values: np.ndarray) -> int:
    """Return the bit length of the largest value. Values must be non-negative integers."""
    return int(values.max(initial=0)).bit_length()


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the stable lexicographic sort order of rows of non-negative 64-bit integers.

    Sorting keys with the row index packed into their low bits is several times faster than `argsort`.
    Rows too wide for one key are radix sorted in several passes, least significant bits first.
    """
    row_indices = np.arange(len(columns[0]))
    order = None
    index_bits = bit_width(row_indices[-1:])
    for digits in _radix_digits(columns, 63 - index_bits):
        keys = (digits if order is None else digits[order]) << index_bits
        keys |= row_indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is None else order[keys]
    return order


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. Larger elements get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def index_in(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints and return the bytes and their offsets."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, bit_width(values), 7):
        sizes += values >= 1 << shift
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        pending = np.flatnonzero(values > 0x7F)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    # Decode backwards. The first varint stops by wrapping to the last byte, also a terminator.
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Delta-encode each group, starting from zero. Groups must be non-empty."""
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return deltas


def delta_decode(deltas: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    values, starts = deltas.cumsum(), offsets[:-1]
    values -= (values[starts] - deltas[starts]).repeat(np.diff(offsets))
    return values


def pack_columns(*columns: np.ndarray) -> bytes:
    """Split equal-length columns of non-negative integers into byte planes and compress them."""
    return pack_groups(np.array([0, len(columns[0])]), *columns)[0]


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    return list(unpack_groups([packed])[0])


def pack_groups(offsets: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Pack each group of rows independently. Small groups need only one compressor call."""
    widths = [max((bit_width(column) + 7) // 8, 1) for column in columns]
    int64_columns = (np.ascontiguousarray(column, "<i8") for column in columns)
    planes = np.stack(
        [
            plane
            for column_planes in map(_byte_planes, int64_columns, widths)
            for plane in column_planes
        ]
    )
    layout, packed = bytes([len(widths), *widths]), []
    for start, stop in pairwise(offsets.tolist()):
        group = planes[:, start:stop]
        chunks = group if stop - start >= _MIN_ROWS_FOR_SEPARATE_FRAMES else [group]
        frames = [_ZSTD.compress(chunk.tobytes(), asbytes=True) for chunk in chunks]
        packed.append(b"".join([(stop - start).to_bytes(4), layout, *frames]))
    return packed


def unpack_groups(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one or more groups and return the concatenated columns and the group offsets."""
    offsets = sizes_to_offsets([int.from_bytes(group[:4]) for group in packed])
    columns = np.zeros((packed[0][4], offsets[-1]), "<i8")
    start = 0
    for widths, groups in groupby(packed, lambda group: group[5 : 5 + group[4]]):
        planes = np.hstack([_decompress(group, widths) for group in groups])
        stop = start + planes.shape[1]
        targets = map(_byte_planes, columns[:, start:stop], widths)
        for target, plane in zip(
            (row for column_planes in targets for row in column_planes),
            planes,
            strict=True,
        ):
            target[:] = plane
        start = stop
    return columns, offsets


def _byte_planes(column: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one row for each of the lowest `width` bytes of a 64-bit column."""
    return column.view(np.uint8).reshape(-1, 8).T[:width]


def _decompress(group: bytes, widths: bytes) -> np.ndarray:
    num_rows = int.from_bytes(group[:4])
    num_planes = sum(widths)
    data = _ZSTD.decompress(
        group[5 + len(widths) :], num_rows * num_planes, asbytes=True
    )
    return np.frombuffer(data, np.uint8).reshape(num_planes, num_rows)


def _radix_digits(columns: Sequence[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Yield `width`-bit digits of the columns' concatenated bits, least significant first."""
    digits, used_bits = 0, 0
    for column in reversed(columns):
        remaining_bits = bit_width(column)
        while remaining_bits > (free_bits := width - used_bits):
            yield digits | (column & (1 << free_bits) - 1) << used_bits
            column = column >> free_bits
            remaining_bits = remaining_bits - free_bits
            digits = 0
            used_bits = 0
        digits = digits | column << used_bits if used_bits else column
        used_bits = used_bits + remaining_bits
    yield digits
