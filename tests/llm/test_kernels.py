import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.llm.kernels import arrays
from tallygate.llm.kernels import words as lexing
from tallygate.llm.kernels.optimize import minimize
from tallygate.llm.ngram.elias_fano import EliasFano, encode
from tests.llm.corpus import split

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=200)
# Synthetic words with long common prefixes and optional trailing null bytes.
BYTE_STRINGS = st.builds(
    lambda prefix_len, suffix: b"a" * prefix_len + suffix.encode(),
    st.integers(0, 17),
    st.text("a\x00é", max_size=2),
)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ É字\t\n\x00\x1f\x85.", max_size=12), max_size=8)
)
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    words = lexing.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], lexing.NON_SPACE
    )
    tokens = [word.decode() for word in words.spellings.to_pylist()]
    tokens_by_text = [
        tokens[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert tokens_by_text == [split(text) for text in texts]


@settings(deadline=None)
@given(NUMBERS)
def test_integer_encodings_round_trip(numbers):
    values = np.array(numbers, np.int64)
    assert arrays.decode_varints(arrays.encode_varints(values)[0]).tolist() == numbers
    unpacked = arrays.unpack_columns(arrays.pack_columns(values, values % 3))
    assert [column.tolist() for column in unpacked] == [
        numbers,
        [n % 3 for n in numbers],
    ]


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_indexing_and_search_match_sorted_list(numbers, probes):
    numbers = sorted(numbers)
    sequence = EliasFano(encode(np.array(numbers, np.int64)))
    assert sequence[np.arange(len(numbers))].tolist() == numbers
    queries = numbers + probes
    expected = [numbers.index(value) if value in numbers else -1 for value in queries]
    assert sequence.find(np.array(queries, np.int64)).tolist() == expected


@pytest.mark.parametrize("probes", [0, 3, 20_000])
def test_elias_fano_batch_lookup_handles_dense_and_sparse_ranges(probes):
    rng = np.random.default_rng(1)
    values = np.cumsum(
        np.where(rng.random(50_000) < 0.001, 1 << 30, rng.integers(0, 3, 50_000))
    )
    sequence = EliasFano(encode(values))
    indices = rng.integers(0, len(values), probes)
    assert sequence[indices].tolist() == values[indices].tolist()
    queries = values[indices] + rng.integers(0, 2, probes)
    assert sequence.find(queries).tolist() == arrays.index_in(queries, values).tolist()


@settings(deadline=None)
@given(
    st.lists(BYTE_STRINGS, unique=True, max_size=60),
    st.lists(BYTE_STRINGS, max_size=60),
)
def test_word_index_distinguishes_words_by_bytes_and_length(vocabulary, extra_words):
    index = lexing.WordIndex(pa.array(vocabulary, pa.binary()))
    queries = extra_words + vocabulary
    expected = [
        vocabulary.index(word) if word in vocabulary else -1 for word in queries
    ]
    assert index.places(pa.array(queries, pa.binary())).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3), max_size=60
    )
)
def test_argsort_rows_is_stable_for_any_bit_width(rows):
    order = arrays.argsort_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_unpack_groups_handles_mixed_sizes_and_bit_widths():
    values = np.arange(2000)
    bounds = np.array([0, 1, 1, 30, 2000])
    packed = arrays.pack_groups(bounds, values, values % 3)
    packed += arrays.pack_groups(bounds, values << 40, values)
    (first, second), unpacked_bounds = arrays.unpack_groups(packed)
    assert unpacked_bounds.tolist() == [*bounds, *bounds[1:] + 2000]
    assert first.tolist() == [*values, *values << 40]
    assert second.tolist() == [*values % 3, *values]


def test_elias_fano_overhead_is_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 256 * 100_000, 100_000))
    assert 8 * len(encode(values)) / len(values) < 8 + 2.01


def test_slice_by_size_isolates_oversized_element():
    slices = arrays.slice_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_minimize_respects_lower_bound():
    scale = np.array([1.0, 50.0, 3.0])
    centre = np.array([2.0, 0.5, -4.0])

    def loss_and_gradient(point):
        return (scale * (point - centre) ** 2).sum(), 2 * scale * (point - centre)

    assert minimize(loss_and_gradient, np.ones(3), 0.0) == pytest.approx(
        [2, 0.5, 0], abs=1e-2
    )
