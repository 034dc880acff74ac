"""Test the executor-side array helpers against pure Python reference implementations."""

import bisect
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, words_of
from ticketlake.llm import trigrams
from ticketlake.llm.arrays import factorize_pairs, pack, unpack
from ticketlake.llm.elias_fano import TrieLevel, EliasFanoSequence, QuantisedValues
from ticketlake.llm.words import word_hashes

property_test_settings = settings(max_examples=150)
NUMBERS = st.one_of(
    st.integers(0, 40), st.integers(0, 1 << 20), st.integers(0, (1 << 62) - 1)
)
PAIR_VALUES = st.one_of(
    st.integers(0, 3), st.integers((1 << 30) - 2, 1 << 30), st.just((1 << 31) - 1)
)


@property_test_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    arrays = [
        np.array(numbers, np.int64).astype(dtype)
        for dtype in ("i8", "u8", "i4", "u4", "u2", "u1", "f4")
    ]
    for array, unpacked in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert (unpacked.dtype, unpacked.tolist()) == (array.dtype, array.tolist())


@property_test_settings
@given(st.lists(st.tuples(PAIR_VALUES, PAIR_VALUES)))
def test_factorize_pairs_handles_small_and_large_values(pairs):
    left, right, indices = factorize_pairs(*np.array(pairs, np.int64).reshape(-1, 2).T)
    distinct = sorted(set(pairs))
    assert list(zip(left.tolist(), right.tolist(), strict=True)) == distinct
    assert indices.tolist() == [distinct.index(pair) for pair in pairs]


@property_test_settings
@given(
    st.lists(
        st.one_of(
            st.integers(0, 40),
            NUMBERS.map(lambda number: number | trigrams.HASHED_ID_OFFSET),
        )
    )
)
def test_factorize_word_ids_handles_ranks_and_hashes(word_ids):
    distinct, indices = trigrams.factorize_word_ids(np.array(word_ids, np.int64))
    assert distinct.tolist() == sorted(set(word_ids))
    assert distinct[indices].tolist() == word_ids


@pytest.mark.parametrize("vocabulary", [4, (1 << 21) - 1, 1 << 22])
def test_counts_trigrams_whether_or_not_indices_fit_in_one_key(vocabulary):
    tokens = [
        *np.random.default_rng(0).choice([0, 1, 2, vocabulary - 1], 500).tolist(),
        trigrams.END_TOKEN,
    ]
    expected_trigrams = [
        (tokens[i - 1], token, token and tokens[i + 1])
        for i, token in enumerate(tokens)
    ]
    columns, counts = trigrams.count_trigrams(np.arange(vocabulary), np.array(tokens))
    assert list(zip(zip(*columns), counts, strict=True)) == sorted(
        Counter(expected_trigrams).items()
    )


@property_test_settings
@given(st.lists(st.text("ab\x00é \n", max_size=40)))
def test_word_hashes_are_consistent_and_collision_free(texts):
    texts = [text or "" for text in texts + EDGE_CASE_TEXTS]
    hashes, offsets = word_hashes(pa.array(texts))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(offsets).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@property_test_settings
@given(st.lists(NUMBERS).map(sorted), st.lists(NUMBERS))
def test_elias_fano_lookups_match_sorted_list(numbers, extra_targets):
    sequence = EliasFanoSequence(EliasFanoSequence.encode(np.array(numbers, np.int64)))
    targets = numbers + extra_targets
    assert sequence.at(np.arange(len(numbers))).tolist() == numbers
    indices, is_equal = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [
        bisect.bisect_left(numbers, target) for target in targets
    ]
    assert is_equal.tolist() == [target in numbers for target in targets]


def test_elias_fano_uses_about_log_mean_gap_plus_two_bits_per_value():
    numbers = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 8 * len(EliasFanoSequence.encode(numbers)) / len(numbers) < 8 + 2.1


@property_test_settings
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))).map(sorted))
def test_trie_level_finds_child_only_under_its_parent(pairs):
    level = TrieLevel(TrieLevel.encode(*np.array(pairs, np.int64).reshape(-1, 2).T, 6))
    queries = [(parent, word) for parent in range(-1, 6) for word in range(-1, 25)]
    assert level.find(*np.array(queries).T).tolist() == [
        pairs.index(pair) if pair in pairs else -1 for pair in queries
    ]


def test_quantisation_preserves_sum_and_bounds_relative_error():
    values = np.exp(np.random.default_rng(0).uniform(-14, 0, 50_000))
    decoded = np.take(
        *QuantisedValues(QuantisedValues.encode(values)).at(np.arange(len(values)), 0)
    )
    assert decoded.sum(dtype=float) == pytest.approx(values.sum())
    assert np.abs(decoded / values - 1).max() < 0.04
