"""Elias-Fano encoded trie levels (Pibiri and Venturini, 2017), read in place from a memory-mapped file.

Each class serialises to bytes with ``encode`` and is constructed from a view of those bytes. Queries are vectorised.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from ticketlake.llm.arrays import (
    factorize_pairs,
    join_sections,
    lengths_to_offsets,
    run_offsets,
    split_sections,
    unaligned_uint64_view,
)

# An eight-byte read is guaranteed to cover this many bits from any bit offset.
_MAX_LOW_BITS = 56
_CODES = 256

# A dictionary-encoded column: the codebook, and each row's index into it.
QuantisedArrays = tuple[np.ndarray, np.ndarray]


class EliasFanoSequence:
    """A non-decreasing sequence of non-negative integers, stored in about ``2 + log2(max_value / count)`` bits each.

    The low bits are bit-packed. Value ``i`` with high part ``h`` sets bit ``h + i`` of a bit vector. Readers lazily
    build select indexes over the ones and zeros of that vector; the low bits stay in the file.
    """

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        count = len(values)
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        low_bits = (
            np.unpackbits(
                values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, width, "little"
            )
            if width
            else []
        )
        high_bits = np.zeros(count + (max_value >> width) + 2, bool)
        high_bits[(values >> width) + np.arange(count)] = True
        low_bits, high_bits = (
            np.packbits(np.asarray(bits, bool), None, "little").tobytes()
            for bits in (low_bits, high_bits)
        )
        return join_sections(
            [
                np.array([count, width, max_value], "<i8").tobytes(),
                low_bits + bytes(8),
                high_bits,
            ]
        )

    def __init__(self, data: np.ndarray) -> None:
        header, low_bits, self._highs = split_sections(data)
        self.count, self._width, self._largest = header.view("<i8").tolist()
        self._lows = unaligned_uint64_view(low_bits)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        return self._zeros_before_one.take(indices) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``count`` if none) and whether it is an exact match."""
        high = np.minimum(targets >> self._width, (self._largest >> self._width) + 1)
        low = targets & (1 << self._width) - 1
        # Values with the same high part lie between two consecutive zeros of the bit vector.
        start, stop = self._ones_before_zero.take(high), self._ones_before_zero.take(
            high + 1
        )
        indices, is_equal, rows = (
            start,
            np.zeros(len(targets), bool),
            np.arange(len(targets)),
        )
        while len(active := np.flatnonzero(start < stop)):
            rows, low, start, stop = (
                column.take(active) for column in (rows, low, start, stop)
            )
            mid = (start + stop) >> 1
            mid_low = self._low(mid)
            is_less = mid_low < low
            start, stop = np.where(is_less, mid + 1, start), np.where(
                is_less, stop, mid
            )
            indices[rows], is_equal[rows.compress(mid_low == low)] = start, True
        return indices, is_equal

    def _low(self, indices: np.ndarray) -> np.ndarray:
        if not self._width:
            return np.zeros_like(indices)
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    @cached_property
    def _zeros_before_one(self) -> np.ndarray:
        return _count_zeros_before_ones(self._highs)

    @cached_property
    def _ones_before_zero(self) -> np.ndarray:
        """Zeros are numbered from 1, so entry ``h`` is the start index of the values with high part ``h``."""
        return np.append(0, _count_zeros_before_ones(~self._highs))


def _count_zeros_before_ones(bit_vector: np.ndarray) -> np.ndarray:
    """Return the number of zero bits preceding each set bit."""
    positions = np.flatnonzero(np.unpackbits(bit_vector, bitorder="little").view(bool))
    return positions - np.arange(len(positions))


class TrieLevel:
    """The children of all nodes in the previous trie level, stored as two monotone sequences.

    The pointers hold the start offset of each parent's children. A child's key is its word id, plus one, plus the
    previous parent's last key, so keys increase across the level while each stays relative to its own context.
    """

    @staticmethod
    def encode(
        parent_ids: np.ndarray, word_ids: np.ndarray, parent_count: int
    ) -> bytes:
        """Encode (parent, word) pairs, which must be distinct and sorted in ascending order."""
        gaps = np.diff(word_ids, prepend=0)
        run_starts = run_offsets(parent_ids)[:-1]
        gaps[run_starts] = word_ids[run_starts] + 1
        pointers = lengths_to_offsets(np.bincount(parent_ids, minlength=parent_count))
        return join_sections(
            [
                EliasFanoSequence.encode(pointers),
                EliasFanoSequence.encode(lengths_to_offsets(gaps)),
            ]
        )

    def __init__(self, data: np.ndarray) -> None:
        self._pointers, self._keys = map(EliasFanoSequence, split_sections(data))

    def find(self, parent_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child of each (parent, word) pair, or -1 if there is none or either id is -1."""
        children = np.full(len(parent_ids), -1)
        valid_rows = np.flatnonzero((parent_ids >= 0) & (word_ids >= 0))
        # Sort the pairs so that lookups always move forward through the file.
        parent_ids, word_ids, pair_indices = factorize_pairs(
            parent_ids[valid_rows], word_ids[valid_rows]
        )
        parent_offsets = run_offsets(parent_ids)
        parent_ids = parent_ids[parent_offsets[:-1]]
        run_lengths = np.diff(parent_offsets)
        base_keys = self._keys.at(self._pointers.at(parent_ids))
        ends = self._pointers.at(parent_ids + 1)
        indices, is_equal = self._keys.successor(
            np.repeat(base_keys, run_lengths) + word_ids + 1
        )
        children[valid_rows] = np.where(
            is_equal & (indices <= np.repeat(ends, run_lengths)), indices - 1, -1
        )[pair_indices]
        return children


class QuantisedValues:
    """Positive values quantised to one byte each. Bins are log-spaced and decode to their mean, preserving sums."""

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        log_values = np.log(values / values.min(initial=np.inf))
        codes = np.rint(
            log_values * (_CODES - 1) / (log_values.max(initial=0) or 1)
        ).astype(np.uint8)
        means = np.bincount(codes, values, _CODES) / np.maximum(
            np.bincount(codes, minlength=_CODES), 1
        )
        return join_sections([means.astype("<f4").tobytes(), codes.tobytes()])

    def __init__(self, data: np.ndarray) -> None:
        means, self._codes = split_sections(data)
        self._means = means.view("<f4").copy()

    def at(self, indices: np.ndarray, default: float) -> QuantisedArrays:
        """Return the dictionary-encoded values at ``indices``, using ``default`` where the index is -1."""
        codes = np.full(len(indices), _CODES)
        if len(self._codes):
            np.copyto(codes, self._codes.take(indices), where=indices >= 0)
        return np.append(self._means, np.float32(default)), codes
