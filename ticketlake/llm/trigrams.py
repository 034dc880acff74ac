"""Tokens and trigrams as arrays of word ids, and their serialization into packets for shuffling.

The most frequent words use their rank as the id, which packs compactly; all others use a 62-bit hash. A *table* is
a list of equal-length columns, word id columns followed by count columns, sorted by the first column.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    group_by_shard,
    factorize_pairs,
    factorize,
    lookup_sorted,
    mix64,
    pack,
    run_offsets,
    unpack,
)
from ticketlake.llm.words import word_hashes

END_TOKEN = 0
HASHED_ID_OFFSET = 1 << 62

_KEY_BITS = 63


def tokenize_texts(
    texts: pa.ChunkedArray, ranks: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word ids and each token's index into them. ``END_TOKEN`` terminates each text."""
    hashes, offsets = word_hashes(texts.combine_chunks(), lower=True)
    unique_hashes, hash_indices = factorize(hashes)
    word_ids = lookup_sorted(
        *ranks, unique_hashes, (unique_hashes >> 2).view(np.int64) | HASHED_ID_OFFSET
    )
    words, word_indices = factorize_word_ids(np.append(word_ids, END_TOKEN))
    return words, np.insert(word_indices[hash_indices], offsets[1:], END_TOKEN)


def factorize_word_ids(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``factorize``, for word ids. Rank-based ids are dense, so they use a presence mask instead of hashing."""
    hashed_positions = np.flatnonzero(word_ids >= HASHED_ID_OFFSET)
    hashed_ids, hashed_codes = factorize(word_ids[hashed_positions])
    slots = word_ids.copy()
    slots[hashed_positions] = END_TOKEN
    num_ranks = slots.max(initial=END_TOKEN) + 1
    slots[hashed_positions] = num_ranks + hashed_codes
    is_present = np.zeros(num_ranks + len(hashed_ids), bool)
    is_present[slots] = True
    return np.append(np.flatnonzero(is_present[:num_ranks]), hashed_ids), (
        np.cumsum(is_present) - 1
    ).take(slots)


def assign_shards(shards: int, *columns: np.ndarray) -> np.ndarray:
    """Hash-partition rows of word ids and return the shard index of each row."""
    hashes = columns[0].view(np.uint64)
    for word_ids in columns[1:]:
        hashes = hashes * GOLDEN_RATIO_64 + word_ids.view(np.uint64)
    return (mix64(hashes) >> 32) * shards >> 32


@dataclass(frozen=True)
class Trigrams:
    """Distinct trigrams in trie order. All word columns are indices into ``words``."""

    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    """The two words of each distinct bigram prefix."""
    pair: np.ndarray
    third: np.ndarray
    """The prefix index and last word of each trigram."""
    of_row: np.ndarray
    """The trigram index of each input row."""

    @classmethod
    def of_rows(
        cls, words: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> Trigrams:
        first, second, pair_indices = factorize_pairs(first, second)
        return cls(words, first, second, *factorize_pairs(pair_indices, third))

    @classmethod
    def around(cls, words: np.ndarray, tokens: np.ndarray) -> Trigrams:
        """Build trigrams from one window centered on each token.

        ``END_TOKEN`` also precedes each text and follows itself, so every token starts exactly one window.
        """
        return cls.of_rows(words, *_build_trigram_columns(tokens))

    def columns(self) -> list[np.ndarray]:
        """Return the trigrams as three columns of word ids."""
        return [
            self.words[self.first][self.pair],
            self.words[self.second][self.pair],
            self.words[self.third],
        ]

    def shards(self, shards: int) -> np.ndarray:
        """Return each trigram's shard. Partitioning by bigram prefix spreads a frequent word across all shards."""
        return assign_shards(shards, self.words[self.first], self.words[self.second])[
            self.pair
        ]


def count_trigrams(
    words: np.ndarray, tokens: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the ``columns`` of ``Trigrams.around`` and the count of each trigram.

    Uses a single sort when three word indices fit in one packed key.
    """
    bits = len(words).bit_length()
    if 3 * bits > _KEY_BITS:
        trigrams = Trigrams.around(words, tokens)
        return trigrams.columns(), np.bincount(trigrams.of_row)
    first, second, third = _build_trigram_columns(tokens)
    keys = (first << bits | second) << bits | third
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys.take(offsets[:-1])
    return [
        words.take(keys >> shift & (1 << bits) - 1) for shift in (2 * bits, bits, 0)
    ], np.diff(offsets)


def _build_trigram_columns(
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        np.roll(tokens, 1),
        tokens,
        np.where(tokens == END_TOKEN, END_TOKEN, np.roll(tokens, -1)),
    )


def deal(
    shards: np.ndarray, words: list[np.ndarray], *counts: np.ndarray
) -> dict[int, bytes]:
    """Serialize a table into one packet per shard, storing hashed ids separately and delta-encoding the first column."""
    counts = [
        column.astype(np.min_scalar_type(int(column.max(initial=0))))
        for column in counts
    ]
    packets = {}
    for shard, rows in group_by_shard(shards):
        word_ids = np.array([column.take(rows) for column in words])
        hashed_positions = np.flatnonzero(word_ids >= HASHED_ID_OFFSET)
        compact_ids = word_ids.astype(np.uint32) + 1
        compact_ids.put(hashed_positions, 0)
        compact_ids[0, 1:] = np.diff(compact_ids[0])
        packets[shard] = pack(
            word_ids.take(hashed_positions).view(np.uint64),
            *compact_ids,
            *(column.take(rows) for column in counts),
        )
    return packets


def deserialize_packet(
    packet: bytes | np.ndarray, num_word_columns: int
) -> list[np.ndarray]:
    """Deserialize a packet produced by ``deal`` into a table."""
    hashed_ids, *columns = unpack(packet)
    word_ids = (
        np.array(
            [np.cumsum(columns[0], dtype=np.uint32), *columns[1:num_word_columns]],
            np.int64,
        )
        - 1
    )
    word_ids[word_ids < 0] = hashed_ids
    return [
        *word_ids,
        *(column.astype(np.int64) for column in columns[num_word_columns:]),
    ]


def concat_tables(
    tables: Iterable[list[np.ndarray]], num_columns: int
) -> list[np.ndarray]:
    """Concatenate the rows of ``tables``, each of which has ``num_columns`` columns."""
    return [
        np.concatenate(column)
        for column in zip([np.empty(0, np.int64)] * num_columns, *tables, strict=True)
    ]
