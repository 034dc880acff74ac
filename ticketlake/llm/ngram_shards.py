"""Builds and queries the two files that make up a trigram model shard: the trie file and the word file."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from ticketlake.llm.arrays import (
    factorize,
    join_sections,
    lengths_to_offsets,
    split_sections,
)
from ticketlake.llm.elias_fano import (
    QuantisedArrays,
    TrieLevel,
    EliasFanoSequence,
    QuantisedValues,
)
from ticketlake.llm.storage import mapped, published
from ticketlake.llm.trigrams import (
    HASHED_ID_OFFSET,
    Trigrams,
    factorize_word_ids,
    deserialize_packet,
    concat_tables,
)

# A task aggregates its buffer each time this many new rows arrive. Each table also counts as a fixed overhead in rows.
_FOLD_ROWS = 1 << 20
_ROWS_PER_TABLE = 20


class TrieShard:
    """The bigram and trigram trie levels for one shard of the model's word pairs."""

    @staticmethod
    def build(
        packets: Iterable[bytes], path: str, discount: float, total_tokens: int
    ) -> list[np.ndarray]:
        """Write the file from trigram counts. Returns its first words with their counts and distinct successor counts."""

        def sum_trigram_counts(
            tables: list[list[np.ndarray]],
        ) -> tuple[Trigrams, np.ndarray]:
            *word_ids, counts = concat_tables(tables, 4)
            words, indices = factorize_word_ids(np.concatenate(word_ids))
            trigrams = Trigrams.of_rows(words, *np.split(indices, 3))
            return trigrams, np.bincount(trigrams.of_row, counts).astype(np.int64)

        def merge_counts(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
            trigrams, counts = sum_trigram_counts(tables)
            return [*trigrams.columns(), counts]

        trigrams, counts = sum_trigram_counts(
            _aggregate_packets(packets, 3, merge_counts)
        )
        bigram_counts = np.bincount(trigrams.pair, counts)
        sections = [
            _Vocabulary.encode(trigrams.words),
            TrieLevel.encode(trigrams.first, trigrams.second, len(trigrams.words)),
            TrieLevel.encode(trigrams.pair, trigrams.third, len(trigrams.first)),
            # A first word's count is spread across shards, so normalise bigrams by the total token count instead.
            QuantisedValues.encode((bigram_counts - discount) / total_tokens),
            QuantisedValues.encode(
                discount * np.bincount(trigrams.pair) / bigram_counts
            ),
            QuantisedValues.encode((counts - discount) / bigram_counts[trigrams.pair]),
        ]
        with published(path) as stream:
            stream.write(join_sections(sections))
        successor_counts = np.bincount(trigrams.first)
        first_indices = np.flatnonzero(successor_counts)
        return [
            trigrams.words[first_indices],
            np.bincount(trigrams.first, bigram_counts)[first_indices],
            successor_counts[first_indices],
        ]

    def __init__(self, path: str) -> None:
        words, bigrams, trigrams, *values = split_sections(mapped(path))
        self._words = _Vocabulary(words)
        self._pairs = TrieLevel(bigrams)
        self._triples = TrieLevel(trigrams)
        self._pair_shares, self._pair_rests, self._triple_shares = map(
            QuantisedValues, values
        )

    def find(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> list[QuantisedArrays]:
        """Look up three values per trigram.

        These are its leading bigram's discounted probability and backoff weight, and its own discounted probability.
        """
        first, second, third = np.split(
            self._words.find(np.concatenate([first, second, third])), 3
        )
        bigram_indices = self._pairs.find(first, second)
        trigram_indices = self._triples.find(bigram_indices, third)
        return [
            self._pair_shares.at(bigram_indices, 0),
            self._pair_rests.at(bigram_indices, 1),
            self._triple_shares.at(trigram_indices, 0),
        ]


class WordShard:
    """The unigram level for one shard of the model's words."""

    @staticmethod
    def build(packets: Iterable[bytes], path: str, discount: float) -> int:
        """Write the file from the word counts returned by ``TrieShard.build``. Returns the number of distinct words."""

        def merge_counts(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
            word_ids, *counts = concat_tables(tables, 3)
            words, indices = factorize_word_ids(word_ids)
            return [
                words,
                *(np.bincount(indices, column).astype(np.int64) for column in counts),
            ]

        words, counts, successor_counts = merge_counts(
            _aggregate_packets(packets, 1, merge_counts)
        )
        backoff_weights = QuantisedValues.encode(discount * successor_counts / counts)
        with published(path) as stream:
            stream.write(
                join_sections(
                    [
                        _Vocabulary.encode(words),
                        EliasFanoSequence.encode(lengths_to_offsets(counts)),
                        backoff_weights,
                    ]
                )
            )
        return len(words)

    def __init__(self, path: str) -> None:
        words, counts, backoff_weights = split_sections(mapped(path))
        self._words = _Vocabulary(words)
        self._counts_before = EliasFanoSequence(counts)
        self._rests = QuantisedValues(backoff_weights)

    def find(self, numbers: np.ndarray) -> list[QuantisedArrays]:
        """Look up the exact count and backoff weight of each word ID."""
        indices = self._words.find(numbers)
        counts = self._counts_before.at(indices + 1) - self._counts_before.at(
            np.maximum(indices, 0)
        )
        return [factorize(counts), self._rests.at(indices, 1)]


class _Vocabulary:
    """A shard's sorted word IDs. Ranked IDs are dense and hashed IDs are sparse, so they are stored in separate sequences."""

    @staticmethod
    def encode(words: np.ndarray) -> bytes:
        return join_sections(
            [
                EliasFanoSequence.encode(words[words < HASHED_ID_OFFSET]),
                EliasFanoSequence.encode(
                    words[words >= HASHED_ID_OFFSET] - HASHED_ID_OFFSET
                ),
            ]
        )

    def __init__(self, data: np.ndarray) -> None:
        self._ranked, self._hashed = map(EliasFanoSequence, split_sections(data))

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Return the index of each word ID, or -1 if it is not in the vocabulary."""
        unique_ids, inverse = factorize_word_ids(numbers)
        ranked_indices, is_ranked = self._ranked.successor(
            unique_ids[unique_ids < HASHED_ID_OFFSET]
        )
        hashed_indices, is_hashed = self._hashed.successor(
            unique_ids[unique_ids >= HASHED_ID_OFFSET] - HASHED_ID_OFFSET
        )
        return np.where(
            np.append(is_ranked, is_hashed),
            np.append(ranked_indices, hashed_indices + self._ranked.count),
            -1,
        )[inverse]


def _aggregate_packets(
    packets: Iterable[bytes], word_columns: int, merge_fn: Callable[[list], list]
) -> list[list[np.ndarray]]:
    """Deserialise packets into tables, merging them periodically so that memory scales with distinct rows, not duplicates."""
    tables, buffered_rows = [], 0
    for packet in packets:
        tables.append(deserialize_packet(packet, word_columns))
        buffered_rows += len(tables[-1][0]) + _ROWS_PER_TABLE
        if buffered_rows >= _FOLD_ROWS:
            tables, buffered_rows = [merge_fn(tables)], 0
    return tables
