"""Word shingles, MinHash sketches and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from ticketlake.llm.words import iter_text_chunks, window_hashes, word_hashes

_VALUES_PER_PRUNING_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking two texts, and the MinHash LSH parameters that control recall.

    With the defaults, the false negative rate is about 1 in 100,000 for a pair exactly at the threshold, and less
    than 1 in 10 million at a similarity of 0.85. A pair below the threshold is never linked.
    """

    threshold: float = 0.8
    """The minimum Jaccard similarity between two texts' shingle sets."""
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    """The number of MinHash values per band. Two texts are candidates if they match on all values of any band."""
    tolerance: float = 1e-6
    """A candidate is pruned once its posterior probability of reaching the threshold falls below this value."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or not 0 <= self.tolerance < 1:
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.bands, self.band_values) < 1:
            raise ValueError("shingle_words, bands and band_values must be positive")

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes and per-text offsets. An empty or too short text yields a single shingle."""
        words, offsets = word_hashes(texts)
        width = self.shingle_words
        padded = np.insert(words, np.repeat(offsets[1:], width), 0)
        counts = np.maximum(np.diff(offsets) - width + 1, 1)
        starts = concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)
        return window_hashes(padded, width)[starts], lengths_to_offsets(counts)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash sketch, with one byte per MinHash value."""
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.band_values + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        sketches = []
        for chunk in iter_text_chunks(texts):
            shingles, offsets = self.shingles(chunk)
            shingles = shingles.astype(np.uint32)
            min_hashes = np.array(
                [
                    np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                    for multiplier in multipliers
                ],
                np.uint64,
            )
            sketches += [
                values.tobytes() for values in mix64(min_hashes.T).astype(np.uint8)
            ]
        return pa.array(sketches, pa.binary())

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches among ``num_compared`` values for a pair to remain a candidate.

        Under a uniform prior, the match probability follows Beta(m + 1, n - m + 1) after m matches out of n. Its
        mass above p equals the probability of at most m successes in n + 1 trials with success probability p.
        """
        match_prob = self.threshold + (1 - self.threshold) / 256
        posterior = 0.0
        for matches in range(num_compared):
            log_binomial = math.log(math.comb(num_compared + 1, matches))
            posterior += math.exp(
                log_binomial
                + matches * math.log(match_prob)
                + (num_compared + 1 - matches) * math.log1p(-match_prob)
            )
            if posterior >= self.tolerance:
                return matches
        return num_compared

    def promising(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs of ``sketches`` that survive pruning, comparing their values incrementally."""
        matches = np.zeros(len(left), np.int32)
        for start in range(0, sketches.shape[1], _VALUES_PER_PRUNING_STEP):
            values = np.ascontiguousarray(
                sketches[:, start : start + _VALUES_PER_PRUNING_STEP]
            )
            matches += (values.take(left, axis=0) == values.take(right, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = matches >= self.least_matches(start + values.shape[1])
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right
