"""Find the overlaps and aligned groups of two tokenizations of the same bytes, using merge-path partitioning.

Merging the ascending token end offsets of A and B traces a path through a grid, one step per offset. A binary search
along a diagonal of that grid locates the path after any number of steps, so the merge splits into independent
*pieces* of equal work, regardless of token or text lengths. All pieces advance in lockstep, as the lanes of one
vectorized operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 32


class Overlaps(NamedTuple):
    """The indices of all token pairs that share a byte (links), and each group's token offsets on both sides."""

    link_a: np.ndarray
    link_b: np.ndarray
    group_offsets_a: np.ndarray
    group_offsets_b: np.ndarray


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count A's offsets among the first ``d`` merged offsets. On a tie, A's comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        a_comes_first = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active] = np.where(a_comes_first, middle + 1, low[active])
        high[active] = np.where(a_comes_first, high[active], middle)
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, piece_steps: int = PIECE_STEPS
) -> Overlaps:
    """Align two strictly ascending arrays of positive token end offsets that have the same final offset.

    The result does not depend on ``piece_steps``.
    """
    if not len(a_ends):
        return Overlaps(*(np.zeros(size, np.int64) for size in (0, 0, 1, 1)))
    diagonals = np.arange(0, len(a_ends) + len(b_ends), piece_steps)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Pad with the final offset so the last piece's extra steps are no-ops. Index -1 holds the start offset, 0.
    a_ends, b_ends = np.concatenate(
        [a_ends, np.full(piece_steps, a_ends[-1]), [0]]
    ), np.append(b_ends, [a_ends[-1], 0])
    prev_end = np.maximum(a_ends[a - 1], b_ends[b - 1])

    a_indices, b_indices = np.empty((2, piece_steps, len(diagonals)), np.int32)
    is_link, is_group_end = np.empty((2, piece_steps, len(diagonals)), bool)
    for step in range(piece_steps):
        a_end, b_end = a_ends.take(a), b_ends.take(b)
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        # The second step of a tie covers no bytes, even when it falls in the next piece.
        a_indices[step], b_indices[step], is_link[step], is_group_end[step] = (
            a,
            b,
            end > prev_end,
            a_end == b_end,
        )
        a = a + advance_a
        b = b + ~advance_a
        prev_end = end

    link_steps = np.flatnonzero(is_link.T)
    return _stitch_pieces(
        *(
            lanes.T.ravel().take(link_steps)
            for lanes in (a_indices, b_indices, is_group_end)
        )
    )


def _stitch_pieces(
    link_a: np.ndarray, link_b: np.ndarray, is_group_end: np.ndarray
) -> Overlaps:
    """Derive group offsets from the pieces' concatenated links. A group can continue across piece boundaries."""
    last_links = np.flatnonzero(is_group_end)
    return Overlaps(
        link_a,
        link_b,
        *(np.append(0, side.take(last_links) + 1) for side in (link_a, link_b)),
    )
