"""Change point detection: optimal piecewise-constant segmentation of a time series."""

from __future__ import annotations

import numpy as np


def label_segments(values: np.ndarray, penalty: int, min_length: int) -> np.ndarray:
    """Return the 0-based segment ID of each of the integer ``values`` in the minimum-cost segmentation.

    Each segment has at least ``min_length`` values and costs ``penalty`` plus the sum of absolute deviations from
    its median. Ties go to fewer segments, then to the earlier start at the first differing change point.

    The median minimizes the absolute deviation, and one of the observed values always attains that minimum. So
    instead of trying every (start, end) pair, this iterates backwards and tracks the best end for each distinct
    value as the segment level. It runs in O(length * distinct values), so long runs of empty days stay cheap.
    """
    length, levels = len(values), np.unique(values)
    if length < 2 * min_length:
        return np.zeros(length, np.int64)
    # Scale the costs so that the segment count can be added as a tie-breaker.
    scale = length // min_length + 1
    suffix_cost = np.zeros(length + 1, np.int64)
    next_start = np.full(length, length)
    best_cost = np.zeros_like(levels)
    best_end = np.full(len(levels), length)
    deviations_from_start = np.zeros_like(levels)
    deviations_from_end = np.zeros_like(levels)
    for start in reversed(range(length)):
        deviations_from_start += np.abs(levels - values[start]) * scale
        if (end := start + min_length) < length:
            deviations_from_end += np.abs(levels - values[end]) * scale
        if end <= length - min_length:
            candidate_cost = suffix_cost[end] - deviations_from_end
            best_end[candidate_cost <= best_cost] = end
            best_cost = np.minimum(best_cost, candidate_cost)
        costs = deviations_from_start + best_cost
        min_cost = costs.min()
        suffix_cost[start], next_start[start] = (
            min_cost + penalty * scale + 1,
            best_end[costs == min_cost].min(),
        )

    is_change_point = np.zeros(length, np.int64)
    start = next_start[0]
    while start < length:
        is_change_point[start], start = 1, next_start[start]
    return is_change_point.cumsum()
