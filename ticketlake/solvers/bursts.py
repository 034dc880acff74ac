"""Burst detection: optimal labelling of each day in a time series as normal or burst."""

from __future__ import annotations

import numpy as np

# Floating-point tolerance below which sums of logarithms are treated as equal.
_TOLERANCE = 1e-9


def label_bursts(gains: np.ndarray, penalty: float) -> np.ndarray:
    """Return the 1-based burst ID of each day, or 0 for normal days.

    Maximizes the total gain of the burst days minus ``penalty`` per burst. Ties go to the labelling that is normal on
    the first day where they differ.
    """
    # A day's advantage is the net gain of the burst state from that day on. Later days add at most one penalty to it.
    advantages = np.empty(len(gains))
    future_advantage = 0.0
    for day in reversed(range(len(gains))):
        advantages[day] = gains[day] + future_advantage
        future_advantage = min(max(advantages[day], 0.0), penalty)

    burst_ids = np.zeros(len(gains), np.int64)
    num_bursts = 0
    was_bursting = False
    for day, advantage in enumerate(advantages.tolist()):
        is_bursting = advantage > (0.0 if was_bursting else penalty) + _TOLERANCE
        num_bursts += is_bursting and not was_bursting
        burst_ids[day], was_bursting = num_bursts * is_bursting, is_bursting
    return burst_ids
