"""Cuts sequences of numbers where their level changes."""

from __future__ import annotations

import numpy as np


def cheapest_cuts(values: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """For every row's sequence and place in it, where the segment that starts there would best end.

    ``values`` holds a sequence per row in whole numbers, filled up to equal width; ``lengths`` their true
    lengths. The cost of a way to cut a sequence is each value's squared distance from its segment's mean, summed,
    plus ``penalty`` per segment. All ways are weighed, from the last value back: the best cuts of what is left
    do not depend on how one got there. Of equally cheap ends the latest counts.
    """
    rows, width = values.shape
    # Sums of whole numbers are exact; taking off each row's first value keeps their squares small.
    centred = values - values[:, :1]
    sums, squares = (np.concatenate([np.zeros((rows, 1), np.int64), np.cumsum(x, 1)], 1) for x in (centred, centred * centred))
    best, end = np.zeros((rows, width + 1)), np.zeros((rows, width), np.int64)
    reach = np.arange(width + 1)[None, :] <= lengths[:, None]
    for i in range(width - 1, -1, -1):
        n = np.arange(1, width - i + 1)
        total, square = sums[:, i + 1 :] - sums[:, i : i + 1], squares[:, i + 1 :] - squares[:, i : i + 1]
        cost = np.where(reach[:, i + 1 :], (n * square - total * total) / n + penalty + best[:, i + 1 :], np.inf)
        low = cost.min(1)
        inside = np.isfinite(low)
        level = cost <= (low + 1e-9 * np.abs(low) + 1e-6)[:, None]  # equal but for rounding
        end[:, i] = width - np.argmax(level[:, ::-1], 1)
        best[:, i] = np.where(inside, low, 0)
    return end
