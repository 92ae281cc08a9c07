"""Positions of points along a Hilbert curve, for whole arrays of points."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Curve position (long) of each point; ``points`` holds one row of integers below 2^bits each.

    Uses Skilling's transform between axes and the transposed curve index. Dimensions times
    ``bits`` must not exceed 63.
    """
    x = np.array(points.T, np.int64)
    dims = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        lower = level - 1
        for i in range(dims):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(high, lower, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def to_grid(values: np.ndarray, bits: int) -> np.ndarray:
    """Place real coordinates of about unit spread on the grid, extremes at its edges."""
    share = 0.5 + 0.5 * np.tanh(values)
    return np.minimum((share * (1 << bits)).astype(np.int64), (1 << bits) - 1)
