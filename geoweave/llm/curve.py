"""Hilbert curve keys of points in a few dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``.

    ``cells`` holds unsigned coordinates below ``2 ** bits``, one column per
    dimension; ``bits`` times the number of dimensions may be 63 at most, so
    that keys are non-negative 64-bit integers. Follows Skilling,
    "Programming the Hilbert curve" (2004): undo the excess rotations from the
    top bit down, Gray-encode, and interleave the bits.
    """
    n, dims = cells.shape
    if bits * dims > 63:
        raise ValueError("the key must fit in 63 bits")
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        q = one << np.uint64(b)
        low = q - one
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros(n, np.uint64)
    for b in range(bits - 1, 0, -1):
        q = one << np.uint64(b)
        turn ^= np.where((x[dims - 1] & q) != 0, q - one, np.uint64(0))
    x ^= turn
    key = np.zeros(n, np.uint64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << one) | ((x[i] >> np.uint64(b)) & one)
    return key.astype(np.int64)
