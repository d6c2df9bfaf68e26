"""Hilbert curve indexing (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below 2**bits (63 key bits at most)."""
    axes = cells.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    key = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis >> bit) & 1
    # The interleaved bits are the Gray code of the index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        key ^= key >> shift
    return key
