"""The Hilbert curve in any number of dimensions (Skilling, "Programming the Hilbert Curve")."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int = 8) -> np.ndarray:
    """Return the Hilbert index of each row of ``coordinates``.

    Coordinates must be below ``2 ** bits``, which can be at most 256. Each key is a row of bytes
    in big-endian order. Cells with consecutive keys are adjacent in the grid.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            # The curve is reflected in the upper half of an axis and rotated in the lower half.
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= swap_mask | invert_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T.copy()
