"""Vectorized MinHash signatures for batches of sets."""

import numpy as np

from cartera.llm.arrays import generate_odd_multipliers


def min_hashes(hashes: np.ndarray, offsets: np.ndarray, num_perm: int) -> np.ndarray:
    """Return a ``num_perm``-value signature for each set ``hashes[offsets[s]:offsets[s + 1]]``.

    The inputs must be well-mixed 64-bit hashes. Two signatures agree in a column with probability
    equal to the Jaccard similarity of their sets. An empty set has an all-zero signature.
    """
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    hashes32 = (hashes >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(hashes32)
    minima = np.empty((num_perm, len(starts)), dtype=np.uint32)
    for row, multiplier in zip(
        minima, generate_odd_multipliers(num_perm).astype(np.uint32)
    ):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(non_empty), num_perm), dtype=np.uint32)
    signatures[non_empty] = minima.T
    return signatures
