"""Multi-index hashing over b-bit MinHash signatures to find all pairs within a Hamming distance.

Signatures are split into chunks. By the pigeonhole principle, two signatures that differ in fewer
than ``chunks * (errors + 1)`` symbols have a chunk with at most ``errors`` mismatches. Each chunk
is indexed once per combination of ``errors`` masked symbols, so such a pair always shares a key.
See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012), and
Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np

from cartera.llm.arrays import mix64, generate_odd_multipliers
from cartera.llm.minhash import min_hashes

_SYMBOL_BITS = 8
# The low bits of a key store its slot index, which identifies the chunk and the masked symbols.
_SLOT_BITS = 12
# Search radius as a multiple of the expected Hamming distance at the similarity threshold.
_RADIUS_MARGIN = 5 / 3
_SHORTEST_CHUNK, _LONGEST_CHUNK = 3, 16


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks * chunk_symbols`` symbols, each an 8-bit MinHash."""

    chunks: int
    chunk_symbols: int
    errors: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 <= self.errors < self.chunk_symbols
            or not 0 < self.slots <= 2**_SLOT_BITS
        ):
            raise ValueError(f"{self} has no usable keys, or too many")

    @classmethod
    def for_similarity(cls, similarity: float, miss_probability: float) -> "MultiIndex":
        """Create the index with the fewest chunks that meets ``miss_probability`` at ``similarity``."""
        if not 0.5 <= similarity <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "similarity must be from 0.5 to 1, and a probability between 0 and 1"
            )
        max_mismatch_rate = max(_RADIUS_MARGIN * (1 - similarity), 2 / _LONGEST_CHUNK)
        chunk_symbols = max(round(2 / max_mismatch_rate), _SHORTEST_CHUNK)
        indexes = (cls(num_chunks, chunk_symbols) for num_chunks in count(1))
        return next(
            index for index in indexes if index.misses(similarity) <= miss_probability
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def slots(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.errors)

    def misses(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity falls outside the radius."""
        mismatch_probability = (1 - similarity) * (1 - 2**-_SYMBOL_BITS)
        distance_pmf = np.polynomial.polynomial.polypow(
            [1 - mismatch_probability, mismatch_probability], self.symbols
        )
        return float(distance_pmf[self.radius + 1 :].sum())

    def signatures(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return mix64(min_hashes(elements, offsets, self.symbols)).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of ``slots`` index keys per signature."""
        chunks = signatures.reshape(-1, self.chunks, self.chunk_symbols).astype(
            np.uint64
        )
        weights = (
            self._compared() * generate_odd_multipliers(self.chunk_symbols)[:, None]
        )
        hashes = mix64((chunks @ weights).reshape(-1, self.slots))
        return (hashes << _SLOT_BITS).astype(np.int64) | np.arange(self.slots)

    def first_meeting(
        self, left: np.ndarray, right: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs within the radius whose first shared key is the given key.

        A pair collides on every key it shares, so keeping only the first collision deduplicates it.
        """
        mismatches = left != right
        is_match = np.count_nonzero(mismatches, axis=1) <= self.radius
        slot_mismatches = (
            mismatches[is_match].reshape(-1, self.chunks, self.chunk_symbols)
            @ self._compared()
        )
        is_match[is_match] = (
            slot_mismatches.reshape(-1, self.slots).argmin(axis=1)
            == keys[is_match] % 2**_SLOT_BITS
        )
        return is_match

    def _compared(self) -> np.ndarray:
        """Return whether each chunk position (row) is compared under each mask (column)."""
        positions = range(self.chunk_symbols)
        masks = list(combinations(positions, self.errors))
        return np.array(
            [[position not in mask for mask in masks] for position in positions]
        )
