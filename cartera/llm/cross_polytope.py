"""Multiprobe cross-polytope LSH for cosine similarity.

Each vector is rotated and hashed to the nearest signed axis. A random rotation is approximated by
three passes of random sign flips and a fast Hadamard transform. See Andoni, Indyk, Laarhoven,
Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance" (2015).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from cartera.llm.arrays import mix64

_HADAMARD_PASSES = 3
# Below this dimension, three passes are a poor approximation of a random rotation.
_MIN_DIMENSION = 64
_CALIBRATION_PAIRS = 4000
# Bucket ids store the table index above this many bits, so earlier tables have lower ids.
_CELL_BITS = 48


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in O(n log n) time."""
    size = len(columns)
    result = np.array(columns, order="C")
    for level in range(1, size.bit_length()):
        halves = result.reshape(size >> level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result / math.sqrt(size)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index with ``tables`` hash tables of ``2 ** bits`` buckets each.

    Vectors are zero-padded to ``width``, a power of two, and assigned to ``probes`` buckets per
    table.
    """

    width: int
    bits: int
    probes: int
    tables: int = 1

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_buckets: float,
        probes: int,
        cosine: float,
        miss_probability: float,
    ) -> "CrossPolytopeIndex":
        """Create an index with enough tables to meet ``miss_probability`` for pairs at ``cosine``.

        A pair's collision probability in one table depends only on its angle, so it is estimated
        from random pairs at that angle rather than from the data.
        """
        width = 1 << (max(dimensions, _MIN_DIMENSION) - 1).bit_length()
        index = cls(
            width,
            max(width.bit_length(), math.ceil(math.log2(max(num_buckets, 1)))),
            probes,
        )
        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _CALIBRATION_PAIRS, width)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * np.sum(left * orthogonal, axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = (
            index.buckets(left)[:, 0, :, None] == index.buckets(right)[:, 0, None, :]
        )
        miss_rate = (np.count_nonzero(~collisions.any(axis=(1, 2))) + 1) / (
            _CALIBRATION_PAIRS + 2
        )
        return replace(
            index, tables=math.ceil(math.log(miss_probability) / math.log(miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        columns = vectors.T.astype(np.float32)
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find each vector's closest buckets in one table by beam search over its polytopes."""
        num_vectors = columns.shape[1]
        bits_per_polytope = self.width.bit_length()
        cells = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for bit_offset in range(0, self.bits, bits_per_polytope):
            # The last polytope may use a subset of the axes to match the target bucket count.
            bits = min(bits_per_polytope, self.bits - bit_offset)
            rotated = self._rotate(columns, table * _CELL_BITS + bit_offset)[
                : 2 ** (bits - 1)
            ].T
            projections = np.concatenate([rotated, -rotated], axis=1)
            axes, projections = self._best(
                np.broadcast_to(np.arange(2**bits), projections.shape), projections
            )
            cells, scores = self._best(
                (cells[:, :, None] << bits | axes[:, None, :]).reshape(num_vectors, -1),
                (scores[:, :, None] + projections[:, None, :]).reshape(num_vectors, -1),
            )
        return table << _CELL_BITS | cells

    def _best(
        self, candidates: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_indices = np.argsort(-scores, axis=1)[:, : self.probes]
        return np.take_along_axis(candidates, top_indices, 1), np.take_along_axis(
            scores, top_indices, 1
        )

    def _rotate(self, columns: np.ndarray, seed: int) -> np.ndarray:
        num_signs = _HADAMARD_PASSES * self.width
        sign_bits = mix64(np.arange(num_signs) + seed * num_signs + 1) >> 63
        for signs in (1 - 2 * sign_bits.astype(np.float32)).reshape(
            _HADAMARD_PASSES, -1, 1
        ):
            columns = hadamard_transform(columns * signs)
        return columns
