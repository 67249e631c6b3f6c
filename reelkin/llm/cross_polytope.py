"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., NIPS 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROUNDS_PER_ROTATION = 3
# Low dimensions allow few distinct rotations, so vectors are padded to at least this many dimensions.
_MIN_AXES = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dimension, num_vectors = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, num_vectors) * dimension**-0.5


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Locality-sensitive hashing into ``tables`` hash tables of ``2 ** bits`` buckets each.

    Each hash function applies a pseudo-random rotation to a vector and returns the nearest signed axis.
    A bucket id concatenates enough hashes to fill ``bits``; the last hash may use fewer axes.
    """

    dimension: int
    tables: int
    bits: int
    seed: int = 0

    def _rotated(self, columns: np.ndarray, table: int, hash_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, hash_index])
        for signs in rng.choice(
            np.float32([-1, 1]), (_ROUNDS_PER_ROTATION, len(columns), 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns

    def _probe_table(self, columns: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the top ``probes`` buckets by summed axis projection. Pruning after each hash is lossless."""
        num_vectors = columns.shape[1]
        bits_per_hash = len(columns).bit_length()
        buckets = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for hash_index, bit_offset in enumerate(range(0, self.bits, bits_per_hash)):
            bits = min(self.bits - bit_offset, bits_per_hash)
            projected = self._rotated(columns, table, hash_index)[: 1 << bits - 1].T
            scores = (
                scores[:, :, None] + np.hstack([projected, -projected])[:, None, :]
            ).reshape(num_vectors, -1)
            top_indices = (
                scores.argmax(1, keepdims=True)
                if probes == 1
                else np.argsort(-scores, 1, "stable")[:, :probes]
            )
            buckets = (
                np.take_along_axis(buckets, top_indices >> bits, 1) << bits
                | top_indices & (1 << bits) - 1
            )
            scores = np.take_along_axis(scores, top_indices, 1)
        return buckets

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top ``probes`` bucket ids per vector and table, best first. The high bits hold the table index."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        columns = np.zeros(
            (max(1 << (self.dimension - 1).bit_length(), _MIN_AXES), len(vectors)),
            np.float32,
        )
        columns[: self.dimension] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return np.stack(
            [self._probe_table(columns, table, probes) for table in range(self.tables)],
            axis=1,
        )
