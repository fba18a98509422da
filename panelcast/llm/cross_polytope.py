"""Multiprobe cross-polytope locality-sensitive hashing of unit vectors (Andoni et al., 2015).

Three rounds of random sign flips and fast Hadamard transforms approximate a random rotation, after
which a vector is hashed to its nearest signed axis. Each bucket id combines several such hashes.
"""

from typing import NamedTuple

import numpy as np

_ROTATION_ROUNDS = 3


class CrossPolytopeLsh(NamedTuple):
    """Parameters for a set of cross-polytope LSH tables.

    ``signs`` is indexed by round, table, hash and coordinate. ``n_axes`` holds the number of axes
    used by each hash in a table.
    """

    signs: np.ndarray
    n_axes: tuple[int, ...]

    @property
    def n_tables(self) -> int:
        return self.signs.shape[1]

    @property
    def width(self) -> int:
        """The power-of-two dimension to which vectors must be padded."""
        return self.signs.shape[-1]

    @property
    def n_buckets(self) -> int:
        """The number of buckets in one table."""
        return int(np.prod([2 * count for count in self.n_axes]))

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets for each vector and table, nearest first."""
        rotated = vectors[:, None, None, :]
        for signs in self.signs:
            rotated = hadamard(rotated * signs)
        scores = np.zeros((len(vectors), self.n_tables, 1))
        buckets = np.zeros(scores.shape, np.int64)
        for hash_index, n_axes in enumerate(self.n_axes):
            projections = rotated[:, :, hash_index, None, :n_axes]
            candidate_scores = scores[..., None] + np.concatenate(
                [projections, -projections], axis=-1
            )
            candidate_scores = candidate_scores.reshape(len(vectors), self.n_tables, -1)
            top_indices = _top_k_indices(candidate_scores, n_probes)
            prev_probe, axis = np.divmod(top_indices, 2 * n_axes)
            scores = np.take_along_axis(candidate_scores, top_indices, -1)
            buckets = np.take_along_axis(buckets, prev_probe, -1) * 2 * n_axes + axis
        return buckets


def generate_hash_tables(
    n_dimensions: int, n_bits: int, n_tables: int, seed: int
) -> CrossPolytopeLsh:
    """Generate random tables of ``2 ** n_bits`` buckets, or one full cross-polytope if larger."""
    width = 1 << max(n_dimensions - 1, 1).bit_length()
    n_full_hashes, remaining_bits = divmod(
        max(n_bits, width.bit_length()), width.bit_length()
    )
    n_axes = (width,) * n_full_hashes + (
        (1 << remaining_bits - 1,) if remaining_bits else ()
    )
    shape = (_ROTATION_ROUNDS, n_tables, len(n_axes), width)
    return CrossPolytopeLsh(
        np.random.default_rng(seed).choice([-1.0, 1.0], shape), n_axes
    )


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the last axis.

    The length of that axis must be a power of two.
    """
    width = values.shape[-1]
    for _ in range(width.bit_length() - 1):
        even, odd = values[..., 0::2], values[..., 1::2]
        values = np.concatenate([even + odd, even - odd], axis=-1)
    return values / np.sqrt(width)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=-1, keepdims=True)
    return np.argsort(-values, axis=-1, kind="stable")[..., :k]
