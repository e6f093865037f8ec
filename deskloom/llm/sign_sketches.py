"""Sign sketches: compact bit signatures that estimate the angle between vectors (Charikar, STOC 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit with
probability angle / pi, independently of the other bits and regardless of their dimension.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

MIN_WORDS, MAX_WORDS = 4, 16

# Fraction of bits that differ between two unrelated vectors that pass the same filter.
_UNRELATED_BIT_FLIP_RATE = 0.4
# Minimum gap between that rate and a similar pair's, after multiplying by the square root of the bit count.
_SEPARATION = 3.9


class SignSketches(NamedTuple):
    """Hyperplane `normals` (dimensions x bits) and the Hamming `radius` within which two sketches match."""

    normals: np.ndarray
    radius: int

    def of(self, units: np.ndarray) -> np.ndarray:
        """Return the sketch of each row, packed into 64-bit words."""
        return np.packbits(units @ self.normals > 0, axis=1).view(np.int64)


def design_sketches(
    dimensions: int, cosine: float, recall: float, seed: int
) -> SignSketches:
    """Choose hyperplanes and the smallest Hamming radius that matches a pair at `cosine` with probability `recall`.

    Wider angles need more words to distinguish such a pair from unrelated vectors.
    """
    flip_prob = math.acos(cosine) / math.pi
    sizes = range(64 * MIN_WORDS, 64 * MAX_WORDS + 1, 64)
    num_bits = next(
        (
            size
            for size in sizes
            if (_UNRELATED_BIT_FLIP_RATE - flip_prob) * math.sqrt(size) >= _SEPARATION
        ),
        sizes[-1],
    )
    normals = np.random.default_rng([seed, num_bits]).standard_normal(
        (dimensions, num_bits)
    )
    return SignSketches(
        normals, int(hamming_radii_for_angles(np.arccos([cosine]), num_bits, recall)[0])
    )


def hamming_radii_for_angles(
    angles: np.ndarray, num_bits: int, recall: float
) -> np.ndarray:
    """Return the smallest Hamming radius that matches a pair at each angle with probability `recall`."""
    distances = np.arange(num_bits)
    flip_prob = angles[:, None] / math.pi
    binom_coeffs = np.array(
        [math.comb(num_bits, count) for count in range(num_bits)], np.float64
    )
    return (
        np.cumsum(
            binom_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (num_bits - distances),
            axis=1,
        )
        < recall
    ).sum(axis=1)


def find_near_pairs(
    sketches: np.ndarray, radius: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of row indices within Hamming distance `radius`, which may be given per pair."""
    words = np.ascontiguousarray(sketches.T).view(np.uint64)
    distances = np.bitwise_count(words[:, :, None] ^ words[:, None]).sum(
        axis=0, dtype=np.int16
    )
    a, b = np.divmod(np.flatnonzero(distances <= radius), len(sketches))
    return a[a < b], b[a < b]
