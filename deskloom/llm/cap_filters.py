"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. A product
code has one small codebook per block of coordinates, and its directions are the Cartesian product of
those codebooks. One code can therefore represent millions of filters, and those that a vector passes
can be enumerated without evaluating the rest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from deskloom.llm.batches import lengths_to_offsets
from deskloom.llm.vectors import l2_normalize

# Average number of filters a vector passes per code. Kept low because filters within a code overlap.
FILTERS_PER_CODE = 0.25
# Average number of vectors that pass a filter by chance. Wider caps require fewer filters per vector.
RANDOM_COLLISION_LOAD = 128

_MAX_CODEBOOK_WORDS = 128
_MIN_CODEBOOK_WORDS = 8
_MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS = 8000
_MIN_TRIAL_COLLISIONS = 30
# Codes beyond this limit reuse codebooks with permuted coordinates to limit memory use.
_MAX_DISTINCT_CODEBOOKS = 256
_DECODE_BATCH_SIZE = 2048


class ProductCode(NamedTuple):
    """`coordinates` (blocks, width) assigns coordinates to blocks. `codebooks` has shape (blocks, width, words)."""

    coordinates: np.ndarray
    codebooks: np.ndarray

    def block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the inner product of each vector block with each codeword, with shape (blocks, vectors, words)."""
        return np.stack(
            [
                unit_vectors.take(block, axis=1) @ codebook
                for block, codebook in zip(*self)
            ]
        )

    def decode(
        self, unit_vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all matches at `threshold`, ordered by row.

        Codewords are chosen block by block. A prefix is pruned once the best codewords of the remaining
        blocks cannot reach the threshold, so every remaining prefix leads to a matching filter.
        """
        scores = self.block_scores(unit_vectors)
        max_scores = scores.max(axis=2)
        margin = max_scores.sum(axis=0) - threshold
        (passing_rows,) = np.nonzero(margin >= 0)
        margin = margin[passing_rows]
        rows, filters, slack = (
            np.arange(len(passing_rows)),
            np.zeros(len(passing_rows), np.int64),
            margin,
        )
        for loss in max_scores[:, passing_rows, None] - scores[:, passing_rows]:
            candidate_rows, codewords = np.divmod(
                np.flatnonzero(loss <= margin[:, None]), loss.shape[1]
            )
            counts = np.bincount(candidate_rows, minlength=len(passing_rows))
            parent = np.repeat(np.arange(len(rows)), counts[rows])
            child_index = (
                np.arange(len(parent)) - lengths_to_offsets(counts[rows])[parent]
            )
            rows = rows[parent]
            codeword = codewords[lengths_to_offsets(counts)[rows] + child_index]
            filters, slack = (
                filters[parent] * loss.shape[1] + codeword,
                slack[parent] - loss[rows, codeword],
            )
            rows, filters, slack = [
                values[slack >= 0] for values in (rows, filters, slack)
            ]
        return passing_rows[rows], filters


class CapFilters(NamedTuple):
    """Product codes sharing a random `rotation`, which also projects vectors up to meet the minimum block width."""

    rotation: np.ndarray
    codes: list[ProductCode]
    height: float

    def passed_by(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of the matches across all codes, ordered by row."""
        matches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(unit_vectors), _DECODE_BATCH_SIZE):
            rotated = (
                unit_vectors[start : start + _DECODE_BATCH_SIZE].astype(np.float32)
                @ self.rotation
            )
            for code_index, code in enumerate(self.codes):
                rows, filters = code.decode(rotated, self.height)
                matches.append(
                    np.stack([start + rows, filters * len(self.codes) + code_index])
                )
        rows, filters = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]


def random_code(
    blocks: int, width: int, words: int, random: np.random.Generator
) -> ProductCode:
    codebooks = l2_normalize(
        random.standard_normal((blocks, words, width), np.float32)
    ) / math.sqrt(blocks)
    return ProductCode(
        random.permutation(blocks * width).reshape(blocks, width),
        codebooks.transpose(0, 2, 1),
    )


def design_filters(
    dim: int,
    num_vectors: int,
    cosine: float,
    recall: float,
    seed: int,
    collision_load: float = RANDOM_COLLISION_LOAD,
) -> CapFilters:
    """Build enough codes for a pair with similarity `cosine` to share a filter with probability `recall`.

    The number of directions scales with `num_vectors` to keep about `collision_load` random matches per filter.
    The rotation is random, so simulated pairs are representative of any real pair at the same angle.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must be in (0, 1] and the recall in (0, 1)")
    rng = np.random.default_rng(seed)
    num_directions = max(num_vectors, 1) * FILTERS_PER_CODE / collision_load
    blocks = max(math.ceil(math.log(num_directions, _MAX_CODEBOOK_WORDS)), 2)
    words = max(math.ceil(num_directions ** (1 / blocks)), _MIN_CODEBOOK_WORDS)
    width = max(math.ceil(dim / blocks), _MIN_BLOCK_WIDTH)

    left, right = _generate_trial_pairs(blocks * width, cosine, rng)
    trial_code = random_code(blocks, width, words, rng)
    threshold = float(
        np.quantile(trial_code.block_scores(left).max(axis=2).sum(axis=0), 0.95)
    )
    while len(trial_code.decode(left, threshold)[0]) < FILTERS_PER_CODE * _TRIAL_PAIRS:
        threshold *= 0.995
    collisions = _count_colliding_pairs(trial_code, threshold, left, right)
    trials = _TRIAL_PAIRS
    while collisions < _MIN_TRIAL_COLLISIONS:
        collisions += _count_colliding_pairs(
            trial_code, threshold, *_generate_trial_pairs(blocks * width, cosine, rng)
        )
        trials += _TRIAL_PAIRS
    # Use a conservative estimate, two standard errors below the observed collision rate.
    collision_prob = (collisions - 2 * math.sqrt(collisions)) / trials
    num_codes = math.ceil(math.log(1 - recall, 1 - collision_prob))
    codes = [
        random_code(blocks, width, words, rng)
        for _ in range(min(num_codes, _MAX_DISTINCT_CODEBOOKS))
    ]
    for code_index in range(len(codes), num_codes):
        coordinates = rng.permutation(blocks * width).reshape(blocks, width)
        codes.append(
            ProductCode(
                coordinates, codes[code_index % _MAX_DISTINCT_CODEBOOKS].codebooks
            )
        )
    rotation, _ = np.linalg.qr(rng.standard_normal((blocks * width, dim)))
    return CapFilters(rotation.T.astype(np.float32), codes, threshold)


def _generate_trial_pairs(
    dim: int, cosine: float, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    left, noise = l2_normalize(
        random.standard_normal((2, _TRIAL_PAIRS, dim), np.float32)
    )
    orthogonal = l2_normalize(noise - left * (left * noise).sum(axis=1, keepdims=True))
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal


def _count_colliding_pairs(
    code: ProductCode, threshold: float, left: np.ndarray, right: np.ndarray
) -> int:
    matches = [
        set(zip(*(values.tolist() for values in code.decode(side, threshold))))
        for side in (left, right)
    ]
    return len({row for row, _ in matches[0] & matches[1]})
