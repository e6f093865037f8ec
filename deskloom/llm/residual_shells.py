"""Remove the dominant directions from embeddings without losing any similar pair.

Text embeddings share a few dominant directions, so unrelated vectors fall into the same spherical caps.
Projecting those axes out of a unit vector leaves a roughly isotropic residual. If its norm is r, the
residual of every vector within an angle a lies within asin(sin(a) / r) of it: that vector's ray passes
within a distance of sin(a), and projection never increases distances.

Vectors are therefore grouped into shells by residual norm, and each pair is searched for in the shell of
its larger residual, using that shell's angle threshold. Pairs of two small residuals are handled by the
core, which compares the full vectors. The axes and shells only affect cost; any choice covers every pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskloom.llm.batches import lengths_to_offsets
from deskloom.llm.vectors import (
    normalize_and_pad,
    squared_norms,
    l2_normalize,
    valid_vectors_by_dimension,
)

MAX_AXES = 64
# Below this cosine, spherical caps can barely distinguish similar residuals from unrelated ones.
MIN_RESIDUAL_COSINE = 0.5

# An axis's share of the squared norm must exceed twice that of an average direction by this much.
_MIN_ANISOTROPY = 0.01
# Axes after the first must leave a mean squared residual of at least this multiple of the core's squared radius.
_CORE_MARGIN = 1.5
# Each shell reduces the number of remaining non-core vectors by this factor.
_THINNING_FACTOR = 16
_LENGTH_STEPS = 512
# A vector's tilt is its angle to the dominant subspace, quantized into this many bins from 0 to pi / 2.
_NUM_TILT_BINS = 128
_TILT_BIN_WIDTH = math.pi / 2 / _NUM_TILT_BINS


class ResidualShell(NamedTuple):
    """About `rows` vectors with residual norms in [`least`, `below`), searched at the threshold `cosine`."""

    least: float
    below: float
    rows: int
    cosine: float


class DominantSubspace(NamedTuple):
    """Orthonormal `axes` (dimensions x axes) and `shells` ordered outermost first. The last shell is the core."""

    axes: np.ndarray
    shells: list[ResidualShell]

    def split(
        self, units: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each shell's row indices into `units`, the unit vectors to compare, and their tilt bins."""
        residuals = compute_residuals(units, self.axes)
        norms = np.sqrt(squared_norms(residuals))
        tilts = np.searchsorted(
            np.sin(np.arange(1, _NUM_TILT_BINS) * _TILT_BIN_WIDTH), norms
        ).astype(np.int8)
        for shell_num, shell in enumerate(self.shells, start=1):
            idx = np.flatnonzero((norms >= shell.least) & (norms < shell.below))
            yield idx, (
                units[idx]
                if shell_num == len(self.shells)
                else l2_normalize(residuals[idx])
            ), tilts[idx]


def compute_residuals(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return units - units @ axes @ axes.T


def max_residual_angles(cosine: float) -> np.ndarray:
    """Return a similar pair's maximum residual angle for each pair of tilt bins, using the law of haversines."""
    tilts = np.arange(_NUM_TILT_BINS) * _TILT_BIN_WIDTH
    min_tilt_diff = np.maximum(abs(tilts[:, None] - tilts) - _TILT_BIN_WIDTH, 0)
    slack = (np.cos(min_tilt_diff) - cosine) / 2
    norm_products = np.outer(np.sin(tilts), np.sin(tilts))
    return 2 * np.arcsin(
        np.sqrt(
            np.divide(
                slack, norm_products, out=np.ones_like(slack), where=norm_products > 0
            ).clip(0, 1)
        )
    )


def fit_dominant_subspaces(
    df: DataFrame,
    dimension_classes: list[tuple[int, int]],
    cosine: float,
    row_threshold: int,
    seed: int,
) -> dict[int, DominantSubspace]:
    """Fit the dominant subspace of `embedding` per dimension class, keyed by the dimension's bit length.

    `dimension_classes` gives the maximum dimension and row count of each class. A class with at most
    `row_threshold` rows, or with no dominant axes, has only a core shell. Scans the data once, and a
    second time if any class has dominant axes; only partial sums are shuffled.
    """
    subspaces = {
        max_dim.bit_length(): DominantSubspace(
            np.empty((max_dim, 0)), [ResidualShell(0, math.inf, count, cosine)]
        )
        for max_dim, count in dimension_classes
    }
    rng = np.random.default_rng([seed, MAX_AXES])
    probes = {
        max_dim.bit_length(): np.linalg.qr(rng.standard_normal((max_dim, MAX_AXES))).Q
        for max_dim, count in sorted(dimension_classes)
        if count > row_threshold
    }
    moments = _sum_stats_by_class(
        df,
        probes,
        lambda units, probe: np.append(units.T @ (units @ probe), len(units)),
    )
    class_axes = {
        bits: estimate_principal_axes(sums[:-1] / sums[-1], probes[bits], cosine)
        for bits, sums in moments.items()
    }
    dominant_axes = {bits: axes for bits, axes in class_axes.items() if axes.size}
    for bits, counts in _sum_stats_by_class(df, dominant_axes, length_counts).items():
        subspaces[bits] = DominantSubspace(
            dominant_axes[bits], build_shells(counts.astype(np.int64), cosine)
        )
    return subspaces


def estimate_principal_axes(
    sketch: np.ndarray, probe: np.ndarray, cosine: float
) -> np.ndarray:
    """Estimate the second-moment matrix's principal axes from its product with `probe` (Nystrom approximation)."""
    sketch = sketch.reshape(probe.shape)
    eigvals, eigvecs = np.linalg.eigh(probe.T @ sketch)
    is_positive = eigvals > 1e-9
    axes, singular_values, _ = np.linalg.svd(
        sketch @ eigvecs[:, is_positive] / np.sqrt(eigvals[is_positive]),
        full_matrices=False,
    )
    explained_ratios = singular_values**2
    has_enough_residual = (
        1 - np.cumsum(explained_ratios)
        >= _CORE_MARGIN * _core_residual_norm(cosine) ** 2
    )
    has_enough_residual[:1] = True
    return axes[
        :, has_enough_residual & (explained_ratios > 2 / len(probe) + _MIN_ANISOTROPY)
    ]


def length_counts(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return a histogram of residual norms, with equal-width bins from 0 to 1."""
    scaled_norms = (
        np.sqrt(squared_norms(compute_residuals(units, axes))) * _LENGTH_STEPS
    )
    return np.bincount(
        np.minimum(scaled_norms.astype(np.int64), _LENGTH_STEPS - 1),
        minlength=_LENGTH_STEPS,
    )


def build_shells(counts: np.ndarray, cosine: float) -> list[ResidualShell]:
    """Build progressively smaller shells from `length_counts`, so that costly wide angles apply to few vectors."""
    cum_counts = lengths_to_offsets(counts)
    angle = math.acos(cosine)
    core_count = cum_counts[
        min(math.floor(_core_residual_norm(cosine) * _LENGTH_STEPS) + 1, _LENGTH_STEPS)
    ]
    shells = []
    upper_bound = math.inf
    remaining = cum_counts[-1]
    while remaining - core_count >= _THINNING_FACTOR:
        bin_idx = (
            np.searchsorted(
                cum_counts,
                core_count + (remaining - core_count) // _THINNING_FACTOR,
                side="right",
            )
            - 1
        )
        cutoff = bin_idx / _LENGTH_STEPS
        # A vector with a smaller residual is too close to the dominant subspace to match any in this shell.
        lower_bound = math.sin(math.asin(cutoff) - angle)
        excluded = cum_counts[int(lower_bound * _LENGTH_STEPS)]
        shells.append(
            ResidualShell(
                lower_bound,
                upper_bound,
                int(remaining - excluded),
                math.sqrt(1 - (math.sin(angle) / cutoff) ** 2),
            )
        )
        upper_bound = cutoff
        remaining = cum_counts[bin_idx]
    return [*shells, ResidualShell(0, upper_bound, int(remaining), cosine)]


def _core_residual_norm(cosine: float) -> float:
    return math.sqrt((1 - cosine**2) / (1 - MIN_RESIDUAL_COSINE**2))


def _sum_stats_by_class(
    df: DataFrame,
    matrices: Mapping[int, np.ndarray],
    stats_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum `stats_fn(units, matrix)` over the vectors of each dimension class that has a matrix and valid vectors."""
    if not matrices:
        return {}

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for _, values in (
            group
            for batch in batches
            for group in valid_vectors_by_dimension(batch["embedding"])
        ):
            if (bits := values.shape[1].bit_length()) in matrices:
                sums[bits] = sums.get(bits, 0.0) + stats_fn(
                    normalize_and_pad(values, len(matrices[bits])), matrices[bits]
                )
        for bits, total in sums.items():
            yield pa.record_batch(
                {
                    "bits": np.full(len(total), bits),
                    "place": np.arange(len(total)),
                    "total": total,
                }
            )

    partial_sums = df.select("embedding").mapInArrow(
        sum_partition, "bits bigint, place bigint, total double"
    )
    sums = (
        partial_sums.groupBy("bits", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    classes = sums["bits"].to_numpy()
    totals = sums["total"].to_numpy()
    return {int(bits): totals[classes == bits] for bits in np.unique(classes)}
