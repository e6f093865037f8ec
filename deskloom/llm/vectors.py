"""Convert embedding columns to NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from deskloom.llm.batches import list_lengths


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to rows of a float64 matrix. Null components become NaN."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(-1, dimensions)


def valid_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and values of finite, nonzero vectors, grouped by dimension."""
    lengths = list_lengths(vectors)
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        values = to_matrix(vectors.take(indices), length)
        sq_norms = squared_norms(values)
        if (is_valid := np.isfinite(sq_norms) & (sq_norms > 0)).any():
            yield indices[is_valid], values[is_valid]


def squared_norms(values: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", values, values)


def l2_normalize(values: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return values / np.sqrt(squared_norms(values))[..., None]


def normalize_and_pad(values: np.ndarray, dimensions: int) -> np.ndarray:
    """L2-normalize each row and zero-pad it to `dimensions`."""
    return np.pad(l2_normalize(values), [(0, 0), (0, dimensions - values.shape[1])])
