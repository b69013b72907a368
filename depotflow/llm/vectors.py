"""Convert between Arrow columns of equal-length vectors and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty list array to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
