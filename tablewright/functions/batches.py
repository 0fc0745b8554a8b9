"""Vectorized conversion between Arrow and NumPy for batches of equal-length arrays."""

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix with one row per list."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())
