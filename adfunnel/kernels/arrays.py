"""Convert between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, non-null lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert each row to an Arrow list, flattening multidimensional rows."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * int(np.prod(rows.shape[1:]))
    return pa.ListArray.from_arrays(offsets, rows.ravel())
