"""Conversions between Arrow list columns and NumPy matrices, for kernels that run on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length numeric lists into a float64 matrix."""
    length_range = pc.min_max(pc.list_value_length(list_array)).as_py()
    if list_array.null_count or length_range["min"] != length_range["max"]:
        raise ValueError("the rows of a dense matrix must be present and equally long")
    values = (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
    )
    return values.reshape(len(list_array), length_range["max"] or 0)


def to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Stack lists of doubles into a zero-padded matrix, and return it with the original list lengths."""
    lengths = pc.list_value_length(list_array).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(list_array), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        list_array
    ).to_numpy(zero_copy_only=False)
    return matrix, lengths


def to_list_array(
    matrix: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row, truncated to ``lengths`` if given."""
    if lengths is None:
        lengths = np.full(len(matrix), matrix.shape[1])
        values = matrix.ravel()
    else:
        values = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()),
        pa.array(values, pa.float64()),
    )
