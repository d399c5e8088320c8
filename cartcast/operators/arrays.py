"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single array, preserving order."""
    return np.asarray(pc.list_flatten(lists))


def parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each element returned by ``flatten_lists``."""
    return np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_lists(lists).reshape(len(lists), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
