"""Conversions between Arrow list arrays and NumPy, used inside tasks and when loading weights."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starsift.errors import ModelError


class SparseFeatures(NamedTuple):
    """A source column and a function converting its batches to sparse ``row, index, value``."""

    source: Column
    entries: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    width: int


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, description: str
) -> np.ndarray:
    """Stack lists as matrix rows; raise unless every list holds ``width`` finite numbers."""
    lengths = pc.list_value_length(lists).fill_null(-1).to_numpy()
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths != width).any() or not np.isfinite(values).all():
        raise ModelError(f"{description} must hold {width} finite numbers per row")
    return values.reshape(len(lists), width)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of class scores to log probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
