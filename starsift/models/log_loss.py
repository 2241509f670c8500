"""Distributed computation of the log loss and its derivatives for linear classifiers.

Training rows are stored as sparse matrix blocks, so each pass reads a few buffers into NumPy
instead of converting every row again.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starsift.models.arrays import SparseFeatures, log_softmax, lengths_to_offsets
from starsift.models.sums import sum_over_tasks
from starsift.runtime import iter_chunks

_BLOCKS_SCHEMA = (
    "sizes array<struct<class int, size bigint>>, "
    "labels binary, lengths binary, indices binary, `values` binary"
)
# Maximum input size per block. Much smaller blocks would slow down every pass.
_BLOCK_SOURCE_BYTES = 4 * 2**20
# Keeps the curvature positive when a predicted probability is 0 or 1.
_MIN_VARIANCE = 1e-9
# Small enough that a chunk's intermediate products fit in the CPU cache.
_SLAB_ENTRIES = 16_384
# Length buckets per power of two. This many keeps the padding overhead below 20% per row.
_LENGTHS_PER_DOUBLING = 4


class _Block(NamedTuple):
    """A CSR-style sparse block: per-row labels and lengths, plus flattened indices and values."""

    labels: np.ndarray
    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def evened(self) -> "_Block":
        """Sort the rows by length and zero-pad each to the longest row in its length bucket."""
        order = np.argsort(self.lengths, kind="stable")
        lengths = self.lengths[order]
        starts = lengths_to_offsets(self.lengths)[order]
        buckets = np.floor(_LENGTHS_PER_DOUBLING * np.log2(lengths))
        padded = lengths[np.searchsorted(buckets, buckets, "right") - 1]
        positions = np.arange(padded.sum()) - np.repeat(
            lengths_to_offsets(padded)[:-1], padded
        )
        source_idx = np.repeat(starts, padded) + positions
        indices, values = (
            arr.take(source_idx, mode="clip") for arr in (self.indices, self.values)
        )
        values[positions >= np.repeat(lengths, padded)] = 0
        return _Block(self.labels[order], padded, indices, values)

    def times(self, coef: np.ndarray) -> np.ndarray:
        """Multiply the block by ``coef``. The result is column-major for fast sums over classes."""
        coef = np.ascontiguousarray(coef)
        result = np.empty((len(self.lengths), coef.shape[1]), order="F")
        for rows, indices, values in self._slabs(float):
            result[rows] = (values[:, None] @ coef.take(indices, axis=0))[:, 0]
        return result

    def transposed_times(self, matrix: np.ndarray, size: int) -> np.ndarray:
        """Multiply the block's transpose, which has ``size`` rows, by ``matrix``."""
        # Pack column pairs into complex numbers to scatter-add two columns for the cost of one.
        pairs = matrix.T[::2].astype(complex)
        pairs.imag[: matrix.shape[1] // 2] = matrix.T[1::2]
        sums = np.zeros((len(pairs), size), complex)
        for rows, indices, values in self._slabs(complex):
            for total, pair in zip(sums, pairs):
                np.add.at(total, indices.ravel(), (values * pair[rows, None]).ravel())
        return sums.T.copy().view(float)[:, : matrix.shape[1]]

    def _slabs(self, kind: type) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield chunks of equal-length rows as a row slice and 2D index and value arrays."""
        offsets = lengths_to_offsets(self.lengths)
        splits = (
            np.flatnonzero(
                np.diff(self.lengths) | np.diff(offsets[:-1] // _SLAB_ENTRIES)
            )
            + 1
        )
        for start, end in pairwise([0, *splits.tolist(), len(self.lengths)]):
            entries = slice(offsets[start], offsets[end])
            shape = (end - start, -1)
            indices = self.indices[entries].astype(int)
            values = self.values[entries].astype(kind)
            yield slice(start, end), indices.reshape(shape), values.reshape(shape)


def to_blocks(rows: DataFrame, features: SparseFeatures, label: Column) -> DataFrame:
    """Pack each batch into a sparse block with class counts in ``sizes``, splitting large batches.

    A constant feature of 1 is prepended to every row for the intercept.
    """
    get_entries = features.entries
    dtypes = _block_dtypes(features.width)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, labels in (
            chunk.columns for chunk in iter_chunks(batches, _BLOCK_SOURCE_BYTES)
        ):
            row, index, value = get_entries(source)
            lengths = np.bincount(row, minlength=len(source))
            starts = lengths_to_offsets(lengths)[:-1]
            entries = np.insert(index + 1, starts, 0), np.insert(value, starts, 1.0)
            block = _Block(labels.to_numpy(), lengths + 1, *entries).evened()
            sizes = pa.StructArray.from_arrays(
                labels.value_counts().flatten(), ["class", "size"]
            )
            binary_cols = [
                [arr.astype(dtype).tobytes()] for arr, dtype in zip(block, dtypes)
            ]
            sizes_col = pa.ListArray.from_arrays([0, len(sizes)], sizes)
            yield pa.record_batch(
                [sizes_col, *binary_cols], names=["sizes", *_Block._fields]
            )

    input_df = rows.select(
        features.source.alias("source"), label.cast("int").alias("label")
    )
    return input_df.mapInArrow(pack_blocks, _BLOCKS_SCHEMA)


@dataclass(frozen=True, eq=False)
class LogLoss:
    """Log loss for a coefficient matrix with one column per class and the intercepts in row 0.

    The loss is multinomial if ``softmax`` is set and one-vs-rest otherwise. Each row is weighted
    by its class's entry in ``class_weights``.
    """

    classes: np.ndarray
    class_weights: np.ndarray
    softmax: bool

    def value_and_gradient(
        self, blocks: DataFrame, coef: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total loss and its gradient in one pass over the blocks."""

        def evaluate_block(block: _Block) -> tuple[float, np.ndarray]:
            log_p = self._log_chances(block, coef)
            weight = self._row_weights(block)
            one_hot = (self.classes[:, None] == block.labels).T
            residuals = weight * (np.exp(log_p) - one_hot)
            if self.softmax:
                # A row's residuals sum to zero, so derive the first class's gradient from the rest.
                grad = block.transposed_times(residuals[:, 1:], len(coef))
                return -(weight * one_hot * log_p).sum(), np.column_stack(
                    [-grad.sum(1), grad]
                )
            losses = -np.where(
                one_hot, log_p, np.log(-np.expm1(log_p) + np.finfo(float).tiny)
            )
            return (weight * losses).sum(), block.transposed_times(residuals, len(coef))

        value, gradient = _sum_over_blocks(
            blocks, len(coef) - 1, evaluate_block, [(), coef.shape]
        )
        return float(value), gradient

    def curvature_moments(
        self, blocks: DataFrame, coef: np.ndarray
    ) -> list[np.ndarray]:
        """Compute each feature's sum and sum of squares, weighted per class by ``p * (1 - p)``."""

        def compute_moments(block: _Block) -> list[np.ndarray]:
            p = np.exp(self._log_chances(block, coef))
            variance = self._row_weights(block) * np.maximum(p * (1 - p), _MIN_VARIANCE)
            squared = block._replace(values=np.square(block.values, dtype=float))
            return [
                matrix.transposed_times(variance, len(coef))
                for matrix in (block, squared)
            ]

        return _sum_over_blocks(
            blocks, len(coef) - 1, compute_moments, [coef.shape, coef.shape]
        )

    def _log_chances(self, block: _Block, coef: np.ndarray) -> np.ndarray:
        if not self.softmax:
            logits = block.times(coef)
            return np.minimum(logits, 0) - np.log1p(np.exp(-np.abs(logits)))
        relative_logits = block.times(coef[:, 1:] - coef[:, :1])
        return log_softmax(np.insert(relative_logits, 0, 0.0, axis=1))

    def _row_weights(self, block: _Block) -> np.ndarray:
        return self.class_weights[np.searchsorted(self.classes, block.labels), None]


def _block_dtypes(num_features: int) -> tuple:
    """Return the storage dtype of each block field for the given number of features."""
    return np.int32, np.int32, np.min_scalar_type(num_features), np.float32


def _sum_over_blocks(
    blocks: DataFrame, num_features: int, block_fn: Callable, shapes: list
) -> list[np.ndarray]:
    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for batch in batches:
            for fields in zip(*(batch[name] for name in _Block._fields)):
                buffers = (field.as_buffer() for field in fields)
                yield block_fn(
                    _Block(*map(np.frombuffer, buffers, _block_dtypes(num_features)))
                )

    return sum_over_tasks(blocks, map_blocks, shapes)
