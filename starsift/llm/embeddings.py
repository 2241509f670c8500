"""Exact cosine near-duplicate search using tiled comparison in principal-component order.

Unit vectors are rotated so that their leading dimensions carry the most energy. Each tile computes
partial dot products over those dimensions first. The remainder is bounded by the product of the
two suffix norms, so most pairs are pruned after a quarter of the work. Spatial cells that are too
far apart are never compared. Both pruning rules use safe bounds, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import hash_fraction, deduplicate_by_id, checkpoint_and_cleanup
from starsift.llm.linking import LINK_SUMMARY_SCHEMA, compare_tiles, cluster_rows
from starsift.runtime import collect_bounded

BLOCK_VALUES = 2**19
SAMPLE_VALUES = 2**22
MAX_DISTINCT_LENGTHS = 10_000

_MAX_DEPTH = 10
_SPLIT_AXES = 8
_STRIP_PAIRS = 2**20
# Fractions of the dimensions after which the upper bound is checked.
_STAGE_FRACTIONS = (0.25, 0.5, 0.75)
# Bounds are computed in single precision and relaxed by far more than its rounding error.
_MARGIN = 1e-3


def cluster_by_cosine(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_values: int = BLOCK_VALUES,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Cluster rows by linking ``embedding`` pairs with cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (minimum
    id in the connected component) and ``kept`` (whether that is the row's own id). Similarity is
    computed in double precision. The axes and cells are fitted on a sample of at most
    ``sample_values`` scalar values and affect only performance.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never
    linked, nor are vectors of different lengths. Identical valid vectors are always linked. Rows
    with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)
    df = deduplicate_by_id(embeddings.select("vec_id", vector), "vec_id")
    df = df.select(
        F.col("vec_id").cast("long").alias("id"), valid_vector.alias("value")
    )

    def find_links(nodes: DataFrame) -> DataFrame:
        dims = nodes.groupBy(F.size("value")).count().filter(F.col("count") > 1)
        dim_counts = collect_bounded(
            dims, MAX_DISTINCT_LENGTHS, "The list of vector lengths"
        ).to_pydict()
        summaries = [
            _find_cosine_links(
                nodes, dim, num_vectors, threshold, block_values, sample_values
            )
            for dim, num_vectors in zip(*dim_counts.values())
        ]
        empty_df = nodes.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA).limit(0)
        return reduce(DataFrame.union, summaries, empty_df)

    clusters = cluster_rows(df, find_links).withColumnRenamed("id", "vec_id")
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


@dataclass(frozen=True)
class Cells:
    """A complete k-d tree over the leading axes; node ``i`` has children ``2i, 2i + 1``."""

    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "Cells":
        """Fit ``depth`` levels, splitting each node at the median of its highest-variance axis."""
        split_axes = np.zeros(2**depth, np.int64)
        split_values = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            subset = points_by_node.pop(node)
            if len(subset):
                split_axes[node] = subset.var(axis=0).argmax()
                split_values[node] = np.median(subset[:, split_axes[node]])
            is_above = subset[:, split_axes[node]] > split_values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_above],
                subset[is_above],
            )
        return cls(split_axes, split_values)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf cell containing each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(len(self.cut).bit_length() - 1):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node - len(self.cut)

    def pairs_within(self, distance: float) -> pa.Table:
        """Return the pairs of cells whose bounding boxes are at most ``distance`` apart."""
        num_cells = len(self.cut)
        low, high = (
            np.full((2 * num_cells, _SPLIT_AXES), limit) for limit in (-np.inf, np.inf)
        )
        for node, axis, split_value in zip(
            range(1, num_cells), self.axis[1:], self.cut[1:]
        ):
            children = slice(2 * node, 2 * node + 2)
            low[children], high[children] = low[node], high[node]
            high[2 * node, axis] = min(split_value, high[node, axis])
            low[2 * node + 1, axis] = max(split_value, low[node, axis])
        bounds = zip(low[num_cells:].T, high[num_cells:].T)
        squared_gaps = sum(
            np.subtract.outer(lows, highs).clip(0) ** 2 for lows, highs in bounds
        )
        left, right = np.nonzero(np.triu(squared_gaps + squared_gaps.T <= distance**2))
        return pa.table({"left_cell": left, "right_cell": right})


def tile_links(
    left: pa.ListArray, right: pa.ListArray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with cosine similarity of at least ``threshold``, in batches of rows."""
    stage_ends = sorted(
        {math.ceil(fraction * axes.shape[1]) for fraction in _STAGE_FRACTIONS}
    )
    left, right = (_normalize_rows(side, len(axes)) for side in (left, right))
    stages = list(
        zip(
            _project_stages(left, axes, stage_ends),
            _project_stages(right, axes, stage_ends),
        )
    )
    batch_size = max(1, _STRIP_PAIRS // len(right))
    for start in range(0, len(left), batch_size):
        left_rows = np.arange(start, min(start + batch_size, len(left)))
        right_rows = np.arange(len(right))
        partial_dot = np.float32(0)
        for (left_proj, left_suffix_norm), (right_proj, right_suffix_norm) in stages:
            partial_dot = partial_dot + left_proj[left_rows] @ right_proj[right_rows].T
            is_candidate = (
                partial_dot
                + np.outer(left_suffix_norm[left_rows], right_suffix_norm[right_rows])
                >= threshold - _MARGIN
            )
            left_mask = is_candidate.any(axis=1)
            right_mask = is_candidate.any(axis=0)
            left_rows = left_rows[left_mask]
            right_rows = right_rows[right_mask]
            if not len(left_rows):
                break
            partial_dot = partial_dot[np.ix_(left_mask, right_mask)]
        else:
            left_idx, right_idx = np.nonzero(
                left[left_rows] @ right[right_rows].T >= threshold
            )
            yield left_rows[left_idx], right_rows[right_idx]


def _project_stages(
    unit_vectors: np.ndarray, axes: np.ndarray, stage_ends: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the projection onto each stage's axes and the norm of the remaining dimensions."""
    residual_energy = np.ones(len(unit_vectors))
    for start, end in zip([0, *stage_ends], stage_ends):
        projection = unit_vectors @ axes[:, start:end]
        residual_energy = residual_energy - (projection**2).sum(axis=1)
        yield projection.astype(np.float32), np.sqrt(residual_energy.clip(0)).astype(
            np.float32
        )


def _normalize_rows(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    # Scale first to avoid overflow and underflow when squaring the components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_cosine_links(
    nodes: DataFrame,
    dim: int,
    num_vectors: int,
    threshold: float,
    block_values: int,
    sample_values: int,
) -> DataFrame:
    """Find links among the ``num_vectors`` distinct vectors of dimension ``dim``."""
    nodes = nodes.filter(F.size("value") == dim)
    block_rows = max(1, block_values // dim)
    sample_rows = max(32, sample_values // dim)
    sample_df = nodes.filter(hash_fraction("node") < sample_rows / num_vectors).limit(
        sample_rows
    )
    sample = _normalize_rows(
        sample_df.select("value").toArrow()["value"].combine_chunks(), dim
    )
    # Skip mean-centring: dot products depend on the energy of the uncentred vectors.
    axes = np.linalg.svd(np.linalg.qr(sample, mode="r"), full_matrices=False).Vh.T
    leading_axes = axes[:, :_SPLIT_AXES]
    cells = Cells.fit(
        sample @ leading_axes, min(_MAX_DEPTH, (num_vectors // block_rows).bit_length())
    )

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(_normalize_rows(vectors, dim) @ leading_axes))

    cell_pairs = cells.pairs_within(math.sqrt(2 - 2 * threshold) + _MARGIN)
    return compare_tiles(
        checkpoint_and_cleanup(nodes.withColumn("cell", assign_cell("value"))),
        nodes.sparkSession.createDataFrame(cell_pairs),
        F.lit(1 / block_rows),
        partial(tile_links, axes=axes, threshold=threshold),
    )
