"""Cutting-stock solver for a histogram of item sizes (Gilmore and Gomory, 1961).

Runtime depends only on the number of distinct sizes, not on the number of items. A *pattern*
gives the number of items of each size in one bin.
"""

from collections import Counter

import numpy as np

# The LP solver stops once it is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4

_EPSILON = 1e-9
# About 10x what hard instances need. Every basis is feasible, so stopping early drops no items.
_MAX_PIVOTS = 100_000


def merge_sizes(
    sizes: np.ndarray, demand: np.ndarray, max_sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ascending sizes into the next larger, least waste first, until ``max_sizes`` remain."""
    demand = demand.copy()
    while len(sizes) > max_sizes:
        merge_idx = (demand[:-1] * np.diff(sizes)).argmin()
        demand[merge_idx + 1] += demand[merge_idx]
        sizes = np.delete(sizes, merge_idx)
        demand = np.delete(demand, merge_idx)
    return sizes, demand


def cut_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that pack exactly ``demand`` items of each size.

    The LP solution is rounded down. The remaining demand, less than one bin per size, is packed
    with best-fit decreasing.
    """
    patterns, bin_counts = solve_relaxation(sizes, demand, capacity)
    bins = Counter()
    remaining = demand.astype(np.int64)
    for pattern, num_bins in zip(
        patterns, np.floor(bin_counts + 1e-6).astype(np.int64)
    ):
        num_bins = min(num_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        if num_bins > 0:
            bins[tuple(pattern)] += int(num_bins)
            remaining = remaining - num_bins * pattern
    bins.update(map(tuple, _best_fit_patterns(sizes, remaining, capacity)))
    return [(np.array(pattern), count) for pattern, count in sorted(bins.items())]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional bin counts that meet ``demand`` with the fewest bins.

    Uses the revised simplex method with column generation: when no pooled pattern has a
    sufficiently negative reduced cost, a knapsack subproblem generates new ones.
    """
    # Perturb the demand slightly to break ties that could make the simplex method cycle.
    demand = demand + 1e-7 * np.random.default_rng(0).random(len(sizes))
    patterns, basis_inv = _greedy_basis(sizes, demand, capacity)
    bin_counts = _matvec(basis_inv, demand).clip(0)
    lower_bound = demand @ sizes / capacity
    pool, best_gain = patterns.astype(float), 0.0
    for _ in range(_MAX_PIVOTS):
        if bin_counts.sum() <= (1 + OPTIMALITY_GAP) * lower_bound:
            break
        dual_prices = basis_inv.sum(axis=0)
        if (values := _matvec(pool, dual_prices)).max() <= 1 + max(
            OPTIMALITY_GAP, best_gain / 4
        ):
            pool = solve_knapsack(sizes, dual_prices, capacity).astype(float)
            values = _matvec(pool, dual_prices)
            if (best_gain := values.max() - 1) <= OPTIMALITY_GAP:
                break
        entering = pool[values.argmax()]
        direction = _matvec(basis_inv, entering)
        candidates = np.flatnonzero(direction > _EPSILON * max(1, direction.max()))
        leaving = candidates[(bin_counts[candidates] / direction[candidates]).argmin()]
        step = bin_counts[leaving] / direction[leaving]
        bin_counts = (bin_counts - step * direction).clip(0)
        patterns[leaving], bin_counts[leaving] = entering, step
        _pivot(basis_inv, direction, leaving)
    return patterns, bin_counts


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each of the ascending sizes, return the best unbounded knapsack pattern containing it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # Doubling (1, 2, 4, ... copies) covers every item count; dominated items are skipped.
        while size <= capacity and price > best_value[size]:
            candidate_value = best_value[:-size] + price
            np.putmask(last_item[size:], candidate_value > best_value[size:], item)
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        added_items = last_item[free_space[unfinished]]
        patterns[unfinished, added_items] += 1
        free_space[unfinished] -= sizes[added_items]
    return patterns


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply without BLAS, whose threading overhead outweighs the gain here on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def _pivot(basis_inv: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    pivot_row = basis_inv[leaving] / direction[leaving]
    basis_inv -= np.outer(direction, pivot_row)
    basis_inv[leaving] = pivot_row


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis and its inverse.

    Each pattern is filled largest size first and used until the demand for one size is exhausted.
    The inverse is built by pivoting because OpenBLAS's threaded inversion can deadlock in a
    process that has forked, which includes one that started Spark.
    """
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    basis_inv = np.eye(len(sizes))
    is_active = np.ones(len(sizes), bool)
    while is_active.any():
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while len(candidates := np.flatnonzero(is_active & (sizes <= free_space))):
            pattern[candidates[-1]], free_space = divmod(
                free_space, sizes[candidates[-1]]
            )
        used_items = np.flatnonzero(pattern)
        ratios = demand[used_items] / pattern[used_items]
        exhausted = used_items[ratios.argmin()]
        demand, is_active[exhausted], patterns[exhausted] = (
            demand - ratios.min() * pattern,
            False,
            pattern,
        )
        _pivot(basis_inv, _matvec(basis_inv, pattern), exhausted)
    return patterns, basis_inv


def _best_fit_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    # At most one bin ends up less than half full, which bounds the bin count.
    max_bins = 2 * (demand @ sizes) // capacity + 2
    patterns = np.zeros((max_bins, len(sizes)), np.int64)
    free_space = np.full(max_bins, capacity)
    for item in np.repeat(np.arange(len(sizes)), demand)[::-1]:
        best_bin = np.where(
            free_space >= sizes[item], free_space, capacity + 1
        ).argmin()
        patterns[best_bin, item] += 1
        free_space[best_bin] -= sizes[item]
    return patterns[free_space < capacity]
