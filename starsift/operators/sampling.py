"""Deterministic, hash-based sampling and train/test splits.

Each row gets a 64-bit hash of its key, the seed and a purpose string. Rows are selected by
comparing the hash with a cutoff, so results are stable across reordering, repartitioning and task
retries, and samples for different purposes are independent. For exact sample sizes, the cutoff is
found from histograms of the hashes, so rows are never sorted, ranked or shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.runtime import cached, collect_bounded

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"
MAX_STRATA = 256

_HASH_BITS = 64
_BITS_PER_PASS = 12


def draw(purpose: str, seed: int, keys: Sequence[str]) -> Column:
    """Return a uniformly distributed 64-bit hash of the purpose, the seed and the key columns."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def bernoulli_mask(
    probability: float | Fraction, purpose: str, seed: int, keys: Sequence[str]
) -> Column:
    """Return a predicate that is true with the given probability, independently per distinct key."""
    if not 0 < probability < 1:
        return F.lit(probability >= 1)
    return draw(purpose, seed, keys) < int(probability * 2**_HASH_BITS) - 2 ** (
        _HASH_BITS - 1
    )


def random_split(
    keys: Sequence[str] = ("review_id",),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign ``test`` with probability ``test_share``, else ``train``. Equal keys get the same split."""
    return F.when(bernoulli_mask(test_share, "split", seed, keys), TEST).otherwise(
        TRAIN
    )


def sample_capped(
    rows: DataFrame, cap: int, key: str = "review_id", seed: int = SEED
) -> DataFrame:
    """Return a Bernoulli sample of expected size ``cap``, or all rows if there are at most ``cap``."""
    return rows.filter(in_capped_sample(cap, rows.count(), key, seed))


def in_capped_sample(
    cap: int, total_rows: int, key: str = "review_id", seed: int = SEED
) -> Column:
    """Return the :func:`sample_capped` predicate for a table with a known row count."""
    return bernoulli_mask(
        Fraction(cap, max(total_rows, 1)), "capped sample", seed, [key]
    )


def sample_exact(
    rows: DataFrame, size: int, key: str = "review_id", seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all rows if there are fewer. Keys must be unique."""
    return rows.filter(in_exact_sample(rows, size, key, seed))


def in_exact_sample(
    rows: DataFrame, size: int, key: str = "review_id", seed: int = SEED
) -> Column:
    """Return the :func:`sample_exact` predicate. Smaller samples are subsets of larger ones."""
    row_hash = draw("exact sample", seed, [key])
    hashes_df = rows.select(F.lit("all").alias("stratum"), row_hash.alias("value"))
    cutoffs = _find_stratum_cutoffs(
        hashes_df, lambda sizes: {stratum: min(size, n) for stratum, n in sizes.items()}
    )
    return row_hash <= cutoffs["all"] if cutoffs else F.lit(False)


def stratified_split(
    rows: DataFrame,
    label: Column,
    key: str = "review_id",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Assign ``train`` or ``test``, with exact test sizes from :func:`allocate_holdout_quotas`."""
    row_hash = draw("stratified split", seed, [key])
    with cached(
        rows.select(label.alias("stratum"), row_hash.alias("value"))
    ) as hashes_df:
        cutoffs = _find_stratum_cutoffs(
            hashes_df, lambda sizes: allocate_holdout_quotas(sizes, test_share)
        )
    return F.when(row_hash <= _lookup_by_stratum(label, cutoffs), TEST).otherwise(TRAIN)


def allocate_holdout_quotas(
    sizes: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(test_share * n)`` test rows across classes by the largest remainder method."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    total_rows = sum(sizes.values())
    test_size = math.ceil(Fraction(str(test_share)) * total_rows)
    quotas = {label: test_size * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(test_size * sizes[label] % total_rows), str(label))
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class _BoundaryBin(NamedTuple):
    """The histogram bin containing the cutoff: its hash prefix, remaining quota and row count."""

    prefix: int
    wanted: int
    rows: int


def _find_stratum_cutoffs(
    hashes_df: DataFrame,
    allocate_quotas: Callable[[dict[Hashable, int]], Mapping[Hashable, int]],
) -> dict[Hashable, int]:
    """Find the inclusive upper bound on ``value`` that selects the quota of each ``stratum``.

    Each pass refines the boundary bin by counting its rows over twelve more bits of hash
    prefix, until the remaining quota covers the whole bin. A trillion rows take four passes
    over these two columns.
    """
    cutoffs, shift = {}, _HASH_BITS - _BITS_PER_PASS
    histograms = _collect_histograms(hashes_df, shift)
    quotas = allocate_quotas(
        {stratum: bins.total() for stratum, bins in histograms.items()}
    )
    while True:
        boundaries = {
            stratum: _find_boundary_bin(histograms[stratum], n)
            for stratum, n in quotas.items()
            if n > 0
        }
        cutoffs |= {
            stratum: ((boundary.prefix + 1) << shift) - 1
            for stratum, boundary in boundaries.items()
        }
        quotas = {
            stratum: boundary.wanted
            for stratum, boundary in boundaries.items()
            if boundary.wanted < boundary.rows
        }
        if not quotas or shift == 0:
            return cutoffs
        prefixes = _lookup_by_stratum(
            F.col("stratum"),
            {stratum: boundaries[stratum].prefix for stratum in quotas},
        )
        boundary_df = hashes_df.filter(F.shiftright("value", shift) == prefixes)
        # If all remaining bins are small, resolve them in one pass using the full hash value.
        all_bins_small = (
            max(boundaries[stratum].rows for stratum in quotas) <= 2**_BITS_PER_PASS
        )
        shift = 0 if all_bins_small else max(shift - _BITS_PER_PASS, 0)
        histograms = _collect_histograms(boundary_df, shift)


def _collect_histograms(hashes_df: DataFrame, shift: int) -> dict[Hashable, Counter]:
    counts_df = hashes_df.groupBy(
        "stratum", F.shiftright("value", shift).alias("prefix")
    ).count()
    max_rows = MAX_STRATA * 2**_BITS_PER_PASS
    table = collect_bounded(
        counts_df, max_rows, "The histogram of the classes to stratify by"
    )
    histograms = defaultdict(Counter)
    for stratum, prefix, count in zip(*table.to_pydict().values()):
        histograms[stratum][prefix] = count
    return histograms


def _find_boundary_bin(bins: Counter, quota: int) -> _BoundaryBin:
    for prefix, row_count in sorted(bins.items()):
        if quota <= row_count:
            return _BoundaryBin(prefix, quota, row_count)
        quota -= row_count
    raise ValueError("The input changed while it was being sampled")


def _lookup_by_stratum(stratum: Column, values: Mapping[Hashable, int]) -> Column:
    cases = [
        F.when(stratum.eqNullSafe(label), value) for label, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
