"""Many-to-one joins that handle data skew by broadcasting or salting."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.runtime import (
    checkpoint,
    fits_broadcast,
    map_concurrently,
    estimate_size_bytes,
    collect_aggregates,
)

KEY_ROWS = "key_rows"
SALTS = "salts"
SALT = "salt"

# Split each hot key into salt buckets of at most 1/8 of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8
_MIN_SALT_BUCKET_ROWS = 100
# A hash join cannot spill, so cap the size of the build side per task.
_TASK_TABLE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, and whether it fits the broadcast threshold."""

    table: DataFrame
    key: str
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Lookup":
        """Create a lookup by checkpointing ``df`` and checking whether it can be broadcast."""
        checkpointed_df = checkpoint(df)
        return cls(checkpointed_df, key, fits_broadcast(checkpointed_df))

    def attach_to(
        self, df: DataFrame, id_col: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Add this lookup's columns to ``df`` with a null-safe left join.

        The lookup is broadcast if its measured size is within the broadcast threshold. Otherwise
        hot keys are salted by ``id_col`` to spread them across partitions. Hot keys are detected
        from the lookup's ``key_rows`` column if present, or else by counting keys in ``like``:
        a DataFrame with the same keys as ``df`` that is cheaper to compute (defaults to ``df``).
        """
        if self.fits_broadcast:
            return _join_null_safe(
                df, F.broadcast(self.table.drop(KEY_ROWS)), [self.key]
            )
        return _join_null_safe(*self.salted(df, id_col, like), [self.key, SALT]).drop(
            SALT
        )

    def salted(
        self, df: DataFrame, id_col: str, like: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` with a ``salt`` column, and the lookup with each row replicated per salt."""
        hot_keys_df = find_hot_keys(
            self._key_counts(df if like is None else like), self.key
        )
        lookup_df = with_salt_count(self.table.drop(KEY_ROWS), hot_keys_df, self.key)
        replicated_df = lookup_df.withColumn(SALT, explode_salts()).drop(SALTS)
        return with_salt(df, hot_keys_df, self.key, id_col), replicated_df

    def _key_counts(self, df: DataFrame) -> DataFrame:
        if KEY_ROWS in self.table.columns:
            return self.table
        return checkpoint(df.groupBy(self.key).agg(F.count("*").alias(KEY_ROWS)))


def build_group_lookups(
    df: DataFrame, aggregates: Mapping[str, Sequence[Column]]
) -> list[Lookup]:
    """Aggregate ``df`` into one lookup per grouping column.

    Joining a lookup back to ``df`` is equivalent to an unbounded window aggregate, but avoids
    shuffling every row of a hot key, including its text, to a single task.
    """

    def build_lookup(key: str) -> Lookup:
        return Lookup.of(
            df.groupBy(key).agg(F.count("*").alias(KEY_ROWS), *aggregates[key]), key
        )

    return map_concurrently(df.sparkSession, build_lookup, aggregates)


def join_lookups(df: DataFrame, lookups: Sequence[Lookup], id_col: str) -> DataFrame:
    """Left join the lookups in order. Each join key must be a column of ``df``."""
    return reduce(
        lambda acc, lookup: lookup.attach_to(acc, id_col, like=df), lookups, df
    )


def join_lookups_to_wide_rows(
    df: DataFrame, lookups: Sequence[Lookup], id_col: str
) -> DataFrame:
    """Join as in :func:`join_lookups`, optimised for materialised wide rows, such as those with text.

    The wide rows are shuffled at most once and never sorted. If several lookups are too large
    to broadcast, they are first joined to a projection of the ID and join key columns.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    joined_df = df
    if len(large_lookups) == 1:
        salted_df, replicated_df = large_lookups[0].salted(df, id_col)
        build_bytes = estimate_size_bytes(large_lookups[0].table)
        joined_df = hash_join(
            salted_df, replicated_df, [large_lookups[0].key, SALT], build_bytes
        )
    elif large_lookups:
        keys_df = df.select(
            *dict.fromkeys([id_col, *(lookup.key for lookup in large_lookups)])
        )
        values_df = join_lookups(keys_df, large_lookups, id_col)
        build_bytes = (
            estimate_size_bytes(keys_df)
            * len(values_df.columns)
            // len(keys_df.columns)
        )
        joined_df = hash_join(df, values_df, keys_df.columns, build_bytes)
    broadcast_lookups = [lookup for lookup in lookups if lookup.fits_broadcast]
    value_cols = [
        name
        for lookup in lookups
        for name in lookup.table.drop(lookup.key, KEY_ROWS).columns
    ]
    return join_lookups(joined_df, broadcast_lookups, id_col).select(
        df["*"], *value_cols
    )


def hash_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    build_bytes: int,
    how: str = "left",
) -> DataFrame:
    """Join ``probe_df`` to ``build_df`` with a null-safe, many-to-one shuffle hash join.

    Each task holds a bounded partition of the build side and streams the probe side, which
    avoids sorting and spilling it. Build rows that share a join key must be exact duplicates.
    """
    shuffle_partitions = int(
        probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(shuffle_partitions, math.ceil(build_bytes / _TASK_TABLE_BYTES))
    join_key = F.struct(*keys)
    partitioned_df = (
        build_df.withColumn("matched_keys", join_key)
        .drop(*keys)
        .repartition(num_partitions, "matched_keys")
    )
    deduped_df = partitioned_df.dropDuplicates(["matched_keys"]).hint("shuffle_hash")
    joined_df = probe_df.repartition(num_partitions, join_key).join(
        deduped_df, join_key == F.col("matched_keys"), how
    )
    return joined_df.drop("matched_keys")


def find_hot_keys(counts_df: DataFrame, key: str) -> DataFrame:
    """Return the skewed keys, with the number of salt buckets each needs in ``salts``.

    Each hot key exceeds a fixed fraction of all rows, so there are at most eight per shuffle
    partition regardless of data size. That bound makes the result safe to broadcast.
    """
    shuffle_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_rows = collect_aggregates(counts_df, rows=F.sum(KEY_ROWS))["rows"] or 0
    bucket_size = max(
        _MIN_SALT_BUCKET_ROWS,
        total_rows / (shuffle_partitions * _SALT_BUCKETS_PER_PARTITION),
    )
    salt_count = F.ceil(F.col(KEY_ROWS) / bucket_size).alias(SALTS)
    return F.broadcast(
        counts_df.filter(F.col(KEY_ROWS) > bucket_size).select(key, salt_count)
    )


def with_salt_count(df: DataFrame, hot_keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``salts``, the number of salt buckets for the row's key (1 unless the key is hot)."""
    return _join_null_safe(df, hot_keys_df, [key]).fillna({SALTS: 1})


def with_salt(
    df: DataFrame, hot_keys_df: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Add a ``salt`` column, hashed from ``id_col`` so it is deterministic across task retries."""
    salt = F.pmod(F.xxhash64(id_col), F.col(SALTS))
    return with_salt_count(df, hot_keys_df, key).withColumn(SALT, salt).drop(SALTS)


def explode_salts() -> Column:
    """Return an expression that explodes each :func:`with_salt_count` row into one row per salt."""
    return F.explode(F.sequence(F.lit(0), F.col(SALTS) - 1))


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"matched_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
