"""Table compaction: rewrite data files to approximately a target size."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.operators.ranking import with_global_row_number
from starsift.runtime import collect_aggregates
from starsift.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

# Repartitioning changes the compression ratio, so the first rewrite can miss the target.
_MAX_REWRITES = 4
_VALUE_BYTES = 8


def compact_table(table: KeyedTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files, split oversized ones, and return the compacted table.

    Afterwards no multi-row file exceeds twice the target size, and files average at least half
    of it. The new files replace the old ones atomically as one table version, so an interruption
    or rerun neither loses nor duplicates rows. An already compacted table is not rewritten.
    """
    if target_bytes < 1:
        raise InputError("The target file size must be positive")
    for _ in range(_MAX_REWRITES):
        file_stats = collect_aggregates(
            table.data_files(),
            files=F.count("*"),
            versions=F.count_distinct("version"),
            size=F.sum("file_bytes"),
            oversized=F.count_if(
                (F.col("rows") > 1) & (F.col("file_bytes") > 2 * target_bytes)
            ),
        )
        target_files = (file_stats["size"] or 0) / target_bytes
        is_fragmented = (
            file_stats["versions"] > 1 or file_stats["files"] > 1 + 2 * target_files
        )
        if not is_fragmented and not file_stats["oversized"]:
            break
        table.compact(_repartition_for_files(table.read(), table.keys, target_files))
    else:
        log.warning("The files of %s may still miss their target size", table.path)
    return table.read()


def _repartition_for_files(
    df: DataFrame, keys: Sequence[str], target_files: float
) -> DataFrame:
    """Repartition by key into about ``target_files`` partitions, isolating rows over half a file."""
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(_VALUE_BYTES * len(df.columns)).cast("bigint")
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols),
        fixed_bytes,
    )
    size_stats = collect_aggregates(
        df, total=F.sum(row_bytes), largest=F.max(row_bytes)
    )
    bytes_per_file = size_stats["total"] / target_files
    if size_stats["largest"] <= bytes_per_file / 2:
        return df.repartition(max(1, round(target_files)), *keys)
    is_large = row_bytes > bytes_per_file / 2
    large_stats = collect_aggregates(
        df.filter(is_large), rows=F.count("*"), total=F.sum(row_bytes)
    )
    ranked = with_global_row_number(df.filter(is_large), list(map(F.col, keys)))
    large_df = ranked.repartitionById(
        large_stats["rows"], (F.col("place") - 1).cast("int")
    )
    num_partitions = max(
        1, math.ceil(target_files - large_stats["total"] / bytes_per_file)
    )
    return (
        df.filter(~is_large)
        .repartition(num_partitions, *keys)
        .union(large_df.select(*df.columns))
    )
