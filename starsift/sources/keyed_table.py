"""Upserts on plain Parquet: each write is a versioned directory, and the latest row per key wins.

Write cost is proportional to the rows written, and earlier versions are never modified. A write
is committed only once Spark adds its ``_SUCCESS`` marker, so an interrupted job leaves the table
unchanged. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import exists, glob_descending, resolve_hadoop_path, join
from starsift.runtime import checkpoint, fits_broadcast

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_VERSION = "table_version"
_FOLDER_NAME = re.compile(r"/(\d{10})-([a-z]+)-([\w-]*)$")
# Replaced rows are tracked in a deletion bitmap, split into blocks of this many 64-bit words.
_MARK_WORDS = 16


class Version(NamedTuple):
    """A committed table version.

    ``kind`` is ``changes`` for a delta containing only changed rows. ``full`` (new content) and
    ``compacted`` (earlier versions merged into one) are complete snapshots.
    """

    path: str
    number: int
    kind: str
    label: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. The ``keys`` columns must be non-null.

    With ``prune``, a long-lived writer deletes its own versions, including their labels, once two
    compactions have superseded them. This gives active readers one compaction cycle to finish.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_after: int = 24
    prune: bool = False
    _own_folders: dict[int, str] = field(
        default_factory=dict, init=False, compare=False
    )

    def history(self) -> Iterator[Version]:
        """Yield committed versions, newest first, checking their commit markers lazily."""
        for version_dir in glob_descending(self.spark, join(self.path, "*")):
            match = _FOLDER_NAME.search(version_dir)
            if match and exists(self.spark, join(version_dir, "_SUCCESS")):
                yield Version(version_dir, int(match[1]), match[2], match[3])

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self.history())

    def labels(self) -> list[str]:
        """Return the version labels from the last full write onward, oldest first."""
        return [version.label for version in self._since_last("full") if version.label]

    def has_label(self, label: str) -> bool:
        """Return whether the current snapshot includes a write with this label."""
        return label in self.labels()

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, "full", label)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or update ``rows`` by key. The input must have one row per key."""
        live_versions = self._live_versions()
        if len(live_versions) > self.compact_after:
            self.compact(self.read())
        self._write(rows, "changes" if live_versions else "full", label)

    def compact(self, rows: DataFrame) -> None:
        """Rewrite the current ``rows`` as a single snapshot, with one file per partition."""
        base_version = self._live_versions()[0].number
        self._write(rows, "compacted", "")
        if self.prune:
            self._remove_own_versions(before=base_version)

    def remove_superseded(self) -> None:
        """Immediately delete the superseded versions created by this writer."""
        self._remove_own_versions(before=self._live_versions()[0].number)

    def data_files(self) -> DataFrame:
        """Return ``version, file_path, file_bytes, rows`` for the current snapshot's files."""
        schema = self._current_rows(live_versions := self._live_versions()).schema
        df = self.spark.read.schema(schema).parquet(
            *(version.path for version in live_versions)
        )
        files_df = df.groupBy(
            _VERSION, "_metadata.file_path", "_metadata.file_size"
        ).count()
        return files_df.toDF("version", "file_path", "file_bytes", "rows")

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current_rows(self._live_versions()).drop(_VERSION)

    def read_last_change(self) -> DataFrame:
        """Read the current snapshot, resetting ``change`` to ``kept`` on rows from older writes."""
        live_versions = self._live_versions()
        df = self._current_rows(live_versions)
        change = F.when(
            F.col(_VERSION) == live_versions[-1].number, F.col("change")
        ).otherwise(KEPT)
        return df.withColumn("change", change).drop(_VERSION)

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        next_version = next((version.number for version in self.history()), 0) + 1
        version_dir = self._own_folders[next_version] = join(
            self.path, f"{next_version:010d}-{kind}-{label}"
        )
        (
            rows.withColumn(_VERSION, F.lit(next_version))
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(version_dir)
        )

    def _remove_own_versions(self, before: int) -> None:
        for version in [version for version in self._own_folders if version < before]:
            filesystem, version_dir = resolve_hadoop_path(
                self.spark, self._own_folders.pop(version)
            )
            filesystem.delete(version_dir, True)

    def _live_versions(self) -> list[Version]:
        return self._since_last("full", "compacted")

    def _since_last(self, *kinds: str) -> list[Version]:
        """Return the latest version matching ``kinds`` and all later versions, oldest first."""
        versions = []
        for version in self.history():
            versions.append(version)
            if version.kind in kinds:
                break
        return versions[::-1]

    def _current_rows(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise InputError(f"No table has been written to {self.path}")
        base_df = self.spark.read.parquet(versions[0].path)
        if len(versions) == 1:
            return base_df
        changes_df = self.spark.read.schema(base_df.schema).parquet(
            *(v.path for v in versions[1:])
        )
        unchanged_df = _exclude_keys(base_df, changes_df.select(*self.keys))
        if len(versions) > 2:
            latest_row = F.max_by(F.struct(*base_df.columns), _VERSION).alias("row")
            changes_df = changes_df.groupBy(*self.keys).agg(latest_row).select("row.*")
        return changes_df.unionByName(unchanged_df)


def _exclude_keys(scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join a single-directory scan with ``keys_df``, without shuffling its rows if possible.

    If the keys are too large to broadcast, match them against the key columns alone and build
    a deletion bitmap with one bit per row position in each file.
    """
    if fits_broadcast(keys_df):
        return scan_df.join(F.broadcast(keys_df), keys_df.columns, "left_anti")
    row_index = F.col("_metadata.row_index")
    block_offset = row_index % (64 * _MARK_WORDS)
    block_key = {
        "_file": F.col("_metadata.file_name"),
        "_first_row": row_index - block_offset,
    }
    indexed_df = scan_df.withColumns(block_key | {"_bit": block_offset.cast("int")})
    word_index = F.shiftright("_bit", 6)
    mask = F.expr("shiftleft(1L, _bit % 64)")
    word_cols = [f"_word_{i}" for i in range(_MARK_WORDS)]
    bitmap_df = checkpoint(
        indexed_df.join(keys_df, keys_df.columns, "left_semi")
        .groupBy(*block_key)
        .agg(
            *(
                F.bit_or(F.when(word_index == i, mask)).alias(name)
                for i, name in enumerate(word_cols)
            )
        )
    )
    if not fits_broadcast(bitmap_df):
        return scan_df.join(keys_df, keys_df.columns, "left_anti")
    is_unmatched = (
        F.coalesce(F.array(*word_cols)[word_index].bitwiseAND(mask), F.lit(0)) == 0
    )
    joined_df = indexed_df.join(F.broadcast(bitmap_df), list(block_key), "left")
    return joined_df.filter(is_unmatched).drop(*block_key, "_bit", *word_cols)
