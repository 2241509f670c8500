"""Streaming sources for Parquet files."""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.filesystem import resolve_hadoop_path, join, size_in_bytes
from starsift.runtime import (
    new_scratch_path,
    choose_partition_count,
    collect_aggregates,
)
from starsift.sources.landing import MAX_FILE_AGE
from starsift.sources.tables import require_input

BATCH_BYTES = 2**30

_MIN_TASK_BYTES, _MAX_TASK_BYTES = 2**19, 2**27


class Replay(NamedTuple):
    """A stream over an existing table, with a state partition count suited to its size."""

    stream: DataFrame
    state_partitions: int


def watch_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream rows from the Parquet files arriving at ``path``, regardless of file age.

    Each micro-batch reads up to ``batch_bytes``, or a single file if it exceeds that limit.
    """
    require_input(spark, path)
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": MAX_FILE_AGE}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(_to_stream_path(spark, path))
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> Replay:
    """Replay an existing table as a stream, for example to run a backfill.

    A micro-batch never exceeds ``batch_bytes`` or covers the whole table, so an interruption
    loses little work. Batches consist of whole files: the table is read in place unless a file
    exceeds the batch limit, in which case the table is first copied into smaller files.
    """
    require_input(spark, path)
    df = spark.read.schema(schema).parquet(path)
    table_bytes = max(size_in_bytes(spark, path), 1)
    stats = collect_aggregates(
        df, rows=F.count("*"), largest=F.max("_metadata.file_size")
    )
    max_batch_bytes = min(batch_bytes, 2 * table_bytes // 3 + 1)
    num_partitions = choose_partition_count(
        spark, max_batch_bytes, _MIN_TASK_BYTES, _MAX_TASK_BYTES
    )
    if stats["rows"] and stats["largest"] > max_batch_bytes:
        path = new_scratch_path(spark, "replay")
        rows_per_file = (
            stats["rows"] * max_batch_bytes // (2 * table_bytes * num_partitions) + 1
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        max_batch_bytes = min(batch_bytes, 3 * size_in_bytes(spark, path) // 4 + 1)
    return Replay(watch_table(spark, path, schema, max_batch_bytes), num_partitions)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    parent_dir, name = posixpath.split(path)
    return join(parent_dir, f"{{{name}}}") if filesystem.isFile(hadoop_path) else path
