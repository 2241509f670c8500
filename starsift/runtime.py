"""Execution helpers: shared scratch space, checkpointing, caching and bounded collects."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starsift.errors import ConfigurationError, InputError
from starsift.filesystem import resolve_hadoop_path, join

# Higher than Spark's default, which has to allow for estimates based on compressed file sizes.
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_FIELD_BYTES = 16

Item = TypeVar("Item")
Result = TypeVar("Result")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return join(shared_folder(spark), "starsift", f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def collect_aggregates(frame: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Evaluate named aggregates over all of ``frame``."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    (row,) = frame.agg(*agg_exprs).collect()
    return row.asDict()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a materialized DataFrame has a flat schema and is small enough to broadcast.

    The threshold is ``spark.sql.autoBroadcastJoinThreshold`` if the session sets it.
    """
    spark = frame.sparkSession
    threshold = DEFAULT_BROADCAST_BYTES
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
    is_flat = all(isinstance(field.dataType, AtomicType) for field in frame.schema)
    return is_flat and threshold > 0 and estimate_size_bytes(frame) <= threshold


def estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the memory a join needs to hold a materialized DataFrame with a flat schema."""
    row_bytes = F.lit(_FIELD_BYTES * len(frame.columns)).cast("bigint")
    for field in frame.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return collect_aggregates(frame, size=F.sum(row_bytes))["size"] or 0


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as Parquet in a staging directory that is deleted on exit.

    Useful for wide rows that are expensive to compute and then read a few columns at a time.
    """
    spark = frame.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    try:
        frame.write.parquet(staging_dir)
        yield spark.read.schema(frame.schema).parquet(staging_dir)
    finally:
        filesystem, path = resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_parallelism(frame: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle.

    Text processing costs far more per byte than Spark's file splitting assumes. A scan that
    already has enough partitions, as any large one does, is returned without a shuffle.
    """
    if frame.isStreaming:
        return frame
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if 2 * frame.rdd.getNumPartitions() > num_cores:
        return frame
    return frame.repartition(num_cores, key) if key else frame.repartition(num_cores)


def choose_partition_count(
    spark: SparkSession, size: int, smallest: int, largest: int
) -> int:
    """Return a partition count that uses every core, subject to the partition size bounds."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(1, min(num_cores, size // smallest), math.ceil(size / largest))


def iter_chunks(batches: Iterable[Rows], max_bytes: int) -> Iterator[Rows]:
    """Yield a task's rows in order, in chunks of at most ``max_bytes`` or one oversized row."""
    for batch in batches:
        if len(batch) < 2 or batch.nbytes <= max_bytes:
            yield batch
        else:
            num_rows = math.ceil(len(batch) / math.ceil(batch.nbytes / max_bytes))
            chunks = (
                batch.slice(offset, num_rows)
                for offset in range(0, len(batch), num_rows)
            )
            yield from iter_chunks(chunks, max_bytes)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``frame`` as an Arrow table, raising instead of truncating above ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise InputError(
            f"{description} has more than {max_rows:,} rows, too many to hold in memory"
        )
    return table


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
