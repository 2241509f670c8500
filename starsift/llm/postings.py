"""Group equal fingerprints across the whole corpus, with one posting per word.

A Spark row per word would cost several times the corpus size in shuffle bytes. Postings are
instead shuffled in sorted, compressed blocks, at about eight bytes per posting. Every pass does
a partial aggregation and forwards one posting per fingerprint, so even a phrase that makes up a
third of the corpus causes no skew, and every task holds about ``shard_postings`` at a time.

The results are then shuffled the same way to group them by document. Postings and results are
int64 matrices with one row per field and one column per entry. The first field of a posting is
its non-negative fingerprint, and that of a result is its document id.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.words import (
    TYPICAL_WORD_BYTES,
    combine_hashes,
    iter_chunks,
    limit_arrow_batch_bytes,
    is_run_start,
)
from starsift.runtime import collect_aggregates

# The number of key ranges in a pass, and the number of shards per range.
ShufflePass = tuple[int, int]

_SHUFFLE_BLOCK_SCHEMA = "shard long, entries binary, riders binary"
_SHAPE_BYTES = 16


@dataclass(frozen=True)
class ShardingConfig:
    """How many postings a task sorts at once, and how many shuffle blocks it may split them into.

    A corpus of more than ``fan_out`` shards takes several passes, like a radix sort, so that
    blocks stay large enough to compress.
    """

    shard_postings: int = 1_000_000
    fan_out: int = 1024

    def passes(self, postings: int, cores: int) -> list[ShufflePass]:
        """Plan shuffle passes over progressively narrower key ranges, down to one shard each."""
        num_shards = max(cores, 2, math.ceil(postings / self.shard_postings))
        depth = math.ceil(math.log(num_shards, self.fan_out))
        fan_out = math.ceil(num_shards ** (1 / depth))
        return [
            (fan_out**level, fan_out ** (depth - level))
            for level in range(1, depth + 1)
        ]


@dataclass(frozen=True)
class PostingJob:
    """A map-reduce job over the postings of a corpus.

    ``scan`` maps a chunk of documents to postings and any initial results. ``settle`` reduces
    postings sorted by fingerprint to one per fingerprint, and also returns results for the rest.
    ``report`` converts all results for a set of documents, in order, into rows of ``schema``.
    """

    scan: Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]]
    settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    report: Callable[[np.ndarray], pa.Table]
    schema: str

    def run(self, docs: DataFrame, sharding: ShardingConfig) -> DataFrame:
        """Run the job over ``docs`` and return the reported rows."""
        spark = docs.sparkSession
        limit_arrow_batch_bytes(spark)
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        total_bytes = (
            collect_aggregates(texts, size=F.sum(F.octet_length("text")))["size"] or 0
        )
        cores = spark.sparkContext.defaultParallelism
        first_pass, *later_passes = sharding.passes(
            total_bytes // TYPICAL_WORD_BYTES, cores
        )

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                yield from _partition_postings(
                    *self._settled(*self.scan(chunk)), first_pass
                ).to_batches()

        def make_postings_stage(
            shuffle_pass: ShufflePass,
        ) -> Callable[[pa.Table], pa.Table]:
            return lambda shard: _partition_postings(
                *self._settled(*_deserialize_shard(shard)), shuffle_pass
            )

        def repartition_by_doc(shard: pa.Table) -> pa.Table:
            return _partition_results(
                self._settled(*_deserialize_shard(shard))[1], first_pass
            )

        def make_results_stage(
            shuffle_pass: ShufflePass,
        ) -> Callable[[pa.Table], pa.Table]:
            return lambda shard: _partition_results(
                _deduplicate(_deserialize_shard(shard)[0]), shuffle_pass
            )

        def report_shard(shard: pa.Table) -> pa.Table:
            return self.report(_deduplicate(_deserialize_shard(shard)[0]))

        # Sort first: a retried task must emit identical blocks regardless of its input order.
        blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
            emit_postings, _SHUFFLE_BLOCK_SCHEMA
        )
        for stage in [
            *map(make_postings_stage, later_passes),
            repartition_by_doc,
            *map(make_results_stage, later_passes),
        ]:
            blocks = blocks.groupBy("shard").applyInArrow(stage, _SHUFFLE_BLOCK_SCHEMA)
        return blocks.groupBy("shard").applyInArrow(report_shard, self.schema)

    def _settled(
        self, postings: np.ndarray, prior_results: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining, new_results = self.settle(
            postings.take(postings[0].argsort(), axis=1)
        )
        return remaining, _deduplicate(np.hstack([*prior_results, new_results]))


def is_duplicated(fingerprints: np.ndarray) -> np.ndarray:
    """Return a mask of the fingerprints that occur more than once. The input must be sorted."""
    equals_previous = ~is_run_start(fingerprints)
    return equals_previous | np.roll(equals_previous, -1)


def _deduplicate(results: np.ndarray) -> np.ndarray:
    sorted_results = results.take(np.lexsort(results[::-1]), axis=1)
    return sorted_results.compress(is_run_start(*sorted_results), axis=1)


def _partition_postings(
    postings: np.ndarray, results: np.ndarray, shuffle_pass: ShufflePass
) -> pa.Table:
    """Partition by fingerprint. Results pass through, split evenly, until all postings are reduced."""
    return _build_shuffle_blocks(
        postings, _range_partition_ids(postings[0], shuffle_pass), results, shuffle_pass
    )


def _partition_results(results: np.ndarray, shuffle_pass: ShufflePass) -> pa.Table:
    range_ids = _range_partition_ids(combine_hashes([results[0]]), shuffle_pass)
    order = range_ids.argsort(kind="stable")
    return _build_shuffle_blocks(
        results.take(order, axis=1), range_ids[order], results[:, :0], shuffle_pass
    )


def _range_partition_ids(keys: np.ndarray, shuffle_pass: ShufflePass) -> np.ndarray:
    return keys // (2**63 // shuffle_pass[0] + 1)


def _build_shuffle_blocks(
    entries: np.ndarray,
    range_ids: np.ndarray,
    passthrough: np.ndarray,
    shuffle_pass: ShufflePass,
) -> pa.Table:
    """Build one shuffle block per non-empty key range. ``entries`` must be sorted by range."""
    num_ranges, shards_per_range = shuffle_pass
    checksum = int(entries.sum()) + int(passthrough.sum())
    starts = np.flatnonzero(is_run_start(range_ids))
    block_range_ids = (
        range_ids[starts] if len(starts) else np.array([checksum % num_ranges])
    )
    return pa.table(
        {
            "shard": block_range_ids * shards_per_range + checksum % shards_per_range,
            "entries": list(
                map(_serialize_entries, np.split(entries, starts[1:], axis=1))
            ),
            "riders": list(
                map(
                    _serialize_entries,
                    np.array_split(passthrough, len(block_range_ids), axis=1),
                )
            ),
        }
    )


def _deserialize_shard(shard: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return np.hstack(list(map(_deserialize_entries, shard["entries"]))), list(
        map(_deserialize_entries, shard["riders"])
    )


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Delta-encode the sorted first field, then byte-shuffle and compress the entries."""
    encoded = np.array(entries, "<i8", order="C")
    encoded[0, 1:] = np.diff(entries[0])
    byte_planes = (
        encoded.view(np.uint8).reshape(*encoded.shape, 8).transpose(0, 2, 1).tobytes()
    )
    return np.array(encoded.shape, "<i8").tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _deserialize_entries(cell: pa.BinaryScalar) -> np.ndarray:
    buffer = cell.as_buffer()
    num_fields, num_entries = np.frombuffer(buffer, "<i8", 2)
    byte_planes = pa.decompress(
        buffer[_SHAPE_BYTES:], num_fields * num_entries * 8, "zstd", asbytes=True
    )
    interleaved = (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(num_fields, 8, num_entries)
        .transpose(0, 2, 1)
    )
    entries = interleaved.copy().view("<i8").reshape(num_fields, num_entries)
    np.cumsum(entries[0], out=entries[0])
    return entries
