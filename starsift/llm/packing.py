"""Pack documents into training sequences with little padding, as a cutting-stock problem.

:func:`tokenize_and_split` tokenizes documents and splits only those longer than a sequence.
:func:`pack_pieces` counts the pieces by length, solves for patterns on that histogram, and
assigns the ranked pieces of each length to the patterns' slots. :func:`build_sequences`
concatenates them. Token ids are stored as binary values of little-endian unsigned 32-bit
integers, which a data loader reads with ``numpy.frombuffer(ids, "<u4")``.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.llm.cutting_stock import cut_stock, merge_sizes
from starsift.llm.frames import checkpoint_and_cleanup, unique_column_name
from starsift.llm.tokenizing import ID_BYTES, BatchTokenizer
from starsift.llm.words import (
    split_bytes,
    iter_chunks,
    limit_arrow_batch_bytes,
    positions_in_runs,
)
from starsift.operators.ranking import with_group_row_number
from starsift.runtime import new_scratch_path

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ("size", "first_place", "last_place", "per_sequence", "first_sequence")
_PIECES_PER_BATCH = 512
# Longer sequences are planned in units of several tokens, which bounds the histogram.
_MAX_UNITS = 4096


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it every ``sequence_tokens`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (its token offset in the document),
    ``length``, ``doc_tokens`` and ``ids``. The tokenizer file is read on the driver.

    A null or empty text yields only the EOS token; long texts are not truncated. Every row is a
    document, even with a duplicate or null id, so all copies in a mix are packed. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    limit_arrow_batch_bytes(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in iter_chunks(batches):
            tokenizer = tokenizer or BatchTokenizer.parse(tokenizer_config)
            pieces = _tokenize_and_split_chunk(
                chunk, tokenizer, eos_id, sequence_tokens
            )
            yield from pieces.to_batches(_PIECES_PER_BATCH)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, size_classes: int = 256
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and each piece's ``offset`` within it, leaving no gaps.

    For planning, lengths are rounded up to ``size_classes`` values, chosen to keep padding low.
    This bounds the size of the linear program. Pieces in a class are ranked by id and start, so
    the result is deterministic, except that duplicate pieces tie and may swap positions.

    The pieces are written once to the shared scratch directory, which the result reads from.
    Other columns pass through unless an added column has the same name. Empty input returns an
    empty DataFrame.
    """
    spark = pieces.sparkSession
    id_col = unique_column_name(pieces, "piece")
    scratch_path = new_scratch_path(spark, "pieces")
    unassigned = pieces.drop("sequence_id", "offset")
    numbered = unassigned.withColumn(id_col, F.monotonically_increasing_id())
    numbered.write.option("parquet.block.size", 32 * 2**20).parquet(
        scratch_path, compression="zstd"
    )
    staged = spark.read.schema(numbered.schema).parquet(scratch_path)

    capacity = min(_MAX_UNITS, sequence_tokens)
    is_valid_length = F.col("length").between(1, sequence_tokens)
    units = F.when(
        is_valid_length, F.ceil(F.col("length") * capacity / sequence_tokens)
    ).alias("units")
    piece_sizes = staged.select(
        F.col(id_col).alias("piece"), "doc_id", "start", "length", units
    )
    histogram = piece_sizes.groupBy("units").count().toArrow().sort_by("units")
    if histogram["units"].null_count:
        raise InputError(f"Every piece needs a length from 1 to {sequence_tokens}")
    plan = _plan_packing(histogram, capacity, size_classes)
    classes, slots = (F.broadcast(spark.createDataFrame(table)) for table in plan)

    order_by = [F.col(name) for name in ("doc_id", "start", "length", "piece")]
    sequence_index = F.call_function(
        "div", F.col("place") - F.col("first_place"), F.col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "place")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    assignments = (
        with_group_row_number(piece_sizes.join(classes, "units"), "size", order_by)
        .join(slots, "size")
        .filter(F.col("place").between(F.col("first_place"), F.col("last_place")))
        .withColumn("sequence_id", F.col("first_sequence") + sequence_index)
        .select(F.col("piece").alias(id_col), "sequence_id", offset.alias("offset"))
    )
    return staged.join(checkpoint_and_cleanup(assignments), id_col).drop(id_col)


def build_sequences(
    packed_pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, and ``pieces`` for masking."""
    piece = F.struct("offset", "length", "doc_id", "start")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(piece.alias("piece"), "ids"))).alias(
            "parts"
        ),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, sequence_tokens * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    pieces = F.col("parts.piece").alias("pieces")
    return sequences.select("sequence_id", padded.alias("ids"), "n_tokens", pieces)


def _tokenize_and_split_chunk(
    chunk: pa.RecordBatch, tokenizer: BatchTokenizer, eos_id: int, sequence_tokens: int
) -> pa.Table:
    ids, offsets = tokenizer.encode(chunk["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    token_counts = np.diff(offsets) + 1
    pieces_per_doc = -(-token_counts // sequence_tokens)
    doc_indices = np.repeat(np.arange(len(chunk)), pieces_per_doc)
    starts = positions_in_runs(pieces_per_doc) * sequence_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, sequence_tokens)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths)]) * ID_BYTES
    return pa.table(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": split_bytes(ids.view(np.uint8), byte_offsets).cast(pa.binary()),
        }
    )


def _plan_packing(
    histogram: pa.Table, capacity: int, size_classes: int
) -> tuple[pa.Table, pa.Table]:
    """Return tables mapping lengths to size classes, and each class's rank ranges to sequences.

    Both tables are bounded by the capacity and the number of classes, regardless of corpus size.
    """
    units, piece_counts = (column.to_numpy() for column in histogram.columns)
    sizes, demand = merge_sizes(units, piece_counts, size_classes)
    classes = pa.table({"units": units, "size": sizes[sizes.searchsorted(units)]})
    slots = []
    assigned = np.zeros(len(sizes), np.int64)
    num_sequences = 0
    for pattern, count in cut_stock(sizes, demand, capacity):
        last_ranks = assigned + pattern * count
        slot_columns = [
            sizes,
            assigned + 1,
            last_ranks,
            pattern,
            np.full(len(sizes), num_sequences),
        ]
        slots.extend(np.column_stack(slot_columns)[pattern > 0])
        assigned = last_ranks
        num_sequences = num_sequences + count
    return classes, pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
