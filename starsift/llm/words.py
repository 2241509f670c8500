"""Vectorised tokenization and hashing of text batches inside a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import DEFAULTS

# The arrays derived from a chunk of text take about twenty times its size.
CHUNK_BYTES = 4 * 2**20
# Only used to size shuffles; a word plus its separator is at least a third of this.
TYPICAL_WORD_BYTES = 6

WHITESPACE = b" \t\n\v\f\r"

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays, one per sequence position, into non-negative 63-bit fingerprints."""
    parts = iter(parts)
    combined = next(parts).astype(np.uint64)
    for part in parts:
        combined *= _GOLDEN
        combined += part
    return (mix64(combined) >> np.uint64(1)).view(np.int64)


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint the sliding window of ``width`` hashes at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    return combine_hashes(padded[shift : shift + len(hashes)] for shift in range(width))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark does not reject, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw])
    return texts


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, boundaries: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ascending byte offsets."""
    offsets = np.ascontiguousarray(boundaries if len(boundaries) else [0], np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as byte ranges of a shared buffer.

    Text ``i`` spans bytes ``offsets[i]:offsets[i + 1]``, including an appended space, and words
    ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize on the given ASCII separators, which must include the space character."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, offsets = get_bytes_and_offsets(padded)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self) -> pa.LargeBinaryArray:
        """Materialise the words as an Arrow binary array."""
        words_and_gaps = split_bytes(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes``, to 64 bits, reading 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _GOLDEN

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_blocks)
        block_offsets = 8 * (positions_in_runs(extra_blocks) + 1)
        blocks = uint64_view[self.starts[word_idx] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(blocks) + block_offsets.view(np.uint64))
        )
        return hashes

    def windows(
        self, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, text index and start position of every ``width``-word window.

        Windows never cross text boundaries.
        """
        window_counts = np.maximum(self.counts - width + 1, 0)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = positions_in_runs(window_counts)
        return (
            window_fingerprints(hashes, width)[self.bounds[text_idx] + positions],
            text_idx,
            positions,
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, to about ``chunk_bytes`` of ``text``, without splitting a text."""
    pending, bytes_left = [], chunk_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16
        while len(batch):
            cumulative_bytes = np.cumsum(sizes, dtype=np.int64)
            num_rows = min(
                len(batch), int(np.searchsorted(cumulative_bytes, bytes_left)) + 1
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            sizes = sizes[num_rows:]
            bytes_left = bytes_left - cumulative_bytes[num_rows - 1]
            if bytes_left <= 0:
                chunk = pa.concat_batches(pending)
                pending = []
                bytes_left = chunk_bytes
                yield chunk
    if pending:
        yield pa.concat_batches(pending)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already has a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, DEFAULTS[_MAX_BATCH_BYTES_KEY])


def map_text_chunks(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` and ``extra_cols`` as an Arrow UDF."""
    limit_arrow_batch_bytes(docs.sparkSession)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch(list(columns), ["text", *extra_cols])], chunk_bytes
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        "text", *extra_cols
    )
