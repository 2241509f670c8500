"""Split CSV files into blocks of raw records, in parallel even within one large file.

Spark's CSV source is unsuitable for review exports. It assumes one column order for all files,
hides each record's field count, and reads a file with quoted line breaks in a single task. Here
each task passes whole byte ranges to Arrow's CSV reader instead. A quick first pass aligns the
ranges to record boundaries; it is skipped when every file fits in one range.
"""

import io
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.filesystem import open_file
from starsift.runtime import choose_partition_count

BLOCKS_SCHEMA = (
    "file_id bigint, file_name string, header array<string>, "
    "lines array<bigint>, records array<array<string>>"
)
MIN_RANGE_BYTES = 2**20
MAX_TASK_BYTES = 64 * 2**20
# A quoted field that is still unterminated after this many bytes is treated as malformed.
MAX_RECORD_BYTES = 64 * 2**20

# Multiple ranges per task reduce skew when file sizes vary.
_RANGES_PER_TASK = 4
_RECORDS_PER_BLOCK = 1_000
_PEEK_BYTES = 2**14
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Sentinel bytes that never occur in valid UTF-8 replace line breaks while a range is parsed.
_BARE_CR = b"\xfc"
_CR = b"\xfd"
_QUOTED_LF = b"\xfe"
_LF = b"\xff"
_MASK_DELIMITERS = bytes.maketrans(b",\r\n", b"\n" + _BARE_CR + _LF)
_UNMASK_DELIMITERS = bytes.maketrans(b"\n" + _BARE_CR + _CR + _QUOTED_LF, b",\r\r\n")
# An opening quote is only recognized at the start of a field; anywhere else it is a literal.
_QUOTES = rb'(?<=[^,\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTES)
_RECORD = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTES)


def parse_records(content: bytes, first_line: int = 1) -> pa.RecordBatch:
    """Parse UTF-8 CSV into non-blank records, each with its starting ``line`` and ``fields``.

    Only LF and CRLF terminate a record; a bare CR is treated as data.
    """
    if first_line == 1:
        content = content.removeprefix(_BYTE_ORDER_MARK)
    masked = (
        _as_valid_utf8(content)
        .replace(b"\r\n", _CR + b"\n")
        .translate(_MASK_DELIMITERS)
    )
    text, offsets = _split_fields(masked)
    line_breaks = np.flatnonzero(text == ord(_LF))
    next_field = offsets.searchsorted(line_breaks, "right")
    ends_record = offsets[next_field] == line_breaks + 1

    text[line_breaks[~ends_record] + 1] = ord(_QUOTED_LF)
    last_byte_offsets = line_breaks[ends_record] - 1
    text[last_byte_offsets[text[last_byte_offsets] == ord(_CR)]] = ord(_LF)
    offsets = offsets - np.flatnonzero(text == ord(_LF)).searchsorted(offsets).astype(
        np.int32
    )
    unmasked = pa.py_buffer(text.tobytes().translate(_UNMASK_DELIMITERS, delete=_LF))
    fields = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), unmasked
    )

    records = pa.ListArray.from_arrays(np.append(0, next_field[ends_record]), fields)
    start_lines = np.append(0, np.flatnonzero(ends_record)[:-1] + 1)
    parsed = pa.record_batch({"line": start_lines + first_line, "fields": records})
    is_non_blank = _non_blank_mask(masked)[start_lines]
    return (
        parsed[: is_non_blank.sum()]
        if is_non_blank[:-1].all()
        else parsed.filter(is_non_blank)
    )


def to_blocks(
    file_id: int, file_name: str, header: pa.RecordBatch, records: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Group data records into :data:`BLOCKS_SCHEMA` rows; a header alone yields an empty block."""
    if not len(header):
        return
    body = records[
        np.searchsorted(records["line"], header["line"][0].as_py(), "right") :
    ]
    for start in range(0, max(len(body), 1), _RECORDS_PER_BLOCK):
        block = body.slice(start, _RECORDS_PER_BLOCK)
        yield pa.record_batch(
            {
                "file_id": pa.array([file_id], pa.int64()),
                "file_name": pa.array([file_name], pa.string()),
                "header": header["fields"],
                "lines": pa.ListArray.from_arrays([0, len(block)], block["line"]),
                "records": pa.ListArray.from_arrays([0, len(block)], block["fields"]),
            }
        )


def read_blocks(
    files: DataFrame,
    range_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the listed CSV files into :data:`BLOCKS_SCHEMA` rows.

    ``range_bytes`` is how much of a file is parsed at a time. By default it is derived from the
    input and cluster sizes; it does not affect the records. If a quoted field is unterminated
    after ``max_record_bytes``, parsing resumes at a later line, so no file can exhaust a
    task's memory.
    """
    total_bytes, max_file_bytes = (
        size or 0 for size in files.agg(F.sum("length"), F.max("length")).first()
    )
    num_partitions = choose_partition_count(
        files.sparkSession, total_bytes, MIN_RANGE_BYTES, MAX_TASK_BYTES
    )
    step = range_bytes or max(
        MIN_RANGE_BYTES, total_bytes // (num_partitions * _RANGES_PER_TASK)
    )
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(step))
    ranges = (
        files.filter(F.col("length") > 0)
        .withColumn("start", F.explode(start_offsets))
        .withColumns(
            {"end": F.least(F.col("start") + step, "length"), "first_line": F.lit(1)}
        )
    )
    if max_file_bytes > step:
        ranges = _align_to_record_boundaries(
            ranges.repartition(num_partitions), max_record_bytes
        )
    return ranges.repartition(num_partitions).mapInArrow(_read_ranges, BLOCKS_SCHEMA)


def _as_valid_utf8(content: bytes) -> bytes:
    try:
        pa.array([content], pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return content.decode(errors="replace").encode()
    return content


def _split_fields(masked: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the unquoted fields, and their offsets.

    Arrow requires a fixed field count, so each field is parsed as a single-column row, which
    leaves quoting unaffected. The last field of each record ends in the LF sentinel.
    """
    rows = b"\n" + masked.replace(_LF, _LF + b"\n") + _LF
    table = csv.read_csv(
        pa.BufferReader(rows),
        csv.ReadOptions(
            column_names=["field"], use_threads=False, block_size=len(rows) + 1
        ),
        csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        csv.ConvertOptions(column_types={"field": pa.binary()}),
    )
    # The empty first row only prevents Arrow from treating U+FEFF as a byte order mark.
    _, offsets, text = table["field"].combine_chunks().buffers()
    offsets = np.frombuffer(offsets, np.int32)[1 : len(table) + 1]
    return np.frombuffer(text, np.uint8)[: offsets[-1]].copy(), offsets


def _non_blank_mask(masked: bytes) -> np.ndarray:
    """Return a boolean mask of non-blank lines, including the line after the last line break."""
    text = np.frombuffer(_LF + masked + _LF, np.uint8)
    first_bytes = text[np.flatnonzero(text == ord(_LF))[:-1] + 1]
    return (first_bytes != ord(_LF)) & (first_bytes != ord(_CR))


def _align_to_record_boundaries(ranges: DataFrame, max_record_bytes: int) -> DataFrame:
    """Align each range's start to its first record, and its end to the next range's start.

    A range either resets the quote state (its end state is independent of its start state), or
    preserves or flips it. A range's start state is therefore the state after the last reset,
    inverted once per subsequent flip. The windows hold only one small row per range.
    """
    probe_schema = "lines bigint, if_plain boolean, if_quoted boolean, resume bigint, skipped bigint"
    probe_udf = F.udf(_probe_range, probe_schema, useArrow=True)
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    resets_state = F.col("probe.if_plain") == F.col("probe.if_quoted")
    flips_at_reset = F.coalesce(
        F.max(F.when(resets_state, F.col("flips"))).over(preceding_window), F.lit(0)
    )
    is_quoted = F.col("is_quoted")
    has_record = ~is_quoted | F.col("probe.resume").isNotNull()
    open_quote_bytes = F.col("start") - F.max(F.when(has_record, F.col("end"))).over(
        preceding_window
    )
    lines_before = F.coalesce(F.sum("probe.lines").over(preceding_window), F.lit(0))
    aligned_columns = {
        "start": F.coalesce(F.when(is_quoted, F.col("probe.resume")), "start"),
        "first_line": lines_before
        + F.when(is_quoted, F.col("probe.skipped")).otherwise(0)
        + 1,
        "is_parsed": has_record | (open_quote_bytes > max_record_bytes),
    }
    return (
        ranges.withColumn("probe", probe_udf("path", "start", "end", "length"))
        .withColumn("flips", F.count_if("probe.if_plain").over(preceding_window))
        .withColumn("is_quoted", (F.col("flips") - flips_at_reset) % 2 == 1)
        .withColumns(aligned_columns)
        .filter("is_parsed")
        .withColumn("end", F.coalesce(F.lead("start").over(file_window), "length"))
        .select(*ranges.columns)
    )


def _probe_range(path: str, start: int, end: int, length: int) -> tuple:
    """Return a range's line count and whether it ends inside quotes for each starting quote state.

    For a start inside quotes, also return the byte and line offsets of its first record, if any.
    """
    if (start, end) == (0, length):
        return 0, False, False, None, 0
    with _open_buffered(path) as stream:
        text, text_end = _read_lines_in_range(stream, start, end), stream.tell()
    if start == 0:
        text = text.removeprefix(_BYTE_ORDER_MARK)
    # The last few lines usually determine the quote state regardless of what precedes them.
    for segment in (text[text.rfind(b"\n", 0, -_PEEK_BYTES) + 1 :], text):
        if_plain, if_quoted = (
            not _BALANCED_QUOTES.fullmatch(quote + segment) for quote in (b"", b'"')
        )
        if if_plain == if_quoted:
            break
    record_tail = _RECORD.match(b'"' + text)
    if not record_tail or record_tail.end() > len(text):
        return text.count(b"\n"), if_plain, if_quoted, None, 0
    resume_offset = text_end - len(text) + record_tail.end() - 1
    return (
        text.count(b"\n"),
        if_plain,
        if_quoted,
        resume_offset,
        record_tail[0].count(b"\n"),
    )


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_buffered(byte_range["path"]) as stream:
            text = _read_lines_in_range(stream, byte_range["start"], byte_range["end"])
            records = parse_records(text, byte_range["first_line"])
            header = _read_header(stream) if byte_range["start"] else records[:1]
        yield from to_blocks(
            byte_range["file_id"], byte_range["file_name"], header, records
        )


def _read_header(stream: BinaryIO) -> pa.RecordBatch:
    """Read a file's first record, which is complete once a second record starts or at EOF."""
    size = _PEEK_BYTES
    while True:
        records = parse_records(text := _read_lines_in_range(stream, 0, size))
        if len(records) > 1 or len(text) < size or size >= MAX_RECORD_BYTES:
            return records[:1]
        size *= 16


def _read_lines_in_range(stream: BinaryIO, start: int, end: int) -> bytes:
    stream.seek(max(start - 1, 0))
    if start > 0:
        stream.readline()
    if stream.tell() >= end:
        return b""
    text = stream.read(end - stream.tell())
    return text if text.endswith(b"\n") else text + stream.readline()


def _open_buffered(path: str) -> BinaryIO:
    return io.BufferedReader(open_file(path), buffer_size=2**16)
