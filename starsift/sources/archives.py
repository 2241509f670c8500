"""Read and extract review exports from ZIP archives.

Archives are rows with an ``archive_id`` and either their ``content`` or a ``path``. Only the
first member of each archive whose name ends in ``.csv`` is used. Large members are streamed, so
task memory does not grow with their uncompressed size.
"""

import hashlib
import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.filesystem import resolve_arrow_path, join, ensure_directory, open_file
from starsift.sources.csv_blocks import BLOCKS_SCHEMA, parse_records, to_blocks
from starsift.sources.landing import land_file, landed_name
from starsift.sources.tables import require_input

OK = "ok"
NO_CSV = "no_csv"
UNREADABLE = "unreadable"
REPORT_SCHEMA = (
    "archive_id bigint, status string, member_name string, "
    "size_bytes bigint, sha256 string, reason string"
)

_CHUNK_BYTES = 2**20
# Errors zipfile raises for truncated, corrupt or encrypted archives, or unsupported compression.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# The bzip2 codec reports corruption as a plain OSError with this message.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


class _Member(NamedTuple):
    """An archive's selected CSV member, open for reading."""

    archive_id: int
    name: str
    size: int
    stream: BinaryIO


_MemberAction = Callable[[_Member], tuple[int, str]]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files under ``folder``. Tasks open them by path, so they may exceed 2 GiB."""
    require_input(spark, folder)
    listing = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    return listing.select(F.xxhash64("path").alias("archive_id"), "path")


def extract_archives(archives: DataFrame, landing_folder: str) -> DataFrame:
    """Extract each valid archive's CSV member to a file when the returned report is evaluated.

    The report has one :data:`REPORT_SCHEMA` row per archive. Previously extracted files are
    checksummed but not rewritten, so a restart or task retry only extracts the missing ones.
    """
    land_member = partial(
        _land_member, ensure_directory(archives.sparkSession, landing_folder)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_process_archive(row, land_member) for row in _iter_rows([batch])],
                arrow_schema,
            )

    return _select_sources(archives).mapInArrow(extract_partition, REPORT_SCHEMA)


def read_archives(
    archives: DataFrame, landing_folder: str, threshold_bytes: int
) -> DataFrame:
    """Decompress each member once into a ``report`` row per archive and a row per CSV ``block``.

    A member of at least ``threshold_bytes`` produces no blocks; it is extracted to a file instead.
    """
    target_dir = ensure_directory(archives.sparkSession, landing_folder)
    schema = f"report struct<{REPORT_SCHEMA}>, block struct<{BLOCKS_SCHEMA}>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_archive(archive: dict) -> Iterator[pa.RecordBatch]:
        blocks = []

        def parse_or_land(member: _Member) -> tuple[int, str]:
            if member.size >= threshold_bytes:
                return _land_member(target_dir, member)
            # Read to EOF so the CRC is verified before any record is emitted.
            size_and_digest = _copy_with_checksum(
                member.stream, content := io.BytesIO()
            )
            records = parse_records(content.getvalue())
            blocks.extend(
                to_blocks(member.archive_id, member.name, records[:1], records)
            )
            return size_and_digest

        yield pa.RecordBatch.from_pylist(
            [{"report": _process_archive(archive, parse_or_land)}], arrow_schema
        )
        for block in blocks:
            null_report = pa.nulls(1, arrow_schema.field("report").type)
            yield pa.record_batch(
                [null_report, block.to_struct_array()], schema=arrow_schema
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.concat_batches(list(read_archive(archive)))
            for archive in _iter_rows(batches)
        )

    return _select_sources(archives).mapInArrow(read_partition, schema)


def _select_sources(archives: DataFrame) -> DataFrame:
    return archives.select(
        "archive_id", "content" if "content" in archives.columns else "path"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _process_archive(archive: dict, action: _MemberAction) -> dict:
    """Apply ``action`` to the CSV member. Corruption is reported; storage errors fail the task."""
    row = {"archive_id": archive["archive_id"]}
    try:
        with _open_member(archive) as member:
            if member is None:
                return row | {
                    "status": NO_CSV,
                    "reason": "No member's name ends in .csv",
                }
            size, digest = action(member)
    except (*_CORRUPTION_ERRORS, OSError) as error:
        if isinstance(error, OSError) and str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
        return row | {
            "status": UNREADABLE,
            "reason": f"{type(error).__name__}: {error}",
        }
    return row | {
        "status": OK,
        "member_name": member.name,
        "size_bytes": size,
        "sha256": digest,
    }


def _open_archive(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file = open_file(archive["path"])
    if file.size() > _CHUNK_BYTES:
        return file
    # Buffer to avoid many reads, and because zipfile may seek before the start of a tiny archive.
    with file:
        return io.BytesIO(file.read())


@contextmanager
def _open_member(archive: dict) -> Iterator[_Member | None]:
    with _open_archive(archive) as source, zipfile.ZipFile(source) as zip_file:
        csv_entries = (
            e for e in zip_file.infolist() if e.filename.lower().endswith(".csv")
        )
        if (entry := next(csv_entries, None)) is None:
            yield None
            return
        if entry.header_offset < 0:
            raise zipfile.BadZipFile("The start of the archive is missing")
        with zip_file.open(entry) as stream:
            yield _Member(
                archive["archive_id"], entry.filename, entry.file_size, stream
            )


def _land_member(folder: str, member: _Member) -> tuple[int, str]:
    filesystem, root = resolve_arrow_path(folder)
    file_key = member.archive_id, posixpath.basename(member.name)
    path = join(root, landed_name(*file_key))
    if filesystem.get_file_info(path).type == FileType.File:
        with filesystem.open_input_file(path) as existing_file:
            return _copy_with_checksum(existing_file)
    with land_file(filesystem, root, *file_key) as output_file:
        return _copy_with_checksum(member.stream, output_file)


def _copy_with_checksum(
    source: BinaryIO, target: BinaryIO | None = None
) -> tuple[int, str]:
    """Read ``source`` to EOF, copying to ``target`` if given, and return its size and SHA-256."""
    size, digest = 0, hashlib.sha256()
    while chunk := source.read(_CHUNK_BYTES):
        size += len(chunk)
        digest.update(chunk)
        if target is not None:
            target.write(chunk)
    return size, digest.hexdigest()
