"""The landing directory for CSV exports awaiting ingestion.

Files written by :func:`land_file` preserve their original ID and name. The stored file name
starts with the ID and its checksum, which prevents accidental matches with other names. The
original name is appended or, if too long, stored in a hidden sidecar file. Any other ``*.csv``
file uses its own name and an ID hashed from its path.
"""

import posixpath
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import (
    resolve_arrow_path,
    create_atomically,
    join,
    ensure_directory,
    open_file,
)
from starsift.runtime import checkpoint
from starsift.sources.tables import require_input

FILES_SCHEMA = "file_id bigint, file_name string, path string, length bigint"
# By default a file stream ignores files a week older than the newest one that it has seen.
MAX_FILE_AGE = "36500d"

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}
_LANDED_NAME = r"\Adelivery(-?\d+)-(\d+)(?:--(.*))?\.csv\z"
# Leaves room for the prefix and extension within the 255-byte file name limit.
_MAX_ENCODED_NAME = 200


def landed_name(file_id: int, file_name: str) -> str:
    """Build a safe file name. URL encoding prevents path traversal via names like ``../x``."""
    encoded_name = quote(file_name, safe="")
    suffix = f"--{encoded_name}" if len(encoded_name) <= _MAX_ENCODED_NAME else ""
    return f"delivery{file_id}-{zlib.crc32(str(file_id).encode())}{suffix}.csv"


def land_file(
    filesystem: FileSystem, landing_dir: str, file_id: int, file_name: str
) -> AbstractContextManager[pa.NativeFile]:
    """Open a landing file for an atomic write within a task. Any sidecar is written first."""
    stored_name = landed_name(file_id, file_name)
    if "--" not in stored_name:
        with create_atomically(
            filesystem, _sidecar_path(join(landing_dir, stored_name))
        ) as sidecar:
            sidecar.write(file_name.encode())
    return create_atomically(filesystem, join(landing_dir, stored_name))


def land_exports(exports_df: DataFrame, landing_dir: str) -> DataFrame:
    """Write each ``(file_id, file_name, content)`` row as a file and return the file listing."""
    target_dir = ensure_directory(exports_df.sparkSession, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(target_dir)
        for batch in batches:
            paths = []
            for file_id, file_name, content in zip(*batch.columns):
                identifiers = file_id.as_py(), file_name.as_py()
                with land_file(filesystem, root, *identifiers) as stream:
                    stream.write(content.as_buffer())
                paths.append(join(target_dir, landed_name(*identifiers)))
            lengths = [content.as_buffer().size for content in batch["content"]]
            yield (
                batch.drop_columns("content")
                .append_column("path", pa.array(paths, pa.string()))
                .append_column("length", pa.array(lengths, pa.int64()))
            )

    contents_df = exports_df.select(
        "file_id", "file_name", F.col("content").cast("binary")
    )
    return checkpoint(contents_df.mapInArrow(write_files, FILES_SCHEMA))


def list_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List non-empty CSV files recursively, in :data:`FILES_SCHEMA`, without opening them."""
    return _with_file_identifiers(_list_files(spark, landing_dir))


def require_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Like :func:`list_exports`, but raise if there are no CSV files or an ID is duplicated."""
    files_df = list_exports(spark, landing_dir)
    if not len(files_df._jdf.inputFiles()):
        raise InputError(f"No CSV input file in {landing_dir}")
    if (
        duplicate := files_df.groupBy("file_id")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise InputError(
            f"Several files in {landing_dir} were delivered with the id {duplicate.file_id}"
        )
    return files_df


def with_empty_files(files_df: DataFrame) -> DataFrame:
    """Add empty files to a listing. Spark indexes them but skips them when scanning."""
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()]
    paths_df = files_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    empty_files_df = paths_df.join(files_df, "path", "left_anti").withColumn(
        "length", F.lit(0)
    )
    return files_df.unionByName(_with_file_identifiers(empty_files_df))


def fingerprint_exports(spark: SparkSession, landing_dir: str) -> str:
    """Return a fingerprint that changes whenever a CSV file is added, modified or removed."""
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(_list_files(spark, landing_dir).agg(digest).first()[0])


def watch_exports(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the :func:`list_exports` listing, emitting each file once regardless of its age."""
    require_input(spark, landing_dir)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(
            **_LISTING_OPTIONS,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
        )
        .load(landing_dir)
    )
    return _with_file_identifiers(file_stream)


def _list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    require_input(spark, landing_dir)
    return spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(landing_dir)


def _with_file_identifiers(files_df: DataFrame) -> DataFrame:
    base_name = F.substring_index("path", "/", -1)
    raw_id, checksum, encoded_name = (
        F.regexp_extract(base_name, _LANDED_NAME, n) for n in (1, 2, 3)
    )
    is_landed = F.crc32(raw_id).cast("string") == checksum
    has_sidecar = is_landed & ~base_name.contains("--")
    name_from_sidecar = F.arrow_udf(_read_sidecars, "string")(
        F.when(has_sidecar, F.col("path"))
    )
    landed_id = F.when(is_landed, raw_id.try_cast("bigint"))
    return files_df.select(
        F.coalesce(landed_id, F.xxhash64("path")).alias("file_id"),
        F.coalesce(
            name_from_sidecar,
            F.when(is_landed, F.try_url_decode(encoded_name)),
            base_name,
        ).alias("file_name"),
        "path",
        "length",
    )


def _sidecar_path(path: str) -> str:
    parent_dir, name = posixpath.split(path)
    return join(parent_dir, f".{name}.name")


def _read_sidecars(paths: pa.Array) -> pa.Array:
    def read_sidecar(path: str) -> str:
        with open_file(_sidecar_path(path)) as sidecar:
            return sidecar.read().decode()

    return pa.array(
        [path and read_sidecar(path) for path in paths.to_pylist()], pa.string()
    )
