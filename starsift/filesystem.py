"""File system utilities that use the Hadoop API on the driver and Arrow on executors."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Map Hadoop connector schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)


def join(directory: str, *parts: str) -> str:
    """Join path components with ``/``, regardless of the file system."""
    return posixpath.join(directory, *parts)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its qualified path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return a lazy iterator over the paths matching a glob pattern, in descending name order."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(filesystem.globStatus(hadoop_path) or [])
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or a glob pattern has any match."""
    return count_glob_matches(spark, path) > 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it. For use on executors."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def open_file(qualified_path: str) -> pa.NativeFile:
    """Open a file for random access. For use on executors."""
    filesystem, path = resolve_arrow_path(qualified_path)
    return filesystem.open_input_file(path)


@contextmanager
def create_atomically(filesystem: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success. For use on executors.

    The temporary file is hidden from Spark's file listings and unique to the task attempt, so
    retried and speculative tasks cannot conflict.
    """
    temp_path = join(posixpath.dirname(path), f".{uuid.uuid4().hex}.part")
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
