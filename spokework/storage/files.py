"""File utilities for any filesystem that Spark is configured to use.

Table directory listings and commit markers use Spark's Hadoop client. Raw files are accessed
through Arrow by fully qualified path, because the Hadoop client is unavailable in Python tasks.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 * 2**20


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, failing if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def unique_path(parent: str, label: str) -> str:
    """Generate a path under `parent` that is unique across runs."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it when the context exits."""
    path = unique_path(parent, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def resolve_arrow_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and the path within it."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, relative_path = remainder.removeprefix("//").partition("/")
    scheme = "s3" if scheme == "s3a" else scheme
    fs, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, f"{root.rstrip('/')}/{relative_path}"


def open_file(path: str):
    """Open a qualified path as a seekable binary reader. Safe to call in executor tasks."""
    fs, fs_path = resolve_arrow_filesystem(path)
    return fs.open_input_file(fs_path)


def get_file_size(path: str) -> int:
    """Return the size in bytes of the file at a qualified path."""
    fs, fs_path = resolve_arrow_filesystem(path)
    return fs.get_file_info(fs_path).size


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over a binary stream in chunks of up to `CHUNK_BYTES`."""
    return iter(lambda: stream.read(CHUNK_BYTES), b"")


def publish_file(temp_path: str, path: str) -> None:
    """Atomically move a completed file to its final path, so readers never see a partial file."""
    fs, source_path = resolve_arrow_filesystem(temp_path)
    fs.move(source_path, resolve_arrow_filesystem(path)[1])


def write_file_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it, so a failed task leaves no partial file at `path`."""
    fs, target_path = resolve_arrow_filesystem(path)
    parent = posixpath.dirname(target_path)
    fs.create_dir(parent)
    temp_path = unique_path(parent, ".unfinished")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as sink:
        sink.writelines(chunks)
    fs.move(temp_path, target_path)


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted relative paths of all files under a directory, including hidden files."""
    fs, root = resolve_arrow_filesystem(qualify_path(spark, folder))
    entries = fs.get_file_info(arrow_fs.FileSelector(root, recursive=True))
    return sorted(
        info.path[len(root) :].lstrip("/") for info in entries if info.is_file
    )
