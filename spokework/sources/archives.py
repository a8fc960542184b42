"""Read and extract downloaded ZIP archives of trip files.

A yearly archive can be several gigabytes and is not splittable by byte range, but its members can
be read independently. Tasks therefore receive (archive, member) pairs, seek to their members and
stream them in chunks. Archives and members are never fully loaded into memory.
"""

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokework.frames import create_local_df, get_target_parallelism
from spokework.schemas import BINARY, INT, LONG, STRING, make_schema
from spokework.sources.text import decode_line, iter_line_batches
from spokework.sources.trip_files import (
    DEFAULT_NAMING,
    FileNaming,
    is_duplicate_file,
    infer_layout,
)
from spokework.storage import files
from spokework.storage.scratch import pinned

# Errors raised by corrupt, encrypted or unsupported archives. Storage errors are deliberately
# excluded: they should fail the task so that Spark retries it, not mark the archive as unreadable.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    ValueError,
    RuntimeError,
)

# An empty archive is so short that `zipfile` seeks to a negative offset, which Arrow rejects.
_EMPTY_ARCHIVE = b"PK\x05\x06" + bytes(18)

_ENTRIES_SCHEMA = make_schema(archive_name=STRING, entry=INT)
_MEMBERS_SCHEMA = make_schema(
    archive_name=STRING, entry=INT, member_path=STRING, size_bytes=LONG, sha256=STRING
)
_MEMBER_LINES_SCHEMA = make_schema(
    archive_name=STRING, file_path=STRING, line_number=LONG, line_text=BINARY
)

BatchIterator = Iterator[pa.RecordBatch]


class ArchiveReader:
    """Reader that validates every file under a folder as a ZIP archive once, regardless of its name.

    Attributes:
        members: One row per file in a valid archive, with `member_path`, `size_bytes`, `sha256`
            and `status`: 'duplicate' for redundant copies shipped by the source, otherwise
            'extracted'. An archive with any corruption has a single 'unreadable' row instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, naming: FileNaming = DEFAULT_NAMING
    ):
        self.spark = spark
        self.naming = naming
        self.folder = files.qualify_path(spark, folder)
        entries = pinned(self._entries())
        self._tasks = min(get_target_parallelism(spark), max(entries.count(), 1))
        self._inventory = pinned(self._inspect(entries))
        self.members = self._inventory.drop("entry")

    def unreadable(self) -> DataFrame:
        """Return the `archive_name` of each unreadable archive, which must be downloaded again."""
        return self.members.filter(F.col("status") == "unreadable").select(
            "archive_name"
        )

    def extract(self, data_folder: str) -> None:
        """Write the members with status 'extracted' to `data_folder`. This is idempotent."""
        files.make_folder(self.spark, data_folder)
        write_members = partial(
            _extract_members, self.folder, files.qualify_path(self.spark, data_folder)
        )
        entries_to_extract = self._spread(
            self._inventory.filter(F.col("status") == "extracted")
        )
        entries_to_extract.mapInArrow(write_members, _ENTRIES_SCHEMA).write.format(
            "noop"
        ).mode("append").save()

    def trip_lines(self, small_member_bytes: int = 4 * 2**20) -> DataFrame:
        """Read the numbered lines of loadable trip files directly from the valid archives.

        Each member is decompressed by a single task. To avoid skew in the far more expensive
        parsing step, lines are repartitioned if their member exceeds both the average bytes per
        task and `small_member_bytes`.
        """
        loadable = self._inventory.filter(
            infer_layout(F.col("member_path"), self.naming).isNotNull()
        )
        num_tasks = get_target_parallelism(self.spark)
        size = F.col("size_bytes")
        total_bytes, max_bytes = loadable.agg(F.sum(size), F.max(size)).first()
        threshold = max((total_bytes or 0) // num_tasks, small_member_bytes)

        read_members = partial(_read_lines, self.folder)
        lines = self._spread(loadable.filter(size <= threshold)).mapInArrow(
            read_members, _MEMBER_LINES_SCHEMA
        )
        if (max_bytes or 0) > threshold:
            skewed = self._spread(loadable.filter(size > threshold)).mapInArrow(
                read_members, _MEMBER_LINES_SCHEMA
            )
            lines = lines.unionByName(skewed.repartition(num_tasks, "line_number"))
        return lines.withColumn("line_text", decode_line(F.col("line_text")))

    def _entries(self) -> DataFrame:
        names = zip(files.list_files_recursive(self.spark, self.folder))
        archives = create_local_df(self.spark, names, make_schema(archive_name=STRING))
        return archives.mapInArrow(partial(_list_entries, self.folder), _ENTRIES_SCHEMA)

    def _inspect(self, entries: DataFrame) -> DataFrame:
        member_metadata = self._spread(entries).mapInArrow(
            partial(_verify, self.folder), _MEMBERS_SCHEMA
        )
        archive_window = Window.partitionBy("archive_name")
        flagged_members = member_metadata.withColumns(
            {
                "intact": F.bool_and(F.col("sha256").isNotNull()).over(archive_window),
                "first": F.row_number().over(archive_window.orderBy("entry")) == 1,
            }
        )
        is_intact = F.col("intact")
        path = F.col("member_path")
        status = F.when(~is_intact, "unreadable").when(
            is_duplicate_file(path, self.naming), "duplicate"
        )
        return flagged_members.filter(is_intact | F.col("first")).select(
            "archive_name",
            "entry",
            F.when(is_intact, path).alias("member_path"),
            status.otherwise("extracted").alias("status"),
            F.when(is_intact, F.col("size_bytes")).alias("size_bytes"),
            F.when(is_intact, F.col("sha256")).alias("sha256"),
        )

    def _spread(self, entries: DataFrame) -> DataFrame:
        """Repartition entries evenly and sort each partition so a task opens each archive once."""
        keys = _ENTRIES_SCHEMA.fieldNames()
        return (
            entries.select(*keys)
            .repartition(self._tasks, *keys)
            .sortWithinPartitions(*keys)
        )


def _list_entries(folder: str, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for name in batch["archive_name"].to_pylist():
            with files.open_file(f"{folder}/{name}") as stream:
                entries = _list_file_entry_indices(stream)
            yield pa.record_batch(
                [[name] * len(entries), entries], to_arrow_schema(_ENTRIES_SCHEMA)
            )


def _list_file_entry_indices(stream: BinaryIO) -> list[int | None]:
    """Return each file's index in the ZIP central directory, or `[None]` if it is unreadable."""
    if stream.read(len(_EMPTY_ARCHIVE)) == _EMPTY_ARCHIVE:
        return []
    try:
        paths = zipfile.ZipFile(stream).namelist()
    except _CORRUPT_ARCHIVE_ERRORS:
        return [None]
    return [index for index, path in enumerate(paths) if not path.endswith("/")]


def _open_members(
    folder: str, batch: pa.RecordBatch
) -> Iterator[tuple[dict, zipfile.ZipFile, zipfile.ZipInfo]]:
    """Yield each row in a batch of entries with its open archive and `ZipInfo`."""
    for name, rows in groupby(batch.to_pylist(), itemgetter("archive_name")):
        with files.open_file(f"{folder}/{name}") as stream, zipfile.ZipFile(
            stream
        ) as archive:
            for row in rows:
                yield row, archive, archive.infolist()[row["entry"]]


def _verify(folder: str, batches: BatchIterator) -> BatchIterator:
    """Read each member in full to verify its CRC. Corrupt entries get a null `sha256`."""
    for batch in batches:
        rows = batch.filter(batch["entry"].is_null()).to_pylist()
        for row, archive, info in _open_members(folder, batch.drop_null()):
            rows.append(row | _get_member_metadata(archive, info))
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_MEMBERS_SCHEMA))


def _extract_members(folder: str, target: str, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for _, archive, info in _open_members(folder, batch):
            with archive.open(info) as member:
                files.write_file_atomically(
                    f"{target}/{_sanitize_member_path(info.filename)}",
                    files.iter_chunks(member),
                )
        yield batch


def _read_lines(folder: str, batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        for row, archive, info in _open_members(folder, batch):
            source_columns = {
                "archive_name": row["archive_name"],
                "file_path": info.filename,
            }
            with archive.open(info) as member:
                yield from iter_line_batches(member, **source_columns)


def _get_member_metadata(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> dict:
    digest, size = hashlib.sha256(), 0
    try:
        with archive.open(info) as member:
            for chunk in files.iter_chunks(member):
                digest.update(chunk)
                size += len(chunk)
    except _CORRUPT_ARCHIVE_ERRORS:
        return {}
    except OSError as error:
        # bzip2 reports corrupt data as an OSError with this message.
        if error.args != ("Invalid data stream",):
            raise
        return {}
    return {
        "member_path": info.filename,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
    }


def _sanitize_member_path(member_path: str) -> str:
    """Remove empty, `.` and `..` segments to prevent path traversal outside the data folder."""
    return "/".join(
        part for part in member_path.split("/") if part not in ("", ".", "..")
    )
