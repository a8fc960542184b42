"""Read text files as rows of `file_path`, `line_number` and `line_text`.

Spark reads a large file in parallel blocks and does not provide line numbers. When they are needed,
each line is staged with its block offset and a counter that is consecutive within the block. The
per-block line counts then give each block's starting line number. Lines are not shuffled or sorted.
"""

import codecs
import io
import posixpath
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokework.frames import create_local_df, union_all
from spokework.functions.joins import broadcast_if_small
from spokework.schemas import BINARY, LINES_SCHEMA, LONG, STRING, make_schema
from spokework.storage import files
from spokework.storage.scratch import scratch_path, materialize_parquet

# Block size for files that Spark's built-in reader cannot read.
BLOCK_BYTES = 128 * 2**20

# Spark assigns staged files to tasks by size, but parsing cost scales with line count. Small files
# without dictionary encoding keep file size proportional to line count.
_STAGING = {"maxRecordsPerFile": 100_000, "parquet.enable.dictionary#value": False}

# A line's source file is identified by its encoded `uri` if Spark read it, otherwise by its `name`.
_BLOCK = ["uri", "name", "block"]
_SCANNED = make_schema(uri=STRING, name=STRING, block=LONG, counter=LONG, value=STRING)


class NumberedTextFiles:
    """Text files staged once to assign line numbers. Paths in `names` are relative to `folder`.

    Attributes:
        lines: One row per line, including the raw `value` and `data_lines_before`, the total
            number of non-header lines in files whose paths sort earlier.
        sizes: One row per `file_path`, with its non-header line count in `data_lines`.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        folder = files.qualify_path(spark, folder)
        staged = materialize_parquet(
            _scan_files(spark, folder, names), scratch_path(spark, "lines"), **_STAGING
        )
        running_line_count = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("block")
        )
        lines_before_file = F.sum("data_lines").over(
            Window.orderBy("file_path")
        ) - F.col("in_file")
        blocks = broadcast_if_small(
            staged.groupBy(*_BLOCK)
            .agg(F.count("*").alias("lines"), F.max("counter").alias("last"))
            .withColumn("file_path", _file_path(folder))
            .withColumn(
                "data_lines", F.col("lines") - (F.col("block") == 0).cast("long")
            )
            .coalesce(1)
            .withColumn(
                "in_file", F.sum("data_lines").over(Window.partitionBy("file_path"))
            )
            .withColumns(
                {
                    "shift": running_line_count - F.col("last"),
                    "data_lines_before": lines_before_file,
                }
            )
        )
        self.lines = staged.join(blocks, _BLOCK).select(
            "file_path",
            (F.col("counter") + F.col("shift")).alias("line_number"),
            decode_line(F.col("value")).alias("line_text"),
            "value",
            "data_lines_before",
        )
        line_counts = blocks.filter("block = 0").selectExpr(
            "file_path", "in_file AS data_lines"
        )
        self.sizes = (
            _create_file_paths_df(spark, names)
            .join(line_counts, "file_path", "left")
            .fillna(0)
            .coalesce(1)
        )


def read_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read text files with line numbers. Paths in `names` are relative to `folder`."""
    return NumberedTextFiles(spark, folder, names).lines.select(
        *LINES_SCHEMA.fieldNames()
    )


def read_unnumbered_lines(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Return `file_path` and `line_text` for every line, without staging the files."""
    folder = files.qualify_path(spark, folder)
    line = decode_line(F.col("value")).alias("line_text")
    return _scan_files(spark, folder, names).select(_file_path(folder), line)


def read_first_lines(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Return `file_path` and `line_text` for each file's first line, without reading the rest."""
    folder = files.qualify_path(spark, folder)

    def read_first_line(name: str) -> bytes:
        with io.BufferedReader(files.open_file(f"{folder}/{name}")) as stream:
            return stream.readline().removeprefix(codecs.BOM_UTF8).removesuffix(b"\n")

    def read_batch(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_first_line, paths.to_pylist()), pa.binary())

    raw_line = F.arrow_udf(read_batch, BINARY).asNondeterministic()("file_path")
    lines = _create_file_paths_df(spark, names).withColumn("line_text", raw_line)
    return lines.withColumn("line_text", decode_line(F.col("line_text")))


def relative_path(uri: Column, folder: str) -> Column:
    """Convert an encoded URI from a file scan to a `file_path` relative to a qualified folder."""
    depth = len([part for part in folder.split("/") if part])
    encoded = F.regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_path")


def decode_line(raw_line: Column) -> Column:
    """Decode a line as UTF-8, replacing invalid bytes and stripping the CR of a CRLF line ending."""
    text = F.make_valid_utf8(raw_line.cast("string"))
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def iter_line_batches(
    stream: BinaryIO, **constant_columns: str | int
) -> Iterator[pa.RecordBatch]:
    """Split a byte stream of any length into numbered raw lines, a few megabytes at a time."""
    line_number, remainder = 1, b""
    while (chunk := stream.read(files.CHUNK_BYTES)) or remainder:
        *lines, remainder = (remainder + (chunk or b"\n")).split(b"\n")
        columns = {
            name: pa.repeat(value, len(lines))
            for name, value in constant_columns.items()
        }
        columns["line_number"] = pa.array(
            np.arange(line_number, line_number + len(lines), dtype=np.int64)
        )
        columns["line_text"] = pa.array(lines, pa.binary())
        line_number += len(lines)
        yield pa.record_batch(columns)


def _is_spark_readable(name: str) -> bool:
    """Return whether Spark's built-in reader can read the file.

    Spark silently skips file names starting with `.` or `_`, and Hadoop cannot open paths that
    contain a colon.
    """
    return not posixpath.basename(name).startswith((".", "_")) and ":" not in name


def _create_file_paths_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return create_local_df(spark, zip(names), make_schema(file_path=STRING))


def _file_path(folder: str) -> Column:
    path_from_uri = F.when(F.col("name") == "", relative_path(F.col("uri"), folder))
    return path_from_uri.otherwise(F.col("name")).alias("file_path")


def _scan_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    dfs = [create_local_df(spark, [], _SCANNED)]
    if spark_paths := [
        files.escape_glob(f"{folder}/{name}")
        for name in names
        if _is_spark_readable(name)
    ]:
        scanned = spark.read.text(spark_paths, lineSep="\n").select(
            "_metadata.file_path",
            F.lit(""),
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
            "value",
        )
        dfs.append(scanned.toDF(*_SCANNED.fieldNames()))
    if fallback_names := [name for name in names if not _is_spark_readable(name)]:
        dfs.append(_scan_with_arrow(spark, folder, fallback_names))
    return union_all(dfs)


def _scan_with_arrow(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Scan files in blocks with Arrow. As in Spark, a line belongs to the block it starts in."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            name, block_start, block_end = row.values()
            with io.BufferedReader(files.open_file(f"{folder}/{name}")) as stream:
                start, end = (
                    _find_next_line_start(stream, offset)
                    for offset in (block_start, block_end)
                )
                block_stream = stream.raw.get_stream(start, end - start)
                yield from iter_line_batches(
                    block_stream, uri="", name=name, block=block_start
                )

    sizes = {name: files.get_file_size(f"{folder}/{name}") for name in names}
    blocks = [
        (name, offset, min(offset + BLOCK_BYTES, size))
        for name, size in sizes.items()
        for offset in range(0, size, BLOCK_BYTES)
    ]
    raw_schema = make_schema(
        uri=STRING, name=STRING, block=LONG, line_number=LONG, line_text=BINARY
    )
    blocks_df = create_local_df(
        spark, blocks, make_schema(name=STRING, block=LONG, stop=LONG)
    )
    lines = blocks_df.mapInArrow(read_blocks, raw_schema).toDF(*_SCANNED.fieldNames())
    return lines.withColumn("value", F.col("value").cast(STRING))


def _find_next_line_start(stream: BinaryIO, place: int) -> int:
    return place and stream.seek(place - 1) + len(stream.readline())
