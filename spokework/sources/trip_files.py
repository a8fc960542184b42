"""Discover the operator's trip CSV files, infer their layouts and parse them into typed records.

A file's path alone determines whether and how it is loaded. Line 1 is a header whose column names
have varied over the years, so fields are mapped by position.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import create_local_df, select_without_pushdown
from spokework.functions import csv_records as csv
from spokework.functions.station_ids import CUTOVER
from spokework.schemas import REJECTED_LINES_SCHEMA, STRING, make_schema
from spokework.sources.text import read_first_lines, read_lines, read_unnumbered_lines
from spokework.storage import files

FIELDS = {
    "trip_duration": csv.DOUBLE,
    "start_time": csv.TIME,
    "stop_time": csv.TIME,
    "start_station_id": csv.TEXT,
    "start_station_name": csv.TEXT,
    "start_latitude": csv.COORDINATE,
    "start_longitude": csv.COORDINATE,
    "end_station_id": csv.TEXT,
    "end_station_name": csv.TEXT,
    "end_latitude": csv.COORDINATE,
    "end_longitude": csv.COORDINATE,
    "bike_id": csv.LONG,
    "user_type": csv.TEXT,
    "birth_year": csv.INT_TEXT,
    "gender": csv.INT_TEXT,
    "ride_id": csv.TEXT,
    "rideable_type": csv.TEXT,
}

# Field order for each of the two trip file formats.
LAYOUTS = {
    "legacy": """
        trip_duration start_time stop_time
        start_station_id start_station_name start_latitude start_longitude
        end_station_id end_station_name end_latitude end_longitude
        bike_id user_type birth_year gender
    """.split(),
    "modern": """
        ride_id rideable_type start_time stop_time
        start_station_name start_station_id end_station_name end_station_id
        start_latitude start_longitude end_latitude end_longitude
        user_type
    """.split(),
}

_PLACEHOLDER_LINE_NUMBER = 2
_YEAR_MONTH_PATTERN = "[0-9]{4}-?[0-9]{2}"


@dataclass(frozen=True)
class FileNaming:
    """Path patterns that identify trip files in the data folder. `*` does not match a slash.

    Attributes:
        dated_files: Files whose layout is inferred from the year and month in their path. Yearly
            archives store these in monthly folders.
        modern_files: Files that always have the modern layout.
        second_copies: Duplicate files shipped by the source, which are skipped.
        cutover: The first day of the modern layout and the new station IDs.
    """

    dated_files: tuple[str, ...] = ("20*tripdata/*/*.csv",)
    modern_files: tuple[str, ...] = ("2024*tripdata*.csv",)
    second_copies: tuple[str, ...] = (
        "2013-bikeshare-tripdata/2013*-bikeshare-tripdata*.csv",
        "2018-bikeshare-tripdata/2018*-bikeshare-tripdata*.csv",
    )
    cutover: date = CUTOVER


DEFAULT_NAMING = FileNaming()


def is_duplicate_file(path: Column, naming: FileNaming = DEFAULT_NAMING) -> Column:
    """Check whether a path matches a known duplicate file shipped by the source."""
    return _matches(path, naming.second_copies)


def infer_layout(path: Column, naming: FileNaming = DEFAULT_NAMING) -> Column:
    """Return 'legacy' or 'modern' for a loadable path, otherwise null."""
    is_modern = _extract_year_month(path) >= naming.cutover.strftime("%Y%m")
    layout_by_date = F.get(F.lit(["legacy", "modern"]), is_modern.cast("int"))
    return (
        F.when(is_duplicate_file(path, naming), None)
        .when(_matches(path, naming.dated_files), layout_by_date)
        .when(_matches(path, naming.modern_files), "modern")
    )


def count_data_lines(lines: DataFrame) -> DataFrame:
    """Count each file's non-header lines as `data_lines`, including invalid lines."""
    return lines.groupBy("file_path").agg(
        F.count_if(F.col("line_number") > 1).alias("data_lines")
    )


def classify_files(
    files_df: DataFrame, naming: FileNaming = DEFAULT_NAMING
) -> DataFrame:
    """Add the year, month, layout and `status` (load, duplicate or ignored) of each `file_path`."""
    path = F.col("file_path")
    year_month = _extract_year_month(path)
    layout = infer_layout(path, naming)
    status = F.when(layout.isNotNull(), "load").when(
        is_duplicate_file(path, naming), "duplicate"
    )
    return files_df.select(
        path,
        year_month.substr(1, 4).cast("int").alias("file_year"),
        year_month.substr(5, 2).cast("int").alias("file_month"),
        status.otherwise("ignored").alias("status"),
        layout.alias("layout"),
        *files_df.drop("file_path").columns,
    )


def trip_file_manifest(
    lines: DataFrame, naming: FileNaming = DEFAULT_NAMING
) -> DataFrame:
    """Build a manifest with each source file's classification and data line count."""
    return classify_files(count_data_lines(lines), naming)


def parse_trip_lines(
    lines: DataFrame, naming: FileNaming = DEFAULT_NAMING
) -> DataFrame:
    """Parse the data lines of loadable files into typed `FIELDS`, setting `reason` if invalid."""
    with_layout = select_without_pushdown(
        lines, lines.columns, {"layout": infer_layout(F.col("file_path"), naming)}
    )
    data_lines = with_layout.filter(
        (F.col("line_number") > 1) & F.col("layout").isNotNull()
    )
    return csv.parse_records(data_lines, FIELDS, LAYOUTS).drop("layout")


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records, typed but not yet cleaned, with their source file."""
    return parsed.filter(F.col("reason").isNull()).drop(
        "line_number", "line_text", "reason"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their source location and rejection `reason`."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *REJECTED_LINES_SCHEMA.fieldNames()
    )


def parse_dockless_candidates(
    lines: DataFrame, naming: FileNaming = DEFAULT_NAMING
) -> DataFrame:
    """Return valid records that may lack a station ID, filtering out other lines before parsing.

    No layout starts or ends with a station ID, so a null ID appears as `,,` or the null marker.
    """
    line = F.col("line_text")
    candidates = lines.filter(line.contains(",,") | line.contains(csv.NULL_MARKER))
    return filter_valid_records(parse_trip_lines(candidates, naming))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `file_path` of every file in a data folder."""
    return create_local_df(
        spark,
        zip(files.list_files_recursive(spark, folder)),
        make_schema(file_path=STRING),
    )


def find_trip_files(
    spark: SparkSession,
    folder: str,
    known_files: DataFrame | None = None,
    naming: FileNaming = DEFAULT_NAMING,
) -> list[str]:
    """Return the loadable trip file paths in a data folder, excluding those in `known_files`."""
    return collect_loadable_paths(list_files(spark, folder), known_files, naming)


def collect_loadable_paths(
    files_df: DataFrame,
    known_files: DataFrame | None = None,
    naming: FileNaming = DEFAULT_NAMING,
) -> list[str]:
    """Collect the `file_path` values of loadable trip files, excluding those in `known_files`."""
    loadable = files_df.filter(infer_layout(F.col("file_path"), naming).isNotNull())
    if known_files is not None:
        loadable = loadable.join(known_files, "file_path", "left_anti")
    return sorted({row["file_path"] for row in loadable.collect()})


def read_trip_files(
    spark: SparkSession, folder: str, naming: FileNaming = DEFAULT_NAMING
) -> DataFrame:
    """Read valid records from all trip files in a data folder, combining both layouts.

    Headers fail validation and are dropped, so files can be read directly without line numbers.
    Only files whose first line looks like a valid trip are numbered, so that line can be skipped.
    """
    names = find_trip_files(spark, folder, naming=naming)
    first_lines = read_first_lines(spark, folder, names)
    ambiguous_headers = first_lines.filter(
        csv.matches_any_layout(F.col("line_text"), FIELDS, LAYOUTS)
    )
    ambiguous_paths = {
        row["file_path"] for row in ambiguous_headers.select("file_path").collect()
    }
    lines = read_unnumbered_lines(spark, folder, sorted(set(names) - ambiguous_paths))
    lines = lines.withColumn("line_number", F.lit(_PLACEHOLDER_LINE_NUMBER))
    if ambiguous_paths:
        lines = lines.unionByName(read_lines(spark, folder, sorted(ambiguous_paths)))
    return filter_valid_records(parse_trip_lines(lines, naming))


def _matches(path: Column, patterns: Sequence[str]) -> Column:
    alternatives = [
        "[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    ]
    return (
        path.rlike(rf"\A(?:{'|'.join(alternatives)})\z") if patterns else F.lit(False)
    )


def _extract_year_month(path: Column) -> Column:
    """Extract the first year and month in a path as `YYYYMM`, or null if there is no match."""
    first_match = F.get(F.regexp_extract_all(path, F.lit(_YEAR_MONTH_PATTERN), 0), 0)
    return F.replace(first_match, F.lit("-"))
