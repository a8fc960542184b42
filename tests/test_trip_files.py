"""Tests for trip file selection, parsing and cleaning."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spokework import schemas, sql
from spokework.functions.station_ids import normalize_station_id
from spokework.operators.cleaning import clean_trips
from spokework.sources import trip_files
from tests.raw_files import (
    LEGACY_PATH,
    MODERN_PATH,
    make_csv_text,
    make_trip_line,
    write_file,
)
from tests.support import make_df, collect_sorted_rows, trip, make_trips_df


def parse_and_clean_trips(spark, *lines):
    numbered_lines = (
        {"file_path": LEGACY_PATH, "line_number": line_number, "line_text": line}
        for line_number, line in enumerate(lines, 2)
    )
    parsed_df = trip_files.parse_trip_lines(
        make_df(spark, schemas.LINES_SCHEMA, numbered_lines)
    )
    return clean_trips(parsed_df).orderBy("line_number").collect()


def test_manifest_derives_status_and_layout_from_path(spark):
    expected = [
        (
            "2013-bikeshare-tripdata/201306-bikeshare-tripdata.csv",
            2013,
            6,
            "duplicate",
            None,
        ),
        (
            "2013-bikeshare-tripdata/201806-bikeshare-tripdata.csv",
            2018,
            6,
            "ignored",
            None,
        ),
        (
            "2014-bikeshare-tripdata/201402-bikeshare-tripdata.csv",
            2014,
            2,
            "ignored",
            None,
        ),
        ("2014-x-tripdata/2_February/2014-02 - trips.csv", 2014, 2, "load", "legacy"),
        ("2014-x-tripdata/a/b/201402.csv", 2014, 2, "ignored", None),
        ("2014-x-tripdata/misc/undated.csv", None, None, "ignored", None),
        ("2021-x-tripdata/1/202101.csv", 2021, 1, "load", "legacy"),
        ("2021-x-tripdata/2/202102.CSV", 2021, 2, "ignored", None),
        ("2021-x-tripdata/2/202102.csv", 2021, 2, "load", "modern"),
        ("2024-x-tripdata.csv", None, None, "load", "modern"),
    ]
    headers = (
        {"file_path": row[0], "line_number": 1, "line_text": ""} for row in expected
    )
    manifest_df = trip_files.trip_file_manifest(
        make_df(spark, schemas.LINES_SCHEMA, headers)
    )
    assert collect_sorted_rows(manifest_df) == [(*row, 0) for row in expected]


def test_reads_legacy_and_modern_layouts_into_one_dataframe(spark, tmp_path):
    # Line 1 is the header even if it looks like a trip record. The truncated line is synthetic.
    write_file(
        tmp_path,
        LEGACY_PATH,
        "\n".join([make_trip_line(), make_trip_line(), '5,"cut', make_trip_line()]),
    )
    write_file(
        tmp_path,
        MODERN_PATH,
        make_csv_text([make_trip_line("modern", start_station_id='""')]),
    )
    write_file(tmp_path, "notes.csv", make_csv_text([make_trip_line()]))
    trips_df = trip_files.read_trip_files(spark, str(tmp_path))
    columns = (
        "file_path",
        "start_station_id",
        "start_station_name",
        "bike_id",
        "ride_id",
    )
    assert collect_sorted_rows(trips_df, *columns) == [
        (LEGACY_PATH, "1", "First St", 100, None),
        (LEGACY_PATH, "1", "First St", 100, None),
        (MODERN_PATH, "", "First St", None, "A1"),
    ]


def test_normalizes_station_ids_by_start_time_in_python_and_sql(spark):
    before = datetime(2021, 1, 31, 23, 59, 59)
    after = datetime(2021, 2, 1)
    cases = [
        *(
            ("72.0", before, "72"),
            ("72.00", before, "72"),
            ("72.000", before, "72.000"),
        ),
        *(
            ("5329.1", before, "5329.1"),
            ("1.0.0", before, "1.0"),
            ("JC013", before, "JC013"),
        ),
        *(
            ("5329.1", after, "5329.10"),
            ("72.0", after, "72.00"),
            ("5329.10", after, "5329.10"),
        ),
        *(("A5.1", after, "A5.1"), ("5.1\n", after, "5.1\n"), ("72", None, None)),
    ]
    sql.register_functions(spark)
    normalized_df = make_trips_df(
        spark, [trip(time, raw_id) for raw_id, time, _ in cases]
    ).select(
        "id",
        normalize_station_id(F.col("start_station_id"), F.col("start_time")),
        F.expr("normalize_station_id(start_station_id, start_time)"),
    )
    assert [row[1:] for row in collect_sorted_rows(normalized_df)] == [
        (expected, expected) for _, _, expected in cases
    ]


def test_parses_birth_years_as_integers(spark):
    raw_values = [
        r"\N",
        "",
        '""',
        "NULL",
        "1985.0",
        "1985.5",
        "1985.49999999999999999999",
        "-0.5",
    ]
    rows = parse_and_clean_trips(
        spark, *(make_trip_line(birth_year=value) for value in raw_values)
    )
    assert [row.birth_year for row in rows] == [
        None,
        None,
        None,
        None,
        1985,
        1986,
        1985,
        -1,
    ]


def test_docked_and_dockless_trips_are_cleaned_differently(spark):
    docked, dockless, quoted_empty, missing_start_time = parse_and_clean_trips(
        spark,
        make_trip_line(start_latitude="0.0"),
        make_trip_line(start_latitude="0.0", end_station_id=""),
        make_trip_line(end_station_id='""'),
        make_trip_line(start_time=""),
    )
    assert (docked.target, docked.start_latitude) == ("trips", None)
    assert docked.start_longitude == Decimal(-74)
    assert (dockless.target, dockless.start_latitude) == ("dockless_trips", 0)
    assert (dockless.start_station_id, dockless.start_station_name) == (None, None)
    assert (quoted_empty.target, quoted_empty.end_station_id) == ("trips", "")
    assert (missing_start_time.target, missing_start_time.start_station_id) == (
        "trips",
        None,
    )
