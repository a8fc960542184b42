"""Tests for extracting and reading ZIP archives. Corrupt and malicious archives are synthetic."""

import hashlib
import zipfile

import pytest
from pyspark.sql import functions as F

from spokework.plans import rebuild
from spokework.sources.archives import ArchiveReader
from spokework.sources.trip_files import read_trip_files
from spokework.storage.snapshots import TableSet
from tests.raw_files import (
    LEGACY_PATH,
    MODERN_PATH,
    make_csv_text,
    make_trip_line,
    write_archive,
    write_bundle,
    write_file,
)
from tests.support import assert_dataframes_equal, collect_sorted_rows

DUPLICATE_FILE_PATH = "2013-bikeshare-tripdata/201306-bikeshare-tripdata.csv"
VALID_FILES = {
    LEGACY_PATH: make_csv_text(
        [make_trip_line(), "cut,off", make_trip_line(end_station_id="")]
    ).encode(),
    MODERN_PATH: f"header\r\n{make_trip_line('modern')}".encode(),
    "__MACOSX/._stub.csv": b"\x00\x05\xff",
    "notes.gz": b"not compressed at all",
}
CORRUPT_ARCHIVES = [
    "bad_bzip2.zip",
    "bad_crc.zip",
    "cut.zip",
    "empty_file.zip",
    "error.html",
]


@pytest.fixture(scope="module")
def archives(tmp_path_factory):
    archives_dir = tmp_path_factory.mktemp("archives")
    members = {"2015-bikeshare-tripdata/": "", DUPLICATE_FILE_PATH: "x"} | VALID_FILES
    write_archive(archives_dir, "good.download", members)
    write_archive(archives_dir, "no_members.zip", {})
    write_file(archives_dir, "empty_file.zip", b"")
    write_file(archives_dir, "error.html", "404")
    skipped_members = {
        "202402-tripdata.csv": make_csv_text([make_trip_line("modern")]),
        "last.txt": "flip this",
    }
    truncated_path = write_archive(archives_dir, "cut.zip", skipped_members)
    truncated_path.write_bytes(truncated_path.read_bytes()[:-30])
    bad_crc_path = write_archive(
        archives_dir, "bad_crc.zip", skipped_members, zipfile.ZIP_STORED
    )
    bad_crc_path.write_bytes(
        bad_crc_path.read_bytes().replace(b"flip this", b"flop this")
    )
    bad_bzip2_path = write_archive(
        archives_dir, "bad_bzip2.zip", skipped_members, zipfile.ZIP_BZIP2
    )
    bad_bzip2_path.write_bytes(bad_bzip2_path.read_bytes().replace(b"BZh9", b"XXXX"))
    return str(archives_dir)


def test_unpack_skips_corrupt_archives_and_is_idempotent(spark, archives, tmp_path):
    def make_expected_row(path, status, content):
        return (
            "good.download",
            path,
            status,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )

    expected = [
        (name, None, "unreadable", None, None) for name in CORRUPT_ARCHIVES
    ] + sorted(
        [make_expected_row(DUPLICATE_FILE_PATH, "duplicate", b"x")]
        + [
            make_expected_row(path, "extracted", content)
            for path, content in VALID_FILES.items()
        ]
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                rebuild.unpack_trip_archives(spark, archives, str(tmp_path))
            )
            == expected
        )
        extracted_paths = (path for path in tmp_path.rglob("*") if path.is_file())
        assert {
            str(path.relative_to(tmp_path)): path.read_bytes()
            for path in extracted_paths
        } == VALID_FILES


def test_unpack_prevents_path_traversal(spark, tmp_path):
    write_archive(
        tmp_path / "in", "a.zip", {"../up.txt": "x", f"{tmp_path}/absolute.txt": "x"}
    )
    rebuild.unpack_trip_archives(spark, f"{tmp_path}/in", f"{tmp_path}/data")
    extracted_paths = list(tmp_path.rglob("*.txt"))
    assert len(extracted_paths) == 2
    assert all(path.is_relative_to(tmp_path / "data") for path in extracted_paths)


def test_reading_archives_directly_matches_reading_extracted_files(
    spark, archives, tmp_path
):
    records_df = rebuild.stage_archived_trips(spark, archives, f"{tmp_path}/staged")
    rebuild.unpack_trip_archives(spark, archives, f"{tmp_path}/data")
    assert_dataframes_equal(
        records_df.drop("archive_name"), read_trip_files(spark, f"{tmp_path}/data")
    )
    assert (
        collect_sorted_rows(records_df, "archive_name", "user_type")
        == [("good.download", "Subscriber")] * 3
    )

    staging_tables = TableSet(spark, f"{tmp_path}/staged")
    assert collect_sorted_rows(staging_tables.read("rejected_lines")) == [
        (LEGACY_PATH, 3, "field_count", "cut,off")
    ]
    assert collect_sorted_rows(staging_tables.read("unreadable_archives")) == list(
        zip(CORRUPT_ARCHIVES)
    )


def test_oversized_member_is_split_across_partitions(spark, tmp_path):
    members = {
        LEGACY_PATH: make_csv_text(map(str, range(9000))),
        MODERN_PATH: make_csv_text([]),
    }
    write_archive(tmp_path, "a.zip", members)
    lines_df = ArchiveReader(spark, str(tmp_path)).trip_lines(small_member_bytes=100)
    assert collect_sorted_rows(lines_df.drop("archive_name")) == [
        (path, line_number, line)
        for path, content in members.items()
        for line_number, line in enumerate(content.splitlines(), 1)
    ]
    assert (
        max(
            row_count
            for _, row_count in lines_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 2000
    )


def test_rebuild_maps_stations_to_zones_and_is_idempotent(spark, archives, tmp_path):
    directories = (
        archives,
        write_bundle(tmp_path / "bundle"),
        f"{tmp_path}/data",
        f"{tmp_path}/store",
    )
    for _ in range(2):
        store = rebuild.rebuild_from_archives(spark, *directories)
        assert (store.read("trips").count(), store.read("dockless_trips").count()) == (
            2,
            1,
        )
        columns = (
            "normalized_id",
            "station_name",
            "data_source",
            "ntaname",
            "taxi_zone_name",
        )
        assert collect_sorted_rows(store.read("stations"), *columns) == [
            ("1", "First Street", "operator_website", "Old Town", "Harbor"),
            ("2", "Second St", "trips_data", "Old Town", "Harbor"),
        ]
