"""End-to-end CLI tests, from raw downloads to SQL queries on the derived tables."""

import pytest

from spokework import cli, schemas
from tests.raw_files import (
    LEGACY_PATH,
    make_csv_text,
    make_directions_json,
    make_feed_json,
    make_trip_line,
    write_archive,
    write_bundle,
    write_file,
)
from tests.support import make_df, trip, make_trips_df


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns the printed table's data rows."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_end_to_end_from_downloads_to_sql(spark, run, tmp_path):
    (
        archives_dir,
        bundle_dir,
        data_dir,
        store_dir,
        feed_dir,
        directions_dir,
        derived_dir,
    ) = (tmp_path / name for name in "abcdefg")
    write_archive(
        archives_dir, "2015.zip", {LEGACY_PATH: make_csv_text([make_trip_line()] * 3)}
    )
    write_bundle(bundle_dir)
    feed_row = {
        "response_id": 1,
        "response_json": make_feed_json(("2", "Listed", 40.71, -73.99)),
    }
    make_df(spark, schemas.STATION_FEED_SCHEMA, [feed_row]).write.parquet(str(feed_dir))
    route = (
        1,
        "1",
        "2",
        make_directions_json(([(4070000, -7400000), (4071000, -7399000)], 500)),
    )
    directions_row = dict(zip(schemas.DIRECTIONS_RESPONSES_SCHEMA.fieldNames(), route))
    make_df(spark, schemas.DIRECTIONS_RESPONSES_SCHEMA, [directions_row]).write.parquet(
        str(directions_dir)
    )

    assert run("refresh-stations", feed_dir, bundle_dir) == [
        ["2", "Listed", "40.71", "-73.99"]
    ]
    assert ["trips", "3"] in run(
        "rebuild", archives_dir, bundle_dir, data_dir, store_dir
    )
    assert len(run("add-directions", directions_dir, store_dir)) == 1
    assert ["leg_counts", "1"] in run(
        "prepare", store_dir, derived_dir, "--rush-hours", "8,9"
    )
    assert run("query", store_dir, "ranked_routes")[0][:6] == [
        "1",
        "2",
        "3",
        "3",
        "First St",
        "Listed",
    ]
    assert ["trip_content", "3", "2"] in run(
        "query", store_dir, "constraint_violations"
    )
    assert ["leg_counts", "1"] in run("query", store_dir, "publish_analysis_report")
    since_args = "--since", "2016-01-01"
    assert ["leg_counts", "0"] in run(
        "query", store_dir, "prepare_analysis_tables", *since_args
    )
    date_range_args = "--first-day", "2015-09-28", "--last-day", "2024-01-01"
    assert run("query", store_dir, "monthly_active_bikes", *date_range_args) == [
        ["2015-09-28", "1"]
    ]
    statement = """
        SELECT min(ntaname), avg(t.trip_duration - expected_duration)
        FROM weekday_rush_hour_data JOIN trips t ON id = trip_id
        JOIN stations ON normalized_id = end_station_id
    """
    assert run("sql", statement, store_dir, derived_dir) == [["Old Town", "100.0"]]


def test_ingestion_commands_run_individually(run, tmp_path):
    archives_dir, bundle_dir, data_dir, store_dir, violations_dir = (
        tmp_path / name for name in "abcde"
    )
    write_archive(
        archives_dir, "2015.zip", {LEGACY_PATH: make_csv_text([make_trip_line()] * 2)}
    )
    legs_path = write_file(tmp_path, "legs.csv", make_csv_text(["1,1,1,2,1,,,,,"]))

    assert run("unpack", archives_dir, data_dir) == [["extracted", "1"]]
    assert run("manifest", data_dir) == [[LEGACY_PATH, "2015", "9", "load", "legacy"]]
    assert (
        run("manifest", data_dir, "--second-copies", "*/*/201509*")[0][3] == "duplicate"
    )
    assert ["stations", "1", "1", "0"] in run(
        "init", write_bundle(bundle_dir), store_dir
    )
    assert {("trips", "2"), ("stations", "2")} < set(
        map(tuple, run("stream-import", data_dir, store_dir))
    )
    assert {("trips", "2"), ("stations", "2")} < set(
        map(tuple, run("import", data_dir, store_dir))
    )
    assert run("extend", data_dir, bundle_dir, store_dir) == [
        ["2015-09-01", "2", "1", "2", *["NULL"] * 3]
    ]
    assert len(run("load-legs", legs_path, store_dir)) == 1
    assert ["trip_content", "2", "1"] in run("check", store_dir, violations_dir)


def test_stream_applies_options_and_preserves_session_config(spark, run, tmp_path):
    make_trips_df(spark, [trip("2015-09-01", bike_id=1)]).write.parquet(
        f"{tmp_path}/inbox"
    )
    options = "--window-days", 2, "--partitions", 3
    active_bike_counts = run(
        "stream-active-bikes", tmp_path / "inbox", tmp_path / "job", *options
    )
    assert sorted(active_bike_counts) == [["2015-09-01", "1"], ["2015-09-02", "1"]]
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "anywhere", "no_such_query"])
    assert "ranked_routes" in capsys.readouterr().err
