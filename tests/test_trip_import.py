"""Tests for exactly-once ingestion of trip files."""

from datetime import date

import pytest

from spokework import store as store_module
from spokework.plans import daily_series, trip_import
from spokework.queries.demand import station_to_station_counts
from spokework.sources.trip_files import FileNaming, read_trip_files
from spokework.store import TableStore
from tests.raw_files import (
    LEGACY_PATH,
    MODERN_PATH,
    make_csv_text,
    make_trip_line,
    write_file,
)
from tests.support import collect_sorted_rows, trip, make_trips_df

EXPECTED_AUDIT_ROWS = [
    ("dockless_trips", date(2015, 9, 1), 0, 1, 1, 1),
    ("trips", date(2014, 1, 1), 1, 0, 1, 1),
    ("trips", date(2015, 9, 1), 1, 2, 3, 3),
    ("trips", date(2024, 1, 1), 0, 1, 1, 1),
    ("trips", None, 0, 1, 1, 1),
]


@pytest.fixture
def data(tmp_path):
    # "junk" is a synthetic malformed line that should be rejected.
    legacy_lines = [
        make_trip_line(),
        make_trip_line(),
        "junk",
        make_trip_line(end_station_id=""),
    ]
    modern_lines = [
        make_trip_line("modern", start_time=time)
        for time in ("2024-01-05 10:00:00", "")
    ]
    write_file(tmp_path / "data", LEGACY_PATH, make_csv_text(legacy_lines))
    write_file(tmp_path / "data", MODERN_PATH, make_csv_text(modern_lines))
    write_file(tmp_path / "data", "202402-tripdata.csv", make_csv_text([]))
    return f"{tmp_path}/data"


@pytest.fixture
def store(spark, tmp_path):
    existing_trips = [
        trip("2014-01-01", "1", "2", id=5),
        trip("2015-09-30", "1", "2", id=900),
    ]
    seeded_store = TableStore(spark, f"{tmp_path}/store")
    seeded_store.adopt_trips(make_trips_df(spark, existing_trips))
    return seeded_store


def test_each_file_loads_once_with_ids_above_existing_max(store, data):
    assert len(trip_import.load_new_files(store, data, files_per_load=1)) == 3
    assert trip_import.load_new_files(store, data) == []
    assert (
        collect_sorted_rows(trip_import.monthly_load_audit(store, 900))
        == EXPECTED_AUDIT_ROWS
    )
    assert trip_import.read_all_trips(store).select("id").distinct().count() == 7
    assert collect_sorted_rows(store.read("rejected_lines")) == [
        (LEGACY_PATH, 4, "field_count", "junk")
    ]
    assert [
        line_count for _, line_count in collect_sorted_rows(store.read("loaded_files"))
    ] == [4, 2, 0]


def test_ids_follow_file_and_line_order_regardless_of_partitioning(
    store, data, configure
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    trip_import.load_new_files(store, data)
    assert collect_sorted_rows(
        trip_import.read_all_trips(store).filter("id > 900"), "id", "target", "ride_id"
    ) == [
        (901, "trips", None),
        (902, "trips", None),
        (904, "dockless_trips", None),
        (905, "trips", "A1"),
        (906, "trips", "A1"),
    ]


def test_interrupted_load_commits_nothing_and_can_be_retried(store, data, monkeypatch):
    def interrupt_load(trips_df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_module, "station_sightings", interrupt_load)
        trip_import.load_new_files(store, data)
    assert collect_sorted_rows(trip_import.read_all_trips(store), "id") == [
        (5,),
        (900,),
    ]

    trip_import.load_new_files(TableStore(store.spark, store.root), data)
    assert (
        collect_sorted_rows(trip_import.monthly_load_audit(store, 900))
        == EXPECTED_AUDIT_ROWS
    )


def test_query_on_recent_trips_prunes_older_month_partitions(spark, store, tmp_path):
    (old_file,) = tmp_path.glob(
        "store/trip_loads/*/table=trips/start_month=2014-01-01/*.parquet"
    )
    old_file.write_bytes(b"deliberately unreadable")
    assert collect_sorted_rows(station_to_station_counts(spark, store.root)) == [
        ("1", "2", 1)
    ]


def test_stored_trips_cannot_be_overwritten_or_reseeded(store):
    with pytest.raises(ValueError, match="appended"):
        store.replace("trips", store.read("trips"))
    with pytest.raises(ValueError, match="ids could collide"):
        store.adopt_trips(store.read("trips"))


def test_loads_files_matching_custom_naming_pattern(store, tmp_path):
    write_file(
        tmp_path / "new",
        "202501-tripdata.csv",
        make_csv_text([make_trip_line("modern")]),
    )
    assert trip_import.load_new_files(store, f"{tmp_path}/new") == []
    naming = FileNaming(modern_files=("2024*.csv", "2025*.csv"))
    trip_import.load_new_files(store, f"{tmp_path}/new", naming=naming)
    assert collect_sorted_rows(store.read("trips").filter("id > 900"), "ride_id") == [
        ("A1",)
    ]


def test_read_and_load_leave_no_staged_files(spark, store, data, own_scratch):
    assert read_trip_files(spark, data).count() == 5
    trip_import.load_new_files(store, data)
    assert not list(own_scratch.rglob("*.parquet"))


def test_first_line_is_always_skipped_as_header(spark, data):
    lines = [
        make_trip_line("modern", ride_id=ride_id) for ride_id in ("first", "second")
    ]
    write_file(data, "202403-tripdata.csv", "\r\n".join(lines))
    write_file(
        data, "2014-tripdata/1/201401.csv", "\N{BYTE ORDER MARK}" + make_trip_line()
    )
    ride_ids = collect_sorted_rows(read_trip_files(spark, data), "ride_id")
    assert ride_ids == [("A1",), ("A1",), ("second",), (None,), (None,), (None,)]


def test_daily_series_ingests_new_trips_late_trips_and_new_weather(spark, tmp_path):
    def make_weather_line(day, max_temperature):
        return f"G,Gauge,2015-09-0{day},,0,0,0,{max_temperature},50"

    def extend_and_collect(**date_range):
        series_df = daily_series.extend_daily_series(
            spark, data_dir, bundle_dir, store.root, **date_range
        )
        columns = "date", "trips", "bikes", "stations", "max_temperature"
        return [
            (day.day, *metrics)
            for day, *metrics in collect_sorted_rows(series_df, *columns)
        ]

    store = TableStore(spark, f"{tmp_path}/store")
    data_dir = f"{tmp_path}/data"
    bundle_dir = str(tmp_path)
    store.adopt_trips(make_trips_df(spark, [trip("2015-09-01", "1", "", bike_id=7)]))
    write_file(
        data_dir,
        LEGACY_PATH,
        make_csv_text([make_trip_line(start_time="2015-09-03 08:00:00")] * 2),
    )
    write_file(bundle_dir, "weather.csv", make_csv_text([make_weather_line(1, 70)]))
    assert extend_and_collect() == [
        (1, 1, 1, 2, 70),
        (2, 0, 1, 2, None),
        (3, 2, 2, 3, None),
    ]

    late_trip_line = make_trip_line(
        start_time="2015-09-02 08:00:00", bike_id="8", end_station_id="9"
    )
    write_file(
        data_dir, LEGACY_PATH.replace("09", "10"), make_csv_text([late_trip_line])
    )
    write_file(
        bundle_dir,
        "weather.csv",
        make_csv_text([make_weather_line(1, 99), make_weather_line(2, 72)]),
    )
    expected = [(1, 1, 1, 2, 70), (2, 1, 2, 3, 72), (3, 2, 3, 4, None)]
    assert extend_and_collect() == extend_and_collect() == expected
    date_range = {"first_day": date(2015, 9, 3), "last_day": date(2015, 9, 4)}
    assert extend_and_collect(**date_range) == [(3, 2, 3, 4, None), (4, 0, 3, 4, None)]
