"""Tests for streaming and batch parity under late data, restarts and micro-batch replays."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokework import schemas
from spokework.operators import fleet, privacy, rebalancing, weather
from spokework.plans import setup, trip_import
from spokework.store import TableStore
from spokework.streaming.demand import (
    STATION_DAILY_TRIPS_SCHEMA,
    ActiveBikes,
    StationDailyTrips,
)
from spokework.streaming.job import read_table_stream
from spokework.streaming.privacy import DailyUniqueness
from spokework.streaming.rebalancing import TRANSPORTS_SCHEMA, BikeTransports
from spokework.streaming.station_feed import StationFeedUpsert
from spokework.streaming.tables import UpsertTable
from spokework.streaming.trip_import import TripImport
from tests.raw_files import (
    LEGACY_PATH,
    MODERN_PATH,
    make_csv_text,
    make_feed_json,
    make_trip_line,
    write_bundle,
    write_file,
)
from tests.support import (
    assert_dataframes_equal,
    make_df,
    collect_sorted_rows,
    station,
    make_stations_df,
    trip,
)

TIMES = [datetime(2015, 1, 31, 23) + timedelta(days=20 * n) for n in range(12)]


class StreamSourceDirectory:
    """A Parquet directory used as the streaming file source for a table."""

    def __init__(self, spark, tmp_path, table="trips"):
        self.spark = spark
        self.table = table
        self.folder = f"{tmp_path}/inbox"

    def deliver(self, rows):
        batch_df = make_df(self.spark, schemas.TABLE_SCHEMAS[self.table], rows)
        batch_df.coalesce(1).write.mode("append").parquet(self.folder)
        return read_table_stream(self.spark, self.table, self.folder)

    def everything(self):
        return self.spark.read.parquet(self.folder)


def run_and_crash_after(job, stream_df, target, method_name):
    """Run a job and fail it after `target`'s named method returns, before Spark can commit."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream_df)


def feed_late_and_replayed_trips(job, source):
    """Process three batches, restarting for each. The second is replayed; the third backfills gaps."""
    rng = random.Random(6)
    ids = iter(random.Random(7).sample(range(1000), 1000))

    def generate_trips(start_times):
        return [
            trip(
                rng.choice(start_times),
                *rng.choices(["a", "b", "c", None], k=2),
                id=next(ids),
                bike_id=rng.choice([1, 1, None, *range(12)]),
                user_type="Subscriber",
                gender=rng.choice([0, 1, 2]),
                birth_year=rng.choice([1980, 1981]),
            )
            for _ in range(50)
        ]

    job.catch_up(source.deliver(generate_trips([*TIMES[:3], *TIMES[8:], None])))
    stream_df = source.deliver(generate_trips(TIMES[2:6]))
    run_and_crash_after(job, stream_df, job, "write_batch")
    job.catch_up(stream_df)
    job.catch_up(source.deliver(generate_trips([TIMES[0], *TIMES[5:8], None])))
    return source.everything()


def test_station_daily_trips(spark, tmp_path):
    stations_df = make_stations_df(spark, station("a", ntaname="North"), station("b"))
    weather_rows = (
        {"observed_on": time.date(), "max_temperature": time.day} for time in TIMES[1:]
    )
    weather_df = make_df(spark, schemas.WEATHER_OBSERVATIONS_SCHEMA, weather_rows)
    job = StationDailyTrips(spark, f"{tmp_path}/job", stations_df, weather_df)
    trips_df = feed_late_and_replayed_trips(job, StreamSourceDirectory(spark, tmp_path))
    empty_holidays_df = make_df(spark, schemas.HOLIDAYS_SCHEMA, [])
    expected_df = weather.station_daily_trips_with_weather(
        trips_df, weather_df, stations_df, empty_holidays_df
    )
    assert_dataframes_equal(
        job.read(), expected_df.select(*STATION_DAILY_TRIPS_SCHEMA.fieldNames())
    )


def test_active_bikes(spark, tmp_path):
    job = ActiveBikes(spark, f"{tmp_path}/job")
    assert job.read().count() == 0
    trips_df = feed_late_and_replayed_trips(job, StreamSourceDirectory(spark, tmp_path))
    assert_dataframes_equal(job.read(), fleet.monthly_active_bikes(trips_df))


def test_daily_uniqueness(spark, tmp_path):
    job = DailyUniqueness(spark, f"{tmp_path}/job")
    trips_df = feed_late_and_replayed_trips(
        job, StreamSourceDirectory(spark, tmp_path)
    ).dropna(subset="start_time")
    date_col = F.to_date("truncated_to_hour").alias("date")
    assert_dataframes_equal(
        job.read(),
        privacy.compute_uniqueness(privacy.lookalike_groups_hourly(trips_df), date_col),
    )


def test_bike_transports(spark, tmp_path):
    job = BikeTransports(spark, f"{tmp_path}/job")
    links_df = rebalancing.bike_trip_links(
        feed_late_and_replayed_trips(job, StreamSourceDirectory(spark, tmp_path))
    )
    transports_df = links_df.filter(rebalancing.was_transported()).select(
        "id",
        "bike_id",
        "end_station_id",
        "next_start_station_id",
        "stop_time",
        "next_start_time",
    )
    assert_dataframes_equal(
        job.read(), transports_df.toDF(*TRANSPORTS_SCHEMA.fieldNames())
    )


def test_late_trip_retracts_transport_from_another_month_after_crash(spark, tmp_path):
    job = BikeTransports(spark, f"{tmp_path}/job")
    source = StreamSourceDirectory(spark, tmp_path)
    first_trip = trip("2015-01-05", "a", "b", id=0, bike_id=1)
    last_trip = trip("2015-09-05", "c", "a", id=1, bike_id=1)
    late_trip = trip("2015-05-05", "b", "c", id=2, bike_id=1)
    job.catch_up(source.deliver([first_trip, last_trip]))
    assert collect_sorted_rows(
        job.read(), "trip_id", "from_station_id", "to_station_id"
    ) == [(0, "b", "c")]

    stream_df = source.deliver([late_trip])
    run_and_crash_after(job, stream_df, job.bikes, "apply")
    job.catch_up(stream_df)
    job.catch_up(source.deliver([trip(id=9)]))
    assert job.read().count() == 0


def test_history_is_read_only_when_late_trip_falls_between_existing_trips(
    spark, tmp_path
):
    job = BikeTransports(spark, f"{tmp_path}/job")
    source = StreamSourceDirectory(spark, tmp_path)
    lookups = []
    original_read = job.history.read

    def spy_read(periods, schema):
        lookups.append(periods)
        return original_read(periods, schema)

    job.history.read = spy_read
    for days in [(1, 2, 4), (5, 6), (3,)]:
        trips = [
            trip(f"2015-01-0{day}", f"s{day}", "end", id=day, bike_id=1) for day in days
        ]
        job.catch_up(source.deliver(trips))
    assert lookups == [["2015-01-01"]]
    expected = [(day, f"s{day + 1}") for day in range(1, 6)]
    assert collect_sorted_rows(job.read(), "trip_id", "to_station_id") == expected


def test_incremental_batch_writes_only_affected_rows(spark, tmp_path):
    def count_latest_version_rows(table):
        return spark.read.parquet(table.versions.current_path()).count()

    transports_job = BikeTransports(spark, f"{tmp_path}/a")
    active_bikes_job = ActiveBikes(spark, f"{tmp_path}/b")
    source = StreamSourceDirectory(spark, tmp_path)
    historical_trips = [
        trip(TIMES[n % 12], "a", "b", id=n, bike_id=n // 12) for n in range(240)
    ]
    for trips in (historical_trips, [trip("2015-12-31", "a", "b", id=999, bike_id=3)]):
        stream_df = source.deliver(trips)
        transports_job.catch_up(stream_df)
        active_bikes_job.catch_up(stream_df)
    assert list(
        map(
            count_latest_version_rows,
            (transports_job.bikes, transports_job.table, active_bikes_job.masks),
        )
    ) == [1, 1, 1]
    assert count_latest_version_rows(active_bikes_job.table) <= fleet.BLOCK_DAYS


def test_stale_response_does_not_overwrite_newer_response(spark, tmp_path):
    def make_response(response_id, fetched_at, *entries):
        return {
            "response_id": response_id,
            "fetched_at": fetched_at,
            "response_json": make_feed_json(*entries),
        }

    store = TableStore(spark, f"{tmp_path}/store")
    source = StreamSourceDirectory(spark, tmp_path, "station_feed")
    geocoded_station = station("5.10", latitude=1, ntaname="North")
    store.replace("stations", make_stations_df(spark, geocoded_station, station("7")))
    job = StationFeedUpsert(store)
    latest_response = make_response(1, "2024-02-01", ("5.1", "New"), ("8", None))
    job.catch_up(source.deliver([latest_response]))
    stream_df = source.deliver(
        [make_response(2, "2024-01-01", ("5.10", "Old", 2, 2), ("9", "Nine", 3, 3))]
    )
    run_and_crash_after(job, stream_df, job.listings, "replace")
    job.catch_up(stream_df)
    job.catch_up(source.deliver([latest_response]))

    columns = "normalized_id", "station_name", "latitude", "data_source", "ntaname"
    assert collect_sorted_rows(store.read("stations"), *columns) == [
        ("5.10", "New", None, "operator_website", "North"),
        ("7", "Station 7", None, None, None),
        ("9", "Nine", 3, "operator_website", None),
    ]
    assert collect_sorted_rows(job.problems.read(), "id", "problem") == [
        ("8", "missing_name")
    ]


def test_streamed_files_load_exactly_once_across_replays_and_batch_loads(
    spark, tmp_path
):
    store = TableStore(spark, f"{tmp_path}/store")
    data_dir = f"{tmp_path}/data"
    write_file(
        data_dir,
        LEGACY_PATH,
        make_csv_text([make_trip_line(), make_trip_line(end_station_id="")]),
    )
    trip_import.load_new_files(store, data_dir)

    # "junk" is a synthetic malformed line that should be rejected.
    write_file(
        data_dir,
        MODERN_PATH,
        make_csv_text(["junk", make_trip_line("modern"), make_trip_line("modern")]),
    )
    write_file(data_dir, "other/notes.csv", make_csv_text([make_trip_line()]))
    job = TripImport(store, data_dir)
    run_and_crash_after(job, job.arriving_files(), job, "write_batch")
    loaded_rows = collect_sorted_rows(trip_import.read_all_trips(store))
    job.catch_up(job.arriving_files())
    assert (
        len(loaded_rows) == 4
        and collect_sorted_rows(trip_import.read_all_trips(store)) == loaded_rows
    )
    assert collect_sorted_rows(store.read("rejected_lines")) == [
        (MODERN_PATH, 2, "field_count", "junk")
    ]

    backdated_path = write_file(
        data_dir,
        "2014-tripdata/2/2014-02 - trips.csv",
        make_csv_text([make_trip_line()]),
    )
    os.utime(backdated_path, (1e9, 1e9))
    job.catch_up(job.arriving_files())
    assert trip_import.read_all_trips(store).select("id").distinct().count() == 5


def test_hidden_files_are_streamed_without_other_new_files(spark, tmp_path):
    job = TripImport(TableStore(spark, f"{tmp_path}/store"), f"{tmp_path}/data")
    for count, name in enumerate(
        ["9/_201509.csv", "9/.201509.csv", "_9/201509.csv"], 1
    ):
        write_file(
            tmp_path / "data",
            f"2015-tripdata/{name}",
            make_csv_text([make_trip_line()]),
        )
        job.catch_up(job.arriving_files())
        assert job.store.read("trips").count() == count


def test_stream_geocodes_stations_after_crash_and_removes_superseded_variants(
    spark, tmp_path
):
    store = TableStore(spark, f"{tmp_path}/store")
    data_dir = f"{tmp_path}/data"
    setup.initialize_base_tables(spark, write_bundle(tmp_path / "bundle"), store.root)
    job = TripImport(store, data_dir)
    columns = ("normalized_id", "station_name", "ntaname")
    write_file(
        data_dir, LEGACY_PATH, make_csv_text([make_trip_line(start_station_id="3")])
    )
    run_and_crash_after(job, job.arriving_files(), store, "append_load")
    job.catch_up(job.arriving_files())
    initial_stations = [("2", "Second St", "Old Town"), ("3", "First St", "Old Town")]
    assert collect_sorted_rows(store.read("stations"), *columns)[1:] == initial_stations

    # Later trips place station 2 outside all zones and leave station 3 without a name.
    unnamed_station = {"start_station_id": "3", "start_station_name": ""}
    later_lines = [
        make_trip_line(start_latitude=lat, end_latitude=lat, **unnamed_station)
        for lat in ("5", "5.00001")
    ]
    write_file(data_dir, LEGACY_PATH.replace("09", "10"), make_csv_text(later_lines))
    job.catch_up(job.arriving_files())
    assert collect_sorted_rows(store.read("stations"), *columns)[1:] == [
        ("2", "Second St", None)
    ]


def test_upsert_table_compaction_preserves_rows_and_bounds_versions_read(
    spark, tmp_path
):
    schema = schemas.make_schema(id=schemas.LONG, batch=schemas.INT)
    table = UpsertTable(spark, str(tmp_path), schema, ["id"], compact_after=2)
    for batch in range(5):
        changes_df = spark.range(batch, batch + 2, numPartitions=1)
        table.apply(
            changes_df.selectExpr("id", f"{batch} AS batch", "id = 2 AS withdrawn")
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (3, 3), (4, 4), (5, 4)]
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) <= 2
