"""Edge case tests for the speed, rebalancing and privacy analyses."""

from datetime import date, datetime

from pyspark.sql import functions as F

from spokework.functions.bins import bin_label
from spokework.operators import privacy, rebalancing, speed, zones
from spokework.sources.tables import create_holiday_table
from tests.support import (
    collect_sorted_rows,
    station,
    make_stations_df,
    trip,
    make_trips_df,
)

SUBSCRIBER_FIELDS = {"user_type": "Subscriber", "gender": 1, "birth_year": 1980}


def test_commutes_exclude_long_trips_short_routes_weekends_and_holidays(spark):
    routes = spark.sql("""
        SELECT * FROM VALUES ('a', 'b', 121d, 500d), ('a', 'c', 120d, 500d)
        AS t(start_station_id, end_station_id, duration_in_seconds, distance_in_meters)
    """)
    trips = [
        trip("2015-09-08 09:59", "a", "b", trip_duration=0, gender=9),
        trip("2015-09-08 09:59", "a", "b", trip_duration=5400),
        trip("2015-09-08 09:59", "a", "c", trip_duration=60),
        trip("2015-09-08 10:00", "a", "b", trip_duration=60),
        trip("2015-09-07 09:00", "a", "b", trip_duration=60),
        trip("2015-09-06 09:00", "a", "b", trip_duration=60),
    ]
    holidays = create_holiday_table(spark, [date(2015, 9, 7)])
    commutes = speed.weekday_rush_hour_data(
        make_trips_df(spark, trips), routes, holidays
    )
    metrics = speed.with_speed_metrics(commutes)
    assert collect_sorted_rows(metrics, "trip_id", "gender", "trip_mph") == [
        (1, "unknown", None)
    ]


def test_bins_are_left_closed_and_null_when_out_of_range(spark):
    ages = [-1, 0, 21, 22, 99, 100, None]
    labels = spark.range(1).select(
        *(bin_label(F.lit(age), speed.AGE_BIN_EDGES) for age in ages)
    )
    assert labels.first() == (
        None,
        "[0,22)",
        "[0,22)",
        "[22,25)",
        "[60,100)",
        None,
        None,
    )


def test_speed_bounds_are_exclusive(spark):
    speeds = spark.sql("SELECT explode(array(4d, 4.01d, 35d, NULL)) AS trip_mph")
    assert collect_sorted_rows(speed.filter_plausible_speeds(speeds)) == [(4.01,)]


def test_trip_links_order_by_time_nulls_last_then_by_id(spark):
    bike_trips = [
        trip(None, "e", "f", id=1),
        trip("2015-01-02", "d", None, id=4),
        trip("2015-01-02", "b", "c", id=3),
        trip("2015-01-01", "a", "b", id=9),
        trip(None, None, "g", id=2),
    ]
    trips = [row | {"bike_id": 7} for row in bike_trips] + [
        trip(None, "x", id=n) for n in (20, 21)
    ]
    links = rebalancing.bike_trip_links(make_trips_df(spark, trips))
    assert collect_sorted_rows(links, "id", "next_start_station_id") == [
        (3, "d"),
        (4, "e"),
        (9, "b"),
    ]

    per_station = rebalancing.station_transports(links)
    assert collect_sorted_rows(per_station) == [
        ("b", 1, 0),
        ("c", 1, 1),
        (None, 1, None),
    ]
    assert collect_sorted_rows(rebalancing.transport_rate(per_station)) == [
        (3, 1, 1 / 3)
    ]
    assert collect_sorted_rows(rebalancing.transport_rate(per_station.limit(0))) == [
        (0, None, None)
    ]


def test_unique_fraction_divides_by_trip_count_not_group_count(spark):
    times = ["2015-01-01 08:59", "2015-01-01 09:00"] + ["2015-01-02 08:00"] * 3
    trips = make_trips_df(spark, [trip(time, **SUBSCRIBER_FIELDS) for time in times])
    fractions = privacy.unique_trip_fraction(privacy.lookalike_groups_hourly(trips))
    assert collect_sorted_rows(fractions) == [("day", 5, 0, 0), ("hour", 5, 2, 0.4)]


def test_timestamps_in_dst_gap_are_not_adjusted(spark):
    dst_trip = trip(
        "2015-03-08 02:30",
        "a",
        "a",
        stop_time="2015-03-08 03:30:00.5",
        **SUBSCRIBER_FIELDS
    )
    trips = make_trips_df(spark, [dst_trip])
    stations = make_stations_df(spark, station("a", taxi_zone_gid=1))
    assert privacy.lookalike_groups_hourly(trips).first()[0] == datetime(2015, 3, 8, 2)
    assert collect_sorted_rows(zones.taxi_zone_travel_times(trips, stations)) == [
        (1, 1, 1, 3600.5, 3600.5)
    ]
