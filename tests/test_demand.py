"""Tests for demand aggregations, fleet size and the daily time series."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokework import schemas
from spokework.operators import demand, fleet, weather
from spokework.queries.demand import station_to_station_counts
from spokework.study import StudyConfig
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    station,
    make_stations_df,
    trip,
    make_trips_df,
)

START_DATE = date(2015, 1, 1)


def test_rush_hours_are_end_exclusive_and_include_holidays(spark):
    included_times = ["2015-09-01 07:00", "2015-09-04 09:59:59", "2015-09-07 17:00"]
    excluded_times = ["2015-08-31 08:00", "2015-09-04 10:00", "2015-09-06 08:00", None]
    trips = [trip(time, "in") for time in included_times] + [
        trip(time, "out") for time in excluded_times
    ]
    counts_df = demand.rush_hour_station_to_station_counts(make_trips_df(spark, trips))
    assert collect_sorted_rows(counts_df) == [("in", None, 3)]


def test_scan_uses_date_predicate_pushdown_and_column_pruning(
    spark, configure, tiny_tables
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(station_to_station_counts(spark, tiny_tables))
    assert "GreaterThanOrEqual(start_time,2015-09-01T00:00)" in plan
    assert (
        "struct<start_time:timestamp_ntz,start_station_id:string,end_station_id:string>"
        in plan
    )


def test_null_borough_defaults_to_outer_boroughs(spark):
    stations_df = make_stations_df(
        spark, station("m", boroname="Manhattan"), station("x")
    )
    times = ["2015-09-01 08:00", "2015-09-01 08:30", "2015-09-03 08:00"]
    trips = [trip(time, "m", "x") for time in times] + [trip(times[0], "m", "?")]
    flows_df = demand.borough_flows_hourly(make_trips_df(spark, trips), stations_df)
    flows_df = flows_df.drop("start_boro", "end_boro")
    assert collect_sorted_rows(flows_df) == [
        (8, "Manhattan to Outer Boroughs", 3, 2, 1.5, True)
    ]


def test_routes_are_ranked_by_descending_trip_count_with_ties(spark):
    trips_df = make_trips_df(
        spark, [trip("2015-09-05", start, "a") for start in "abbccddd"]
    )
    ranked_rows = demand.ranked_routes(
        trips_df, make_stations_df(spark, *map(station, "abcd"))
    ).collect()
    assert [(row.start_station_id, row.rank) for row in ranked_rows] == list(
        zip("dbca", [1, 2, 2, 4])
    )


@pytest.mark.parametrize("window_days", [1, 28, 130])
@given(
    st.lists(
        st.tuples(st.integers(-140, 220), st.none() | st.integers(0, 5)), min_size=5
    )
)
def test_active_bikes_match_brute_force_daily_count(spark, window_days, rides):
    config = StudyConfig(
        first_day=START_DATE,
        last_day=START_DATE + timedelta(200),
        window_days=window_days,
    )
    active_bikes_by_day = defaultdict(set)
    for ride_offset, bike_id in rides:
        for day_offset in range(
            max(ride_offset, 0), min(ride_offset + window_days, 201)
        ):
            active_bikes_by_day[START_DATE + timedelta(day_offset)].add(bike_id)
    trips_df = make_trips_df(
        spark,
        [trip(START_DATE + timedelta(n), bike_id=bike_id) for n, bike_id in rides],
    )
    expected = sorted(
        (day, len(bike_ids - {None})) for day, bike_ids in active_bikes_by_day.items()
    )
    assert collect_sorted_rows(fleet.monthly_active_bikes(trips_df, config)) == expected


def test_trailing_totals_use_row_based_window_across_date_gaps(spark):
    days = [START_DATE + timedelta(3 * n) for n in range(30)]
    weather_df = make_df(
        spark,
        schemas.WEATHER_OBSERVATIONS_SCHEMA,
        ({"observed_on": d} for d in days[1:]),
    )
    daily_df = weather.daily_series(make_trips_df(spark, map(trip, days)), weather_df)
    totals = collect_sorted_rows(
        weather.trailing_trip_totals(daily_df), "date", "monthly"
    )
    assert totals == list(zip(days[1:], [None] * 27 + [28, 28]))


@pytest.mark.parametrize(
    "wrong", [{"window_days": 0}, {"last_day": date.min}, {"rush_hours": [24]}]
)
def test_study_config_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        StudyConfig(**wrong)
