"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from spokework import schemas
from spokework.queries.catalog import get_all_queries
from tests.raw_files import (
    LEGACY_PATH,
    make_directions_json,
    make_square_ring,
    make_trip_line,
)
from tests.support import make_df, collect_sorted_rows, station, trip

TUESDAY = "2015-09-01"
WEDNESDAY = "2015-09-02"
SATURDAY = "2015-09-05"
SEPTEMBER = date(2015, 9, 1)
OCTOBER = date(2015, 10, 1)
STATIONS = [
    station("a", ntaname="North", boroname="Bronx", latitude="40.750", longitude=-74),
    station("b", ntaname="South", latitude=0, longitude="0.5"),
    station("c", latitude=1),
    station("idle"),
]

# Two routes along a meridian, of 0.02 and 0.01 degrees at 69.0934 miles per degree.
LONG_MILES, SHORT_MILES = 1.381868, 0.690934


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a factory that writes Parquet tables and returns a function to run named queries."""

    def write_tables(trips=(), **other_tables):
        trips_with_ids = [{"id": trip_id} | row for trip_id, row in enumerate(trips)]
        for name, rows in {
            "trips": trips_with_ids,
            "stations": STATIONS,
            **other_tables,
        }.items():
            df = make_df(spark, schemas.TABLE_SCHEMAS[name], rows)
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return lambda name, *columns: collect_sorted_rows(
            get_all_queries()[name](spark, str(tmp_path)), *columns
        )

    return write_tables


def approx_rows(*rows):
    def approx_if_numeric(value):
        return pytest.approx(value, abs=1e-4) if type(value) in (int, float) else value

    return [tuple(map(approx_if_numeric, row)) for row in rows]


def make_leg(start_id, end_id, from_latitude, to_latitude, **columns):
    endpoints = dict(zip(schemas.SEGMENT_COLUMNS, (from_latitude, 0, to_latitude, 0)))
    return {
        "start_station_id": start_id,
        "end_station_id": end_id,
        **endpoints,
        **columns,
    }


def make_commute_trip(end_id, duration_seconds, age, gender=1, user_type="Subscriber"):
    rider = {"birth_year": 2015 - age, "gender": gender, "user_type": user_type}
    return trip(
        f"{TUESDAY} 08:00", "a", end_id, trip_duration=duration_seconds, **rider
    )


def make_commute_tables(tables, trips):
    """Write commute tables with expected durations of 400 s (long route) and 200 s (short)."""
    legs = [
        make_leg("a", "long", 0, "0.02", duration=400),
        make_leg("a", "short", 0, "0.01", duration=200),
    ]
    return tables(trips, directions_legs=legs, holidays=[])


def test_demand_queries(tables):
    trips = [
        trip("2015-08-31 23:59", "idle", "a"),
        trip(None, "idle", "a"),
        *[trip(f"{TUESDAY} 09:59", "a", "b")] * 2,
        trip(f"{TUESDAY} 10:00", "a", "b"),
        trip(f"{WEDNESDAY} 09:00", "c", "c"),
        trip(f"{SATURDAY} 09:00", "b", "a"),
        trip("2015-09-08 09:30", "unknown", None),
    ]
    observations = [
        {"observed_on": day} for day in ("2015-08-31", TUESDAY, SATURDAY, "2015-09-08")
    ]
    run_query = tables(
        trips, weather_observations=[*observations, {"observed_on": "2015-09-15"}]
    )
    assert run_query("weekday_station_to_station_hourly") == [
        (date(2015, 9, 1), 9, "a", "b", 2),
        (date(2015, 9, 1), 10, "a", "b", 1),
        (date(2015, 9, 2), 9, "c", "c", 1),
        (date(2015, 9, 8), 9, "unknown", None, 1),
    ]
    assert run_query("hourly_demand_profile") == [
        (9, False, 1, 1, 1),
        (9, True, 4, 3, 4 / 3),
        (10, True, 1, 1, 1),
    ]
    assert run_query("ranked_neighborhood_flows") == [
        ("North", "South", 3, 2, 1),
        ("South", "North", 1, 0, 2),
        (None, None, 1, 1, 2),
    ]
    assert run_query("trips_by_day_of_week") == [(2, "Tue", 2, 2), (6, "Sat", 1, 1)]
    assert run_query("stations_in_use") == [
        ("a", 40.75, -74, "Station a", "Bronx", "North"),
        ("b", 0, 0.5, "Station b", None, "South"),
        ("c", 1, None, "Station c", None, None),
    ]
    assert run_query("route_requests") == [
        ("a", "b", "40.75,-74.0", "0.0,0.5", "bicycling"),
        ("b", "a", "0.0,0.5", "40.75,-74.0", "bicycling"),
    ]


def test_road_usage_queries(tables):
    paths = {"ab": [0, 1, 0, 1], "ac": [0, 1, 2], "aa": [5, 6], "bc": [7, 8]}
    legs = [
        make_leg(*pair, *latitudes)
        for pair, path in paths.items()
        for latitudes in zip(path, path[1:])
    ]
    responses = [
        dict(zip(schemas.STATION_PAIR_COLUMNS, pair))
        | {
            "response_id": i,
            "response_json": make_directions_json(([(y * 10**5, 0) for y in path], 1)),
        }
        for i, (pair, path) in enumerate(paths.items())
    ]
    trips = [trip(TUESDAY, "a", end_id) for end_id in "bbbca"] + [
        trip("2015-08-31", "b", "c")
    ]
    run_query = tables(trips, directions_legs=legs, directions_responses=responses)
    expected_usage = [(0, 0, 1, 0, 7, 2), (1, 0, 0, 0, 3, 1), (1, 0, 2, 0, 1, 1)]
    assert run_query("road_usage_from_responses") == expected_usage
    assert run_query("leg_counts") == [row[:-1] for row in expected_usage]


def test_zone_queries(tables):
    def make_trip(start_coord, end_coord):
        return dict(
            zip(
                schemas.SEGMENT_COLUMNS,
                (start_coord, start_coord, end_coord, end_coord),
            )
        )

    def make_line(start_id, end_id, end_coord):
        station_ids = {"start_station_id": start_id, "end_station_id": end_id}
        return make_trip_line(
            end_latitude=end_coord, end_longitude=end_coord, **station_ids
        )

    polygon_with_hole = [make_square_ring(0, 0, 10), make_square_ring(4, 4, 2)]
    inner_polygon = [make_square_ring(3, 3, 2)]
    tracts = [
        {
            "gid": 1,
            "boroname": "Manhattan",
            "ntaname": "N",
            "boroct2010": "1000500",
            "rings": polygon_with_hole,
        },
        {
            "gid": 2,
            "boroname": "Staten Island",
            "boroct2010": "1000500",
            "rings": inner_polygon,
        },
        {"gid": 3, "boroname": "Queens", "rings": [make_square_ring(20, 20, 1)]},
        {"gid": 4, "boroname": "Queens"},
    ]
    lines = [
        "header",
        make_line("", "2", 1),
        make_line("1", "", 1),
        make_line("", "", 5),
        make_line("1", "2", 1),
    ]
    run_query = tables(
        [
            make_trip(1, "3.5"),
            make_trip(1, "4.5"),
            make_trip("5.5", 10),
            make_trip(None, 2),
        ],
        census_tracts=tracts,
        taxi_zones=[
            {"gid": 8, "zone_name": "Ring", "locationid": 1, "rings": polygon_with_hole}
        ],
        trip_lines=[
            {"file_path": LEGACY_PATH, "line_number": line_number, "line_text": line}
            for line_number, line in enumerate(lines, 1)
        ],
    )
    assert run_query("trip_endpoints_by_tract") == [
        (1, "Manhattan", "N", 2, 2),
        (2, "Staten Island", None, 0, 1),
        (None, None, None, 2, 1),
    ]
    expected_dockless = [(SEPTEMBER, 8, "Ring", 2, 1), (SEPTEMBER, None, None, 1, 1)]
    assert run_query("dockless_trips_by_taxi_zone") == expected_dockless
    vertices = run_query("zone_map_vertices")
    assert len(vertices) == 20
    assert vertices[6] == (1, 2, 2, 4, 6, "Manhattan", "N", "1000500", True, True, True)
    assert vertices[10] == (
        2,
        1,
        1,
        3,
        3,
        "Staten Island",
        None,
        "1000500",
        False,
        False,
        False,
    )
    assert vertices[19] == (3, 1, 5, 20, 20, "Queens", None, None, True, False, False)


def test_speed_queries(tables):
    run_query = make_commute_tables(
        tables,
        [
            make_commute_trip("long", 300, age=25),
            make_commute_trip("long", 400, age=25),
            make_commute_trip("long", 800, age=28),
            make_commute_trip("short", 300, age=35, gender=2),
            make_commute_trip("short", 200, age=36, gender=2),
            make_commute_trip("short", 360, age=30, user_type="Customer"),
            make_commute_trip("long", 1250, age=25),
            make_commute_trip("long", 140, age=25),
        ],
    )
    # Subscriber speeds in mph are 12, 9 and 4.5 times LONG_MILES, and 12 and 18 times SHORT_MILES.
    # The last two trips are filtered out as too slow and too fast, respectively.
    male_delay_stddev = math.sqrt(70_000)
    female_delay_stddev = math.sqrt(5000)
    male_mph_stats = 8.5 * LONG_MILES, 9 * LONG_MILES, math.sqrt(14.25) * LONG_MILES
    female_mph_stats = 15 * SHORT_MILES, 15 * SHORT_MILES, math.sqrt(18) * SHORT_MILES
    assert run_query("speed_by_user_type") == approx_rows(
        ("1–1.5 miles", "Subscriber", 3, 100, male_delay_stddev, *male_mph_stats[::2]),
        ("<1 mile", "Customer", 1, 160, None, 10 * SHORT_MILES, None),
        ("<1 mile", "Subscriber", 2, 50, female_delay_stddev, *female_mph_stats[::2]),
    )
    assert run_query("speed_by_cohort") == approx_rows(
        (
            "1–1.5 miles",
            "male",
            "[25,30)",
            3,
            100,
            0,
            male_delay_stddev,
            *male_mph_stats,
            400,
            26,
            False,
        ),
        (
            "<1 mile",
            "female",
            "[35,40)",
            2,
            50,
            50,
            female_delay_stddev,
            *female_mph_stats,
            200,
            35.5,
            False,
        ),
    )
    assert run_query("delay_by_age") == [
        (25, "male", 2, -50, False),
        (28, "male", 1, 400, False),
    ]
    assert run_query("speed_by_distance") == approx_rows(
        (7, "female", 1, SHORT_MILES, 100, 12 * SHORT_MILES, False),
        (14, "male", 3, LONG_MILES, 100, 8.5 * LONG_MILES, False),
    )


def test_delay_model_errors(tables):
    # Delay is 20 seconds lower for men and 10 higher on the long route. The extra 30 seconds at
    # age 40 is nonlinear, so the linear model spreads it evenly across the three ages.
    trips = [
        make_commute_trip(
            route, base_seconds - 20 * (gender == 1) + 30 * (age == 40), age, gender
        )
        for route, base_seconds in (("short", 200), ("long", 410))
        for gender in (1, 2)
        for age in (30, 40, 50)
    ]
    assert make_commute_tables(tables, trips)("delay_model_errors") == approx_rows(
        ("age", "30", 4, -5, 5, -10, False),
        ("age", "40", 4, 25, 5, 20, False),
        ("age", "50", 4, -5, 5, -10, False),
        ("distance", "0.7", 6, 0, 0, 0, False),
        ("distance", "1.4", 6, 10, 10, 0, False),
        ("gender", "female", 6, 15, 15, 0, False),
        ("gender", "male", 6, -5, -5, 0, False),
    )


def test_rider_groups_are_charted_only_above_1000_trips(tables):
    trips = [
        make_commute_trip("long", 400, 30, gender) for gender in [1] * 1000 + [2] * 1001
    ]
    run_query = make_commute_tables(tables, trips)
    for query_name in (
        "speed_by_cohort",
        "delay_by_age",
        "speed_by_distance",
        "delay_model_errors",
    ):
        assert run_query(query_name, "trips", "charted")[:2] == [
            (1000, False),
            (1001, True),
        ]


def test_rebalancing_queries(tables):
    def make_trip(bike_id, start_time, stop_time, start_id, end_id):
        return trip(
            f"2015-{start_time}",
            start_id,
            end_id,
            stop_time=f"2015-{stop_time}",
            bike_id=bike_id,
        )

    run_query = tables(
        [
            make_trip(1, "09-01 08:00", "09-01 08:30", "c", "a"),
            make_trip(1, "09-30 23:50", "10-01 00:10", "a", "a"),
            make_trip(1, "10-02 07:55", "10-02 08:05", "b", "b"),
            make_trip(1, "10-03 08:00", "10-03 08:10", "c", None),
            make_trip(1, "10-04 08:00", "10-04 08:10", "c", "c"),
            make_trip(2, "09-01 08:00", "09-01 08:30", "a", "c"),
            make_trip(2, "12-01 08:00", "12-01 08:30", "a", "a"),
        ]
    )
    assert run_query("monthly_station_transports") == [
        (SEPTEMBER, "a", 1, 0),
        (SEPTEMBER, "c", 1, 1),
        (OCTOBER, "a", 1, 1),
        (OCTOBER, "b", 1, 1),
        (OCTOBER, None, 1, None),
    ]
    assert run_query("hourly_station_transports") == [
        (0, "a", 1, 1),
        (8, "a", 1, 0),
        (8, "b", 1, 1),
        (8, "c", 1, 1),
        (8, None, 1, None),
    ]
    assert run_query("transport_rate_by_month") == [
        (SEPTEMBER, 2, 1, 0.5),
        (OCTOBER, 3, 2, 2 / 3),
    ]
    assert run_query("transport_rate_by_neighborhood") == [
        ("North", 2, 1, 0.5, 3),
        ("South", 1, 1, 1, 1),
        (None, 1, 1, 1, 1),
    ]
    assert run_query("transport_rate_by_neighborhood_hour") == [
        ("North", 0, 1, 1, 1, False, False),
        ("North", 8, 1, 0, 0, False, False),
        ("South", 8, 1, 1, 1, False, False),
        (None, 8, 1, 1, 1, False, False),
    ]


def test_drop_off_counts_are_flagged_only_above_100_and_1000(tables):
    trips = [
        trip(TUESDAY, "a", "a", stop_time=f"{TUESDAY} 0{hour}:00", bike_id=hour)
        for hour, drop_off_count in enumerate((100, 101, 1000, 1001))
        for _ in range(drop_off_count + 1)
    ]
    columns = "total_drop_offs", "over_100", "over_1000"
    assert tables(trips)("transport_rate_by_neighborhood_hour", *columns) == [
        (100, False, False),
        (101, True, False),
        (1000, True, False),
        (1001, True, True),
    ]


def test_uniqueness_is_charted_only_above_5000_trips(tables):
    non_unique_trips = [make_commute_trip("b", 60, age=16)] * 4999 + [
        make_commute_trip("b", 60, age=80, gender=2)
    ] * 5001
    unique_trip = make_commute_trip("b", 60, age=16) | {
        "start_time": f"{TUESDAY} 09:00"
    }
    run_query = tables(
        [
            *non_unique_trips,
            unique_trip,
            make_commute_trip("b", 60, age=15),
            make_commute_trip("b", 60, age=81),
        ]
    )
    assert run_query("uniqueness_by_age_gender") == [
        ("female", 80, 5001, 0, True),
        ("male", 16, 5000, 1 / 5000, False),
    ]
