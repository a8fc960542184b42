"""Tests for directions, route segments and road usage."""

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokework import schemas, sql
from spokework.operators import routes
from spokework.operators.integrity import IntegrityError, require_leg_keys
from spokework.plans import route_import
from spokework.queries import routes as route_queries
from spokework.sources.directions import parse_directions, read_leg_files
from spokework.sources.tables import read_tables
from spokework.storage.snapshots import TableSet
from spokework.store import TableStore
from tests.raw_files import make_csv_text, make_directions_json, write_file
from tests.support import (
    connect_duckdb,
    get_executed_plan,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

POINT_STRATEGY = st.tuples(
    st.integers(-9_000_000, 9_000_000), st.integers(-18_000_000, 18_000_000)
)


def responses(spark, *rows):
    """Build a directions responses DataFrame from (start, end, body) tuples, oldest first."""
    columns = schemas.DIRECTIONS_RESPONSES_SCHEMA.fieldNames()
    records = (
        dict(zip(columns, (response_id, *row)))
        for response_id, row in enumerate(rows, 1)
    )
    return make_df(spark, schemas.DIRECTIONS_RESPONSES_SCHEMA, records)


def make_route_steps_df(spark, *rows):
    return routes.route_steps(parse_directions(responses(spark, *rows)))


def make_meridian_points(*latitudes):
    return [(latitude, 0) for latitude in latitudes]


@given(st.lists(st.lists(POINT_STRATEGY, max_size=12), min_size=5, max_size=12))
def test_polylines_round_trip(spark, paths):
    steps = make_route_steps_df(
        spark, ("a", "b", make_directions_json(*((path, 1) for path in paths)))
    )
    assert collect_sorted_rows(
        routes.route_points(steps), "step", "position", "latitude", "longitude"
    ) == [
        (step, position, Decimal(lat_e5).scaleb(-5), Decimal(lon_e5).scaleb(-5))
        for step, path in enumerate(paths, 1)
        for position, (lat_e5, lon_e5) in enumerate(path, 1)
    ]


def test_segments_use_latest_usable_response_and_do_not_span_steps(spark, tmp_path):
    # The malformed polylines and response are synthetic.
    malformed_steps = [("??? ", 1), ("???", 1), ("????_", 1), (None, 1)]
    newer_body = make_directions_json(
        (make_meridian_points(1, 1, 2), 1),
        (make_meridian_points(5), 1),
        *malformed_steps,
        (make_meridian_points(7, 8), 1),
    )
    older_body = make_directions_json((make_meridian_points(90, 91), 1))
    bodies = [
        older_body,
        newer_body,
        older_body[:-2],
        make_directions_json(),
        '{"routes": []}',
    ]
    responses_df = responses(spark, *(("a", "b", body) for body in bodies))

    legs = route_import.convert_directions(responses_df, str(tmp_path))
    assert collect_sorted_rows(
        legs, "leg_number", "step", "start_latitude", "end_latitude"
    ) == [
        (1, 1, Decimal("0.00001"), Decimal("0.00001")),
        (2, 1, Decimal("0.00001"), Decimal("0.00002")),
        (3, 7, Decimal("0.00007"), Decimal("0.00008")),
    ]
    reports = TableSet(spark, str(tmp_path))
    assert collect_sorted_rows(reports.read("malformed_polylines"), "step") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        reports.read("unusable_responses"), "response_id", "problem"
    ) == [
        (3, "invalid_json"),
        (4, "no_steps"),
        (5, "no_steps"),
    ]


def test_decodes_varints_of_any_length_and_reports_overflow_separately(spark):
    polylines = "_______??AA", "a" + "_" * 30 + "??AA", "??" + "~" * 20 + "@AAA"
    steps = make_route_steps_df(
        spark,
        ("a", "b", make_directions_json(*((polyline, 1) for polyline in polylines))),
    )
    one_unit = Decimal("0.00001")
    two_units = Decimal("0.00002")
    assert collect_sorted_rows(
        routes.directions_to_legs(steps), "leg_number", "step", *schemas.SEGMENT_COLUMNS
    ) == [
        (1, 1, 0, 0, one_unit, one_unit),
        (2, 2, one_unit, 0, two_units, one_unit),
        (3, 3, 0, 0, None, one_unit),
        (4, 3, None, one_unit, None, two_units),
    ]
    assert collect_sorted_rows(
        routes.find_undecodable_steps(steps), "step", "problem"
    ) == [(3, "overflow")]


def test_only_first_leg_of_first_route_must_be_parseable(spark):
    response = json.loads(make_directions_json((make_meridian_points(1, 2), 7)))
    legs = response["routes"][0]["legs"]
    legs[0]["steps"][:0] = [5, {"duration": "long", "polyline": {"points": "????"}}]
    legs.append("no leg")
    response["routes"].append([1])
    body = json.dumps(response)
    steps = make_route_steps_df(spark, ("a", "b", body), ("c", "d", body + ',"x":1'))
    assert collect_sorted_rows(
        steps, "start_station_id", "step", "step_seconds", "polyline"
    ) == [
        ("a", 1, None, None),
        ("a", 2, None, "????"),
        ("a", 3, 7, "A?A?"),
    ]


def test_durations_are_prorated_by_length_with_fallbacks(spark):
    timed_steps = (make_meridian_points(0, 100, 400), 80), (
        make_meridian_points(400, 400, 400),
        20,
    )
    steps = make_route_steps_df(
        spark,
        (
            "a",
            "b",
            make_directions_json(*timed_steps, (make_meridian_points(400, 600), None)),
        ),
        ("c", "d", make_directions_json((make_meridian_points(0, 1000), None))),
    )
    estimates = routes.estimate_leg_durations(steps, default_meters_per_second=2)
    rows = collect_sorted_rows(
        estimates, "start_station_id", "leg_number", "basis", "duration"
    )
    assert [row[2] for row in rows] == ["step"] * 4 + ["route_pace", "default_pace"]
    assert [row[3] for row in rows] == pytest.approx(
        [20, 60, 10, 10, 50, 1111.9508 / 2]
    )


def test_leg_estimates_sum_to_step_durations_with_single_shuffle(spark, small_tables):
    estimates = route_queries.estimate_leg_durations(spark, small_tables)
    assert get_executed_plan(estimates).count("Exchange hashpartitioning") == 1

    conn = connect_duckdb(small_tables)
    steps = conn.sql(route_queries.ROUTE_STEPS_SQL).fetchall()
    seconds_by_step = {
        (start, end, step): seconds for start, end, _, step, seconds, _ in steps
    }
    for *step_key, total in (
        estimates.groupBy(*schemas.STATION_PAIR_COLUMNS, "step")
        .sum("duration")
        .collect()
    ):
        assert total == pytest.approx(seconds_by_step[tuple(step_key)])
    assert estimates.count() == len(conn.sql(route_queries.DIRECTIONS_TO_LEGS_SQL))


def test_refetched_routes_have_duration_for_every_segment(spark, small_tables):
    (refetched,) = read_tables(spark, small_tables, "directions_refetches")
    estimates = routes.estimate_leg_durations(
        routes.route_steps(parse_directions(refetched))
    )
    rows = collect_sorted_rows(estimates, "basis", "duration")
    assert {basis for basis, _ in rows} == {"step", "route_pace", "default_pace"}
    assert all(duration >= 0 for _, duration in rows)
    segments_sql = route_queries.DIRECTIONS_TO_LEGS_SQL.replace(
        "_responses", "_refetches"
    )
    assert len(rows) == len(connect_duckdb(small_tables).sql(segments_sql))


def test_distances_ignore_nulls_and_match_sql_function(spark):
    northbound_segment = dict(
        zip(schemas.SEGMENT_COLUMNS, ("40.70", -74, "40.71", -74))
    )
    legs = [
        {"start_station_id": "a", "duration": None, **northbound_segment},
        {
            "start_station_id": "a",
            "duration": "2.5",
            **northbound_segment,
            "end_latitude": None,
        },
        {"start_station_id": "b"},
    ]
    totals = routes.expected_durations(
        make_df(spark, schemas.DIRECTIONS_LEGS_SCHEMA, legs)
    )
    expected_meters = pytest.approx(1111.9508)
    assert collect_sorted_rows(totals) == [
        ("a", None, 2.5, expected_meters),
        ("b", None, None, None),
    ]
    sql.register_functions(spark)
    assert (
        spark.sql("SELECT sphere_meters(40.70, -74, 40.71, -74)").first()[0]
        == expected_meters
    )


def test_fetched_routes_are_upserted_by_station_pair(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    lines = ["1,1,5.10,b,1,1,1,2,2,9.5", "2,1,5.10,b,2,2,2,3,3,9.5", '7,,"",b,1,,,,,']
    path = write_file(tmp_path, "legs.csv", make_csv_text(lines))
    loaded = route_import.load_directions_legs(store, str(path))
    assert collect_sorted_rows(loaded, "id", "start_station_id", "duration") == [
        (1, "5.10", 9.5),
        (2, "5.10", 9.5),
        (7, "", None),
    ]
    responses_df = responses(
        spark, ("5.10", "b", make_directions_json((make_meridian_points(0, 9), 30)))
    )
    merged = route_import.add_directions(store, responses_df)
    assert collect_sorted_rows(
        merged.selectExpr("id > 7", "start_station_id", "duration")
    ) == [
        (False, "", None),
        (True, "5.10", 30),
    ]


def test_segment_csv_preserves_special_characters_in_station_ids(spark, tmp_path):
    lines = ['1,," a ",\\N,1,,,,,', '2,,"two\nlines","""q"", r",1,,,,,']
    store = TableStore(spark, f"{tmp_path}/store")
    path = write_file(tmp_path, "a.csv", make_csv_text(lines))
    legs = route_import.load_directions_legs(store, str(path))
    assert collect_sorted_rows(legs, *schemas.STATION_PAIR_COLUMNS) == [
        (" a ", r"\N"),
        ("two\nlines", '"q", r'),
    ]

    write_file(tmp_path, "a.csv", make_csv_text(["1,,a,b,no number,,,,,"]))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        route_import.load_directions_legs(store, str(path))
    assert store.read("directions_legs").count() == 2


def test_multiline_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # The second ID spans line 10,000 and contains text that looks like a CSV record.
    special_ids = {5: "\0", 9998: 'x\r\n77,,a,b,1,,,,,\n\n"', 15_000: "\uffff\n"}
    start_ids = {n: special_ids.get(n, f"s{n}") for n in range(21_000)}
    csv_records = (
        f"""{n},,"{start_id.replace('"', '""')}",b,1,,,,,\r"""
        for n, start_id in start_ids.items()
    )
    write_file(tmp_path, "spanning.csv", make_csv_text(csv_records))
    write_file(tmp_path, "plain.csv", make_csv_text(["-1,,\0,b,1,,,,,"]))
    legs = read_leg_files(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_sorted_rows(legs, "id", "start_station_id", "task")
    assert [row[:2] for row in rows] == [(-1, "\0"), *start_ids.items()]
    assert (
        len(
            {
                partition_id
                for n, _, partition_id in rows
                if n >= 0 and n not in special_ids
            }
        )
        > 1
    )


def test_merge_keeps_all_fetched_and_unaffected_segments(spark, small_tables):
    merged = route_queries.merge_fetched_routes(spark, small_tables)
    require_leg_keys(merged)
    conn = connect_duckdb(small_tables)
    columns = [*schemas.STATION_PAIR_COLUMNS, "leg_number", *schemas.SEGMENT_COLUMNS]
    fetched_rows = (
        conn.sql(route_queries.DIRECTIONS_TO_LEGS_SQL).select(*columns).fetchall()
    )
    existing_rows = conn.view("directions_legs").select(*columns).fetchall()
    fetched_pairs = {row[:2] for row in fetched_rows}
    unchanged_rows = [row for row in existing_rows if row[:2] not in fetched_pairs]
    assert len(unchanged_rows) < len(existing_rows)
    assert collect_sorted_rows(merged, *columns) == sort_rows(
        fetched_rows + unchanged_rows
    )


@pytest.mark.parametrize(
    "second", ["1,1,a,b,2,,,,,", "2,1,a,b,1,,,,,", ",1,a,b,2,,,,,"]
)
def test_duplicate_or_null_key_aborts_segment_load(spark, tmp_path, second):
    store = TableStore(spark, f"{tmp_path}/store")
    path = write_file(tmp_path, "legs.csv", make_csv_text(["1,1,a,b,1,,,,,", second]))
    with pytest.raises(IntegrityError):
        route_import.load_directions_legs(store, str(path))
    assert not store.holds("directions_legs")
