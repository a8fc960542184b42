"""Tests for station feed parsing and station inference from trips."""

from decimal import Decimal

import pytest

from spokework import schemas
from spokework.operators import renumbering, stations
from spokework.plans import station_refresh
from spokework.sources.bundle import read_station_list
from spokework.sources.station_feed import flatten_station_feed
from spokework.storage.snapshots import SnapshotTable
from spokework.store import TableStore
from tests.raw_files import make_feed_json
from tests.support import (
    make_df,
    collect_sorted_rows,
    station,
    make_stations_df,
    trip,
    make_trips_df,
)


def responses(spark, *rows):
    columns = schemas.STATION_FEED_SCHEMA.fieldNames()
    return make_df(
        spark, schemas.STATION_FEED_SCHEMA, (dict(zip(columns, row)) for row in rows)
    )


def make_trip_from_station(station_id, name, latitude):
    return trip(start=station_id, start_station_name=name, start_latitude=latitude)


def test_flatten_feed_skips_malformed_json(spark):
    body = make_feed_json(("5.1", "Pier"))
    # Synthetic malformed responses.
    malformed = [
        None,
        "",
        body[:-1],
        body + "}",
        body + body,
        body.replace('"', "'"),
        f"[{body}]",
    ]
    malformed += [
        body + suffix
        for suffix in (',"x":1', ',"complete":true} junk', ",1", "]", " x")
    ]
    feed_df = responses(
        spark, *((n, "2024-01-01", text) for n, text in enumerate([body, *malformed]))
    )
    entries_df = flatten_station_feed(feed_df.union(feed_df))
    assert collect_sorted_rows(
        entries_df, "response_id", "position", "id", "accepted"
    ) == [(0, 1, "5.10", True)]


def test_non_object_entries_do_not_affect_valid_entries(spark):
    body = make_feed_json(("1", "One"), ("2", "Two")).replace(
        "}, {", "}, 7, [], null, {"
    )
    entries_df = flatten_station_feed(responses(spark, (1, "2024-01-01", body)))
    assert [
        name for _, name in collect_sorted_rows(entries_df, "position", "name")
    ] == ["One", *[None] * 3, "Two"]


def test_refresh_preserves_special_characters_and_flags_non_reloadable_names(
    spark, tmp_path
):
    entries = [("1", "two\nlines"), ("2", r"\N"), ("3", "\0"), ("4", "")]
    feed_df = responses(spark, (1, "2024-01-01", make_feed_json(*entries)))
    station_list_df = station_refresh.refresh_station_list(feed_df, str(tmp_path))
    assert collect_sorted_rows(station_list_df, "id", "name") == entries
    problems_df = SnapshotTable(spark, f"{tmp_path}/feed_problems").read()
    assert collect_sorted_rows(problems_df, "id", "problem") == [
        ("1", "not_reloadable"),
        ("2", "not_reloadable"),
    ]
    reloaded_df = read_station_list(spark, str(tmp_path)).rows
    assert (
        collect_sorted_rows(reloaded_df, "normalized_id", "station_name") == entries[2:]
    )


def test_station_list_keeps_latest_entries_in_lexicographic_order(spark, tmp_path):
    feed_df = responses(
        spark,
        (
            9,
            "2024-01-01",
            make_feed_json(("9.1", "Oldest", 1, 1), ("10.25", "A, B", 0.0001, -74)),
        ),
        (2, "2024-01-02", make_feed_json(("9.10", "Lower response", 2, 2))),
        (
            3,
            "2024-01-02",
            make_feed_json(("9.1", "Earlier place", 3, 3), ("9.10", "Newest")),
        ),
        (4, "2024-01-03", make_feed_json(("9.10", None), (None, "No id"))),
        (5, "2024-01-03", '{"data": null}'),
    )
    station_list_df = station_refresh.refresh_station_list(feed_df, str(tmp_path))
    assert collect_sorted_rows(station_list_df) == [
        ("10.25", "A, B", 0.0001, -74),
        ("9.10", "Newest", None, None),
    ]
    assert (tmp_path / "stations.csv").read_text().splitlines() == [
        "id,name,latitude,longitude",
        '10.25,"A, B",0.0001,-74.0',
        "9.10,Newest,,",
    ]
    problems_df = SnapshotTable(spark, f"{tmp_path}/feed_problems").read()
    assert collect_sorted_rows(problems_df, "response_id", "position", "problem") == [
        (4, 1, "missing_name"),
        (4, 2, "missing_id"),
        (5, None, "no_stations"),
    ]


def test_canonical_stations_rank_by_distinct_positions_with_nulls_last_on_ties(spark):
    trips = [make_trip_from_station("1", "A", "40.7")] * 100
    trips += [
        make_trip_from_station("1", "B", "40.71001"),
        make_trip_from_station("1", "B", "40.70995"),
    ]
    trips += [
        make_trip_from_station("2", None, "1"),
        make_trip_from_station("2", "Z", None),
        make_trip_from_station("2", "Z", "5"),
        make_trip_from_station("2", "a", "1"),
    ]
    observations_df = stations.station_sightings(make_trips_df(spark, trips))
    variants_df = stations.unlisted_station_variants(
        observations_df, make_stations_df(spark)
    )
    canonical_df = stations.canonical_stations(variants_df)
    assert collect_sorted_rows(
        canonical_df, "normalized_id", "station_name", "latitude"
    ) == [
        ("1", "B", Decimal("40.71")),
        ("2", "Z", 5),
    ]


def test_upsert_is_idempotent_and_preserves_official_stations_and_geography(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    official_station = station("1", data_source=stations.OFFICIAL_SOURCE, latitude=1)
    geocoded_station = station("2", latitude=2, ntaname="N")
    store.replace(
        "stations", make_stations_df(spark, official_station, geocoded_station)
    )
    trips = [
        make_trip_from_station("1", "New", 9),
        make_trip_from_station("2", "New", None),
        make_trip_from_station("", "Blank", 3),
        make_trip_from_station("4", None, 4),
    ]
    observations_df = stations.station_sightings(make_trips_df(spark, trips))

    upserted_df = station_refresh.upsert_inferred_stations(store, observations_df)
    assert collect_sorted_rows(
        upserted_df, "normalized_id", "station_name", "latitude", "ntaname", "action"
    ) == [
        ("", "Blank", 3, None, "inserted"),
        ("1", "Station 1", 1, None, "kept"),
        ("2", "New", None, "N", "updated"),
    ]
    assert collect_sorted_rows(store.read("nameless_stations"), "normalized_id") == [
        ("4",)
    ]

    stored_rows = collect_sorted_rows(store.read("stations"))
    station_refresh.upsert_inferred_stations(store, observations_df)
    assert collect_sorted_rows(store.read("stations")) == stored_rows


def test_counts_trips_started_and_ended_per_station(spark):
    trips_df = make_trips_df(
        spark, [trip(None, "1", "1"), trip(None, "1", "9"), trip()]
    )
    counts_df = stations.count_station_trips(
        make_stations_df(spark, station("1"), station("2")), trips_df
    )
    counts = collect_sorted_rows(
        counts_df, "normalized_id", "trips_started", "trips_ended"
    )
    assert counts == [("1", 2, 1), ("2", 0, 0)]


def test_old_station_matches_nearest_new_station_without_distance_limit(spark):
    old_coords = {
        "a": (0, 0),
        "b": (0, "-0.003"),
        "both": (1, 1),
        "far": (0, "-179"),
        "lost": (None, 0),
    }
    new_coords = {
        "west": (0, "-0.001"),
        "east": (0, "0.001"),
        "twin": (0, "-0.001"),
        "both": (1, 1),
    }
    all_coords = old_coords | new_coords | {"unused": (0, 0)}
    stations_df = make_stations_df(
        spark,
        *(
            station(id_, latitude=lat, longitude=lon)
            for id_, (lat, lon) in all_coords.items()
        ),
    )
    legacy_trips = [trip("2021-01-31 23:59", id_, "unknown") for id_ in old_coords] + [
        trip(None, "unused")
    ]
    trips_df = make_trips_df(
        spark, legacy_trips + [trip("2021-02-01", None, id_) for id_ in new_coords]
    )
    meters_per_degree = 111_195.0797
    assert collect_sorted_rows(
        renumbering.match_renumbered_stations(trips_df, stations_df)
    ) == [
        ("a", "east", pytest.approx(0.001 * meters_per_degree), True),
        ("b", "twin", pytest.approx(0.002 * meters_per_degree), False),
        ("both", "both", 0, True),
        ("far", "twin", pytest.approx(178.999 * meters_per_degree), False),
        ("lost", None, None, False),
    ]
    unmatched_df = renumbering.match_renumbered_stations(
        make_trips_df(spark, legacy_trips), stations_df
    )
    assert collect_sorted_rows(unmatched_df) == [
        (id_, None, None, False) for id_ in old_coords
    ]
