"""Tests for point-in-polygon joins."""

import random
from fractions import Fraction
from itertools import pairwise, product

import pytest

from spokework import schemas
from spokework.functions.joins import BROADCAST_LIMIT_SETTING
from spokework.operators import zones
from tests.raw_files import make_square_ring
from tests.support import make_df, collect_sorted_rows, station, make_stations_df

POINTS_SCHEMA = schemas.make_schema(
    longitude=schemas.COORDINATE, latitude=schemas.COORDINATE
)


def lookup_zone_ids(spark, points, polygons):
    zones_df = make_df(
        spark,
        schemas.TAXI_ZONES_SCHEMA,
        ({"gid": gid, "rings": rings} for gid, rings in polygons.items()),
    )
    points_df = make_df(
        spark, POINTS_SCHEMA, ({"longitude": x, "latitude": y} for x, y in points)
    )
    return {(x, y): gid for x, y, gid in zones.with_zone(points_df, zones_df).collect()}


def holds(rings, x, y):
    """Check strict containment using the even-odd rule, a southward ray and exact arithmetic."""
    crossings = 0
    for (x1, y1), (x2, y2) in (
        sorted(edge) for ring in rings for edge in pairwise(ring)
    ):
        if x1 == x2 == x and y1 <= y <= y2:
            return False
        if x1 < x2 and x1 <= x <= x2:
            intersection_y = y1 + Fraction(y2 - y1, x2 - x1) * (Fraction(x) - x1)
            if intersection_y == y:
                return False
            crossings += x < x2 and intersection_y < y
    return crossings % 2 == 1


def test_zone_lookup_excludes_boundaries_and_holes_but_matches_enclaves(spark):
    polygons = {
        1: None,
        2: [],
        3: [make_square_ring(0, 0, 10), make_square_ring(4, 4, 4)],
        4: [make_square_ring(5, 5, 2)],
    }
    expected = {(2, 2): 3, (2, 4): 3, (6, 6): 4}
    expected |= dict.fromkeys(
        [(4.5, 4.5), (0, 5), (4, 5), (10, 10), (5, 0), (11, 5), (None, 2)]
    )
    assert lookup_zone_ids(spark, expected, polygons) == expected


@pytest.mark.parametrize("broadcast_limit", [0, 10**8])
def test_zone_lookup_matches_reference_for_random_overlapping_polygons(
    spark, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(broadcast_limit)

    def make_random_ring(x, y, max_offset):
        vertices = [
            (x + rng.randint(0, max_offset), y + rng.randint(0, max_offset))
            for _ in range(7)
        ]
        return [*vertices, vertices[0]]

    origins = [(rng.randint(-12, 6), rng.randint(-12, 6)) for _ in range(14)]
    polygons = {
        gid: [make_random_ring(*origin, 6), make_random_ring(*origin, 4)]
        for gid, origin in enumerate(origins)
    }
    polygons[99] = [make_random_ring(-40, -40, 80)]
    points = list(product([n / 2 for n in range(-25, 26)], repeat=2))
    assert lookup_zone_ids(spark, points, polygons) == {
        point: next(
            (gid for gid, rings in polygons.items() if holds(rings, *point)), None
        )
        for point in points
    }


def test_large_zone_keeps_edges_per_cell_and_index_size_bounded(spark):
    rings = [
        make_square_ring(x / 100, y / 100, 0.01)
        for x, y in product(range(30), repeat=2)
    ]
    rings.append(make_square_ring(-80, -80, 160))
    zone_rows = ({"gid": gid, "rings": [ring]} for gid, ring in enumerate(rings))
    edge_index_df = zones.index_edges_by_cell(
        make_df(spark, schemas.TAXI_ZONES_SCHEMA, zone_rows)
    )
    edges_per_cell = [
        row[-1]
        for row in edge_index_df.groupBy("_pitch", "_row", "_column").count().collect()
    ]
    assert max(edges_per_cell) <= 16 and sum(edges_per_cell) < 50 * len(rings)


def test_station_keeps_existing_geography_when_layer_has_no_match(spark):
    existing_geography = {
        "tract_gid": 7,
        "boroname": "Old",
        "ntaname": "Old",
        "taxi_zone_name": "Old",
    }
    stations_df = make_stations_df(
        spark,
        station("inside", longitude=1, latitude=1, **existing_geography),
        station("outside", longitude=5, latitude=5, **existing_geography),
        station("unplaced", longitude=1, **existing_geography),
    )
    tract = {"gid": 1, "boroname": "New", "rings": [make_square_ring(0, 0, 2)]}
    layer_dfs = make_df(spark, schemas.CENSUS_TRACTS_SCHEMA, [tract]), make_df(
        spark, schemas.TAXI_ZONES_SCHEMA, []
    )
    mapped_df = zones.map_stations_to_geos(stations_df, *layer_dfs)
    assert collect_sorted_rows(
        mapped_df, "normalized_id", *existing_geography, "in_tract", "in_taxi_zone"
    ) == [
        ("inside", 1, "New", None, "Old", True, False),
        ("outside", 7, "Old", "Old", "Old", False, False),
        ("unplaced", 7, "Old", "Old", "Old", False, False),
    ]
