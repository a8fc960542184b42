"""Tests for store initialization: CSV reference data, shapefiles and map projections."""

from datetime import date
from decimal import Decimal

import pytest

from spokework.functions.projection import LambertConic
from spokework.operators.zones import summarize_zone_layers
from spokework.plans import setup
from spokework.sources.shapefiles import read_polygon_layer
from spokework.store import TableStore
from tests.raw_files import (
    PROJECTED_CRS_WKT,
    make_square_ring,
    write_bundle,
    write_shapefile,
)
from tests.support import collect_sorted_rows

# Some of these synthetic records are deliberately invalid.
STATION_LINES = [
    "5.1,Misplaced,north,0",
    '5.1,"Pier, ""A"" ",0,',
    "5.10,Other,40.7,-74.0",
    "5.1,Second listing,1,1",
    ",No id,1,1",
    "7,,1,1",
    "8,Short",
]
WEATHER_LINES = [
    "G,Gauge,2021-07-01,-9999,0.1,-9999,3,80,",
    "G,Gauge,2021-07-01,1,1,1,1,1,1",
    "G,Gauge,2021-02-30,1,1,1,1,1,1",
    "G,Gauge,,1,1,1,1,1,1",
]


def test_setup_loads_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    bundle = write_bundle(tmp_path / "bundle", STATION_LINES, WEATHER_LINES)
    store = TableStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        assert collect_sorted_rows(
            setup.initialize_base_tables(spark, bundle, store.root)
        ) == [
            ("census_tracts", 1, 1, 0),
            ("stations", 7, 2, 5),
            ("taxi_zones", 2, 2, 0),
            ("weather", 4, 1, 3),
        ]

    stations = store.read("stations")
    assert collect_sorted_rows(
        stations, "normalized_id", "station_name", "latitude", "point"
    ) == [
        ("5.1", 'Pier, "A" ', 0, None),
        ("5.10", "Other", Decimal("40.7"), (-74.0, 40.7)),
    ]
    assert collect_sorted_rows(
        store.read("rejected_station_records"), "line_number", "reason"
    ) == [
        (2, "number"),
        (5, "repeated_key"),
        (6, "missing_value"),
        (7, "missing_value"),
        (8, "field_count"),
    ]
    assert collect_sorted_rows(store.read("weather_observations")) == [
        (date(2021, 7, 1), "G", "Gauge", 0.1, 3, -9999, 80, None, None)
    ]
    summary = summarize_zone_layers(
        store.read("census_tracts"), store.read("taxi_zones")
    )
    assert collect_sorted_rows(
        summary, "layer", "gid", "code", "ring_count", "vertex_count", "min_lon"
    ) == [
        ("census_tracts", 1, None, 1, 5, -74.05),
        ("taxi_zones", 1, "7", 1, 5, -74.05),
        ("taxi_zones", 2, "8", 0, 0, None),
    ]
    row_counts = [
        store.read(name).count() for name in ("trips", "dockless_trips", "holidays")
    ]
    assert row_counts == [0, 0, 26]


def test_parallel_layer_read_preserves_record_order(spark, tmp_path):
    fields = [("Name", "C", 10, 0), ("Code", "N", 5, 0), ("Area", "N", 8, 2)]
    zones = [
        (
            (f"Zoné {n}", n, n / 4),
            [make_square_ring(n, 0, 3), make_square_ring(n + 1, 1, 1)],
        )
        for n in range(7)
    ]
    write_shapefile(tmp_path, "layer", fields, [*zones, (("", "", ""), None)])
    layer = read_polygon_layer(spark, f"{tmp_path}/layer", records_per_task=3)
    assert layer.columns == ["gid", "name", "code", "area", "rings"]
    expected = [(gid, *values, rings) for gid, (values, rings) in enumerate(zones, 1)]
    assert collect_sorted_rows(layer) == [*expected, (8, None, None, None, None)]


def test_converts_projected_feet_to_degrees(spark, tmp_path):
    control_points = {
        (984250, 0): (-74.0, 40.166667),
        (913174.999355, 272844.294006): (-74.257159, 40.915281),
        (1067382.508423, 120121.779352): (-73.701101, 40.495992),
    }
    write_shapefile(
        tmp_path,
        "layer",
        [("N", "C", 1, 0)],
        [("a", [list(control_points)])],
        PROJECTED_CRS_WKT,
    )
    (ring,) = read_polygon_layer(spark, f"{tmp_path}/layer").first().rings
    assert list(map(tuple, ring)) == [
        pytest.approx(point, abs=6e-7) for point in control_points.values()
    ]


def test_inverse_projection_matches_published_example(spark):
    clarke_1866 = LambertConic(6378206.4, 294.978698, 33, 45, 23, -96, 0, 0, 1)
    ring_df = spark.sql(
        "SELECT array(named_struct('x', 1894410.9d, 'y', 1564649.5d)) AS ring"
    )
    ((vertex,),) = ring_df.select(clarke_1866.ring_to_degrees(ring_df.ring)).first()
    assert tuple(vertex) == pytest.approx((-75, 35), abs=1e-6)


def test_rejects_unsupported_projections():
    with pytest.raises(ValueError, match="Only Lambert"):
        LambertConic.from_wkt(
            PROJECTED_CRS_WKT.replace("Lambert_Conformal_Conic", "Mercator")
        )
