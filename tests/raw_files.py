"""Helpers for writing raw input files. All trips, stations and zones are synthetic test data."""

import json
import struct
import zipfile
from pathlib import Path

LEGACY_PATH = "2015-bikeshare-tripdata/9_September/201509-bikeshare-tripdata.csv"
MODERN_PATH = "202401-bikeshare-tripdata.csv"

_DEFAULT_TRIP_FIELDS = {
    "trip_duration": "600",
    "start_time": "2015-09-01 08:00:00",
    "stop_time": "2015-09-01 08:10:00",
    "start_station_id": "1",
    "start_station_name": "First St",
    "start_latitude": "40.7",
    "start_longitude": "-74.0",
    "end_station_id": "2",
    "end_station_name": "Second St",
    "end_latitude": "40.71",
    "end_longitude": "-73.99",
    "bike_id": "100",
    "user_type": "Subscriber",
    "birth_year": "1985",
    "gender": "1",
    "ride_id": "A1",
    "rideable_type": "classic_bike",
}

_LINE_TEMPLATES = {
    "legacy": (
        "{trip_duration},{start_time},{stop_time},"
        "{start_station_id},{start_station_name},{start_latitude},{start_longitude},"
        "{end_station_id},{end_station_name},{end_latitude},{end_longitude},"
        "{bike_id},{user_type},{birth_year},{gender}"
    ),
    "modern": (
        "{ride_id},{rideable_type},{start_time},{stop_time},"
        "{start_station_name},{start_station_id},{end_station_name},{end_station_id},"
        "{start_latitude},{start_longitude},{end_latitude},{end_longitude},{user_type}"
    ),
}

PROJECTED_CRS_WKT = (
    'PROJCS["Plane",GEOGCS["Degrees",DATUM["D",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
    'UNIT["Degree",0.0174532925199433]],PROJECTION["Lambert_Conformal_Conic"],'
    'PARAMETER["False_Easting",984250.0],PARAMETER["False_Northing",0.0],'
    f'PARAMETER["Central_Meridian",-74.0],PARAMETER["Latitude_Of_Origin",{40 + 10 / 60}],'
    f'PARAMETER["Standard_Parallel_1",{40 + 40 / 60}],'
    f'PARAMETER["Standard_Parallel_2",{41 + 2 / 60}],UNIT["Foot_US",{1200 / 3937}]]'
)
GEOGRAPHIC_CRS_WKT = 'GEOGCS["Degrees",UNIT["Degree",0.0174532925199433]]'


def make_trip_line(layout="legacy", **overrides):
    """Return the default trip as a CSV line, applying any raw field overrides."""
    return _LINE_TEMPLATES[layout].format_map(_DEFAULT_TRIP_FIELDS | overrides)


def make_csv_text(lines):
    return "".join(f"{line}\n" for line in ["header", *lines])


def write_file(output_dir, name, content):
    path = Path(output_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def write_archive(output_dir, name, members, compression=zipfile.ZIP_DEFLATED):
    path = write_file(output_dir, name, b"")
    with zipfile.ZipFile(path, "w", compression) as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    return path


def make_square_ring(west, south, side_length):
    corners = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
    return [(west + side_length * x, south + side_length * y) for x, y in corners]


def write_shapefile(output_dir, stem, fields, zones, crs_wkt=GEOGRAPHIC_CRS_WKT):
    """Write a polygon shapefile.

    Each zone is (values, rings) and each field is (name, type, width, decimals).
    """
    shp_records, shx_records = b"", b""
    for record_number, (_, rings) in enumerate(zones, 1):
        shape = _encode_polygon(rings)
        shx_records += struct.pack(
            ">II", (100 + len(shp_records)) // 2, len(shape) // 2
        )
        shp_records += struct.pack(">II", record_number, len(shape) // 2) + shape

    dbf_sizes = len(zones), 33 + 32 * len(fields), 1 + sum(field[2] for field in fields)
    dbf = struct.pack("<B3xIHH20x", 3, *dbf_sizes)
    for name, field_type, width, decimals in fields:
        dbf += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    dbf += b"\r"
    for values, _ in zones:
        dbf += b" " + b"".join(
            str(v).encode().ljust(f[2]) for v, f in zip(values, fields)
        )

    header = struct.pack(">I96x", 9994)
    files = {
        "shp": header + shp_records,
        "shx": header + shx_records,
        "dbf": dbf,
        "prj": crs_wkt,
    }
    for suffix, content in files.items():
        write_file(output_dir, f"{stem}.{suffix}", content)


def write_bundle(
    output_dir, station_lines=("1,First Street,40.7,-74.0",), weather_lines=()
):
    """Write a bundle where one census tract and one taxi zone cover both default trip endpoints."""
    write_file(output_dir, "stations.csv", make_csv_text(station_lines))
    write_file(output_dir, "weather.csv", make_csv_text(weather_lines))
    rings = [make_square_ring(-74.05, 40.65, 0.1)]
    tract_fields = [(name, "C", 12, 0) for name in ("BoroName", "NTACode", "NTAName")]
    write_shapefile(
        output_dir,
        "census_tracts",
        tract_fields,
        [(("Manhattan", "M1", "Old Town"), rings)],
    )
    zone_fields = [("zone", "C", 12, 0), ("LocationID", "N", 4, 0)]
    write_shapefile(
        output_dir,
        "taxi_zones",
        zone_fields,
        [(("Harbor", 7), rings), (("Lost", 8), None)],
    )
    return str(output_dir)


def encode_polyline(points):
    """Points of whole (latitude, longitude) units in the encoded polyline format."""
    encoded, previous = "", (0, 0)
    for point in points:
        for delta in (point[0] - previous[0], point[1] - previous[1]):
            zigzag = 2 * delta if delta >= 0 else -2 * delta - 1
            while zigzag >= 32:
                zigzag, chunk = divmod(zigzag, 32)
                encoded += chr(chunk + 32 + 63)
            encoded += chr(zigzag + 63)
        previous = point
    return encoded


def make_directions_json(*steps):
    """Build a single-route directions response from (points or raw polyline, seconds) steps."""
    step_records = [
        {
            "duration": {"value": seconds},
            "polyline": {
                "points": encode_polyline(path) if isinstance(path, list) else path
            },
        }
        for path, seconds in steps
    ]
    return json.dumps({"routes": [{"legs": [{"steps": step_records}]}]})


def make_feed_json(*entries):
    """Build a station feed response from (siteId, name) or (siteId, name, lat, lng) entries."""
    station_records = [
        {
            "siteId": site_id,
            "stationName": name,
            "location": dict(zip(("lat", "lng"), coords)),
        }
        for site_id, name, *coords in entries
    ]
    return json.dumps({"data": {"supply": {"stations": station_records}}})


def _encode_polygon(rings):
    if rings is None:
        return struct.pack("<i", 0)
    coords = [value for ring in rings for vertex in ring for value in vertex]
    ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
    layout = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
    return struct.pack(layout, 5, len(rings), len(coords) // 2, *ring_offsets, *coords)
