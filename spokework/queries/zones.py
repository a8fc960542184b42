"""Queries for stations and trips by census tract and taxi zone."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import zones
from spokework.plans import station_refresh
from spokework.queries.trip_files import TRIP_RECORDS_CTE
from spokework.sources.tables import read_tables
from spokework.sources.trip_files import parse_dockless_candidates
from spokework.storage.scratch import scratch_path
from spokework.store import TableStore

# Find the `layer` zone containing each (longitude, latitude) in `points` by casting a ray north.
_POINT_IN_POLYGON_SUBQUERY = """(
    WITH edges AS (
        SELECT gid, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT gid, unnest(rings) AS ring FROM {layer})
    ),
    places AS (
        SELECT DISTINCT longitude, latitude,
               longitude::VARCHAR::DOUBLE AS x, latitude::VARCHAR::DOUBLE AS y
        FROM {points}
    ),
    met AS (
        SELECT *, (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x) AS side
        FROM places JOIN edges ON x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
    ),
    inside AS (
        SELECT longitude, latitude, gid FROM met GROUP BY longitude, latitude, gid
        HAVING count(*) FILTER ((a.x > x) <> (b.x > x) AND (side < 0) = (b.x > a.x)) % 2 = 1
           AND NOT bool_or(side = 0 AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
    )
    SELECT longitude, latitude, min(gid) AS gid FROM inside GROUP BY ALL
)"""


def map_stations_to_geos(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the stations enriched with tract, neighborhood, borough and taxi zone."""
    stations, *zone_layers = read_tables(
        spark, folder, "stations", "census_tracts", "taxi_zones"
    )
    store = TableStore(spark, scratch_path(spark, "store"))
    store.replace("stations", stations)
    mapped_stations = station_refresh.map_stations_to_geos(store, *zone_layers)
    return mapped_stations.drop(
        "station_name", "latitude", "longitude", "data_source", "point"
    )


MAP_STATIONS_TO_GEOS_SQL = f"""
WITH tract AS (
    FROM {_POINT_IN_POLYGON_SUBQUERY.format(points="stations", layer="census_tracts")} JOIN census_tracts USING (gid)
),
taxi AS (
    FROM {_POINT_IN_POLYGON_SUBQUERY.format(points="stations", layer="taxi_zones")} JOIN taxi_zones USING (gid)
)
SELECT normalized_id, coalesce(tract.gid, tract_gid) AS tract_gid,
       if(tract.gid IS NULL, stations.boroname, tract.boroname) AS boroname,
       if(tract.gid IS NULL, stations.ntacode, tract.ntacode) AS ntacode,
       if(tract.gid IS NULL, stations.ntaname, tract.ntaname) AS ntaname,
       coalesce(taxi.gid, taxi_zone_gid) AS taxi_zone_gid,
       if(taxi.gid IS NULL, taxi_zone_name, zone_name) AS taxi_zone_name,
       tract.gid IS NOT NULL AS in_tract, taxi.gid IS NOT NULL AS in_taxi_zone
FROM stations LEFT JOIN tract USING (longitude, latitude) LEFT JOIN taxi USING (longitude, latitude)
"""


def trip_endpoints_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """Count pick-ups and drop-offs per census tract using the coordinates recorded on each trip."""
    return zones.trip_endpoints_by_tract(
        *read_tables(spark, folder, "trips", "census_tracts")
    )


TRIP_ENDPOINTS_BY_TRACT_SQL = f"""
WITH ends AS (
    SELECT unnest([start_longitude, end_longitude]) AS longitude,
           unnest([start_latitude, end_latitude]) AS latitude, unnest([true, false]) AS is_start
    FROM trips
)
SELECT gid, boroname, ntaname,
       count(*) FILTER (is_start) AS pick_ups, count(*) FILTER (NOT is_start) AS drop_offs
FROM ends
LEFT JOIN {_POINT_IN_POLYGON_SUBQUERY.format(points="ends", layer="census_tracts")} USING (longitude, latitude)
LEFT JOIN census_tracts USING (gid)
GROUP BY ALL
"""


def dockless_trips_by_taxi_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Count dockless trips by destination taxi zone and month, directly from raw trip files."""
    lines, taxi_zones = read_tables(spark, folder, "trip_lines", "taxi_zones")
    return zones.dockless_trips_by_taxi_zone(
        parse_dockless_candidates(lines), taxi_zones
    )


DOCKLESS_TRIPS_BY_TAXI_ZONE_SQL = f"""
WITH {TRIP_RECORDS_CTE},
ends AS (
    SELECT *, end_longitude AS longitude, end_latitude AS latitude
    FROM records WHERE start_station_id IS NULL OR end_station_id IS NULL
)
SELECT date_trunc('month', start_time)::DATE AS start_month, gid AS taxi_zone_gid, zone_name,
       count(*) AS trips, count(*) FILTER (end_station_id IS NULL) AS left_off_dock
FROM ends
LEFT JOIN {_POINT_IN_POLYGON_SUBQUERY.format(points="ends", layer="taxi_zones")} USING (longitude, latitude)
LEFT JOIN taxi_zones USING (gid)
GROUP BY ALL
"""


def taxi_zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bike travel times between taxi zones, for comparison with taxi trips."""
    return zones.taxi_zone_travel_times(
        *read_tables(spark, folder, "trips", "stations")
    )


TAXI_ZONE_TRAVEL_TIMES_SQL = """
SELECT a.taxi_zone_gid AS start_zone_gid, b.taxi_zone_gid AS end_zone_gid, count(*) AS trips,
       avg(epoch(stop_time - start_time)) AS mean_seconds,
       median(epoch(stop_time - start_time)) AS median_seconds
FROM trips
JOIN stations a ON a.normalized_id = start_station_id
JOIN stations b ON b.normalized_id = end_station_id
WHERE stop_time > start_time AND a.taxi_zone_gid IS NOT NULL AND b.taxi_zone_gid IS NOT NULL
GROUP BY ALL
"""


def zone_map_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Explode tract boundaries into ordered vertices, flagged for the study's three base maps."""
    return zones.zone_map_vertices(*read_tables(spark, folder, "census_tracts"))


ZONE_MAP_VERTICES_SQL = """
SELECT gid, ring::INT AS ring, generate_subscripts(vertices, 1)::INT AS position,
       unnest(vertices).x AS lon, unnest(vertices).y AS lat, boroname, ntaname, boroct2010,
       (boroname <> 'Staten Island') IS TRUE AS on_main_map,
       (boroname = 'Manhattan') IS TRUE AS on_manhattan_map,
       (boroname <> 'Staten Island' AND boroct2010 = '1000500') IS TRUE AS on_island_map
FROM (SELECT *, generate_subscripts(rings, 1) AS ring, unnest(rings) AS vertices FROM census_tracts)
"""
