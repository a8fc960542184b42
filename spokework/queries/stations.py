"""Queries that build the station table from the operator's feed and trip records."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import renumbering, stations
from spokework.plans import station_refresh
from spokework.sources import station_feed
from spokework.sources.tables import read_tables
from spokework.storage.scratch import scratch_path
from spokework.store import TableStore
from spokework.study import STUDY_CONFIG, StudyConfig


def flatten_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each stored feed response to one row per station, flagging missing ids or names."""
    return station_feed.flatten_station_feed(
        *read_tables(spark, folder, "station_feed")
    )


FLATTEN_STATION_FEED_SQL = r"""
WITH responses AS (
    SELECT DISTINCT response_id, fetched_at,
           json_extract(if(json_valid(response_json), response_json, NULL),
                        '$.data.supply.stations[*]') AS listed
    FROM station_feed
),
entries AS (
    SELECT response_id, generate_subscripts(listed, 1)::INT AS position, fetched_at,
           unnest(listed) AS entry
    FROM responses
)
SELECT response_id, position, fetched_at,
       (entry ->> 'siteId') || if(regexp_full_match(entry ->> 'siteId', '\d+\.\d'), '0', '') AS id,
       entry ->> 'stationName' AS name,
       (entry ->> '$.location.lat')::DOUBLE AS latitude,
       (entry ->> '$.location.lng')::DOUBLE AS longitude,
       id IS NOT NULL AND name IS NOT NULL AS accepted
FROM entries
"""


def refresh_station_list(spark: SparkSession, folder: str) -> DataFrame:
    """Build the official station list from the latest feed entries and write it as sorted CSV."""
    (responses,) = read_tables(spark, folder, "station_feed")
    return station_refresh.refresh_station_list(
        responses, scratch_path(spark, "station_list")
    )


REFRESH_STATION_LIST_SQL = f"""
SELECT id, name, latitude, longitude FROM ({FLATTEN_STATION_FEED_SQL}) WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
"""


def unlisted_station_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return name and coordinate variants from trips for stations not on the official list."""
    trips, existing_stations = read_tables(spark, folder, "trips", "stations")
    return stations.unlisted_station_variants(
        stations.station_sightings(trips), existing_stations
    )


UNLISTED_STATION_VARIANTS_SQL = """
SELECT station_id, name,
       round(y, 4)::DECIMAL(9, 4) AS rounded_latitude,
       round(x, 4)::DECIMAL(9, 4) AS rounded_longitude,
       count(DISTINCT [x, y]) AS observations, count(*) AS sightings
FROM (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
           unnest([start_station_name, end_station_name]) AS name,
           unnest([start_longitude, end_longitude]) AS x,
           unnest([start_latitude, end_latitude]) AS y
    FROM trips
)
ANTI JOIN stations ON normalized_id = station_id AND data_source = 'operator_website'
WHERE station_id IS NOT NULL GROUP BY ALL
"""


def canonical_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Select each unlisted station's canonical name and coordinates, as a dry run of the upsert."""
    return stations.canonical_stations(unlisted_station_variants(spark, folder))


CANONICAL_STATIONS_SQL = f"""
SELECT station_id AS normalized_id, name AS station_name,
       rounded_latitude::DECIMAL(20, 16) AS latitude,
       rounded_longitude::DECIMAL(20, 16) AS longitude, 'trips_data' AS data_source
FROM ({UNLISTED_STATION_VARIANTS_SQL})
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id
    ORDER BY observations DESC, name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
)
"""


def upsert_inferred_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Infer unlisted stations from trips and upsert them into a copy of the station table."""
    trips, existing_stations = read_tables(spark, folder, "trips", "stations")
    store = TableStore(spark, scratch_path(spark, "store"))
    store.replace("stations", existing_stations)
    sightings = stations.station_sightings(trips)
    return station_refresh.upsert_inferred_stations(store, sightings).drop("point")


UPSERT_INFERRED_STATIONS_SQL = f"""
WITH winners AS (FROM ({CANONICAL_STATIONS_SQL}) WHERE station_name IS NOT NULL)
SELECT stations.*, 'kept' AS action FROM stations ANTI JOIN winners USING (normalized_id)
UNION ALL
SELECT winners.*, tract_gid, boroname, ntacode, ntaname, taxi_zone_gid, taxi_zone_name,
       if(stations.normalized_id IS NULL, 'inserted', 'updated')
FROM winners LEFT JOIN stations ON stations.normalized_id = winners.normalized_id
"""


def stations_in_use(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return the stations used since September 2015, for the route map."""
    return stations.stations_in_use(
        *read_tables(spark, folder, "stations", "trips"), study
    )


STATIONS_IN_USE_SQL = """
SELECT normalized_id, latitude, longitude, station_name, boroname, ntaname
FROM stations SEMI JOIN (
    SELECT unnest([start_station_id, end_station_id]) AS used
    FROM trips WHERE start_time >= TIMESTAMP '2015-09-01'
) ON used = normalized_id
"""


def match_renumbered_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Map each station id from before the renumbering to the nearest station used after it."""
    return renumbering.match_renumbered_stations(
        *read_tables(spark, folder, "trips", "stations")
    )


MATCH_RENUMBERED_STATIONS_SQL = """
WITH used AS (
    SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id,
           start_time >= '2021-02-01' AS is_new
    FROM trips
),
places AS (
    SELECT id, is_new, radians(latitude::VARCHAR::DOUBLE) AS lat,
           radians(longitude::VARCHAR::DOUBLE) AS lon
    FROM used JOIN stations ON id = normalized_id
),
close AS (
    SELECT a.id, a.is_new, b.id AS other, 2 * 6371008.7714 * asin(sqrt(sin((b.lat - a.lat) / 2) ^ 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2)) AS meters
    FROM places a JOIN places b ON a.is_new <> b.is_new
    QUALIFY meters <= min(meters) OVER (PARTITION BY a.id, a.is_new) + 0.000001
),
best AS (
    SELECT id, is_new, min(other) AS winner, arg_min(meters, other) AS meters
    FROM close GROUP BY ALL
)
SELECT p.id AS old_station_id, there.winner AS new_station_id, there.meters AS distance_in_meters,
       coalesce(back.winner = p.id, false) AS mutual
FROM places p
LEFT JOIN best there ON there.id = p.id AND NOT there.is_new
LEFT JOIN best back ON back.id = there.winner AND back.is_new
WHERE NOT p.is_new
"""
