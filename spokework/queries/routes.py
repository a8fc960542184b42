"""Queries for cycling routes, their road segments and trip counts per segment."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import routes
from spokework.plans.route_import import convert_directions
from spokework.queries.demand import RECENT_TRIPS_CTE, station_to_station_counts
from spokework.sources.directions import parse_directions
from spokework.sources.tables import read_tables
from spokework.storage.scratch import scratch_path
from spokework.study import STUDY_CONFIG, StudyConfig


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build one cycling directions request for each station pair that has trips."""
    return routes.route_requests(*read_tables(spark, folder, "trips", "stations"))


ROUTE_REQUESTS_SQL = r"""
WITH places AS (
    SELECT normalized_id,
           regexp_replace(latitude || ',' || longitude, '(\.\d+?)0*\b', '\1', 'g') AS place
    FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT DISTINCT start_station_id, end_station_id,
       a.place AS origin, b.place AS destination, 'bicycling' AS mode
FROM trips
JOIN places a ON a.normalized_id = start_station_id
JOIN places b ON b.normalized_id = end_station_id
"""


def route_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Extract step durations and polylines from each station pair's latest valid response."""
    return routes.route_steps(
        parse_directions(*read_tables(spark, folder, "directions_responses"))
    )


ROUTE_STEPS_SQL = """
WITH newest AS (
    SELECT start_station_id, end_station_id, response_id,
           json_extract(if(json_valid(response_json), response_json, NULL),
                        '$.routes[0].legs[0].steps[*]') AS steps
    FROM directions_responses WHERE len(steps) > 0
    QUALIFY response_id = max(response_id) OVER (PARTITION BY start_station_id, end_station_id)
)
SELECT * EXCLUDE (steps), generate_subscripts(steps, 1)::INT AS step,
       (unnest(steps) ->> '$.duration.value')::DOUBLE AS step_seconds,
       unnest(steps) ->> '$.polyline.points' AS polyline
FROM newest
"""


def route_points(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each route into points in travel order, for plotting on a map."""
    return routes.route_points(
        route_steps(spark, folder).drop("response_id", "step_seconds")
    )


ROUTE_POINTS_SQL = f"""
WITH numbers AS (
    SELECT start_station_id, end_station_id, step,
           generate_subscripts(codes, 1) + 1 AS nth, unnest(codes) AS code
    FROM (SELECT *, regexp_extract_all(polyline, '[_-~]*[?-^]') AS codes FROM ({ROUTE_STEPS_SQL}))
    WHERE array_to_string(codes, '') = polyline AND len(codes) % 2 = 0
),
decoded AS (
    SELECT *, (nth // 2)::INT AS position,
           list_sum([((ascii(code[i + 1]) - 63) % 32)::BIGINT << (5 * i)
                     FOR i IN range(len(code))])::BIGINT AS zigzag,
           if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) * 0.00001 AS delta
    FROM numbers
)
SELECT start_station_id, end_station_id, step, position,
       (sum(sum(delta) FILTER (nth % 2 = 0)) OVER along)::DECIMAL(9, 6) AS latitude,
       (sum(sum(delta) FILTER (nth % 2 = 1)) OVER along)::DECIMAL(9, 6) AS longitude
FROM decoded GROUP BY start_station_id, end_station_id, step, position
WINDOW along AS (PARTITION BY start_station_id, end_station_id, step ORDER BY position)
"""


def directions_to_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Convert stored directions to numbered straight road segments and write them to a table."""
    (responses,) = read_tables(spark, folder, "directions_responses")
    return convert_directions(responses, scratch_path(spark, "directions"))


DIRECTIONS_TO_LEGS_SQL = f"""
WITH points AS ({ROUTE_POINTS_SQL})
SELECT start_station_id, end_station_id, (row_number() OVER along)::INT AS leg_number, step,
       a.latitude AS start_latitude, a.longitude AS start_longitude,
       b.latitude AS end_latitude, b.longitude AS end_longitude
FROM points a JOIN points b USING (start_station_id, end_station_id, step)
WHERE b.position = a.position + 1
WINDOW along AS (PARTITION BY start_station_id, end_station_id ORDER BY step, a.position)
"""


def estimate_leg_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the duration of each decoded road segment, for merging with stored segments."""
    return routes.estimate_leg_durations(route_steps(spark, folder))


def merge_fetched_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment table with newly fetched routes upserted."""
    (existing_legs,) = read_tables(spark, folder, "directions_legs")
    return routes.upsert_routes(existing_legs, estimate_leg_durations(spark, folder))


def expected_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected duration and distance of each route."""
    return routes.expected_durations(*read_tables(spark, folder, "directions_legs"))


EXPECTED_DURATIONS_SQL = """
SELECT start_station_id, end_station_id, sum(duration)::DOUBLE AS duration_in_seconds,
       sum(2 * 6371008.7714 * asin(sqrt(
           sin(radians(end_latitude - start_latitude) / 2) ** 2
           + cos(radians(start_latitude)) * cos(radians(end_latitude))
             * sin(radians(end_longitude - start_longitude) / 2) ** 2
       ))) AS distance_in_meters
FROM directions_legs GROUP BY ALL
"""


def leg_counts(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count trips per stored road segment, for the road usage heat map."""
    (legs,) = read_tables(spark, folder, "directions_legs")
    return routes.leg_counts(station_to_station_counts(spark, folder, study), legs)


LEG_COUNTS_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT leg.start_latitude, leg.start_longitude, leg.end_latitude, leg.end_longitude,
       count(*) AS total
FROM recent JOIN directions_legs leg USING (start_station_id, end_station_id)
WHERE start_station_id <> end_station_id GROUP BY ALL
"""


def road_usage_from_responses(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute usage per road segment directly from trips and raw directions responses."""
    pair_counts = station_to_station_counts(spark, folder, study)
    return routes.compute_road_usage(pair_counts, route_steps(spark, folder))


ROAD_USAGE_FROM_RESPONSES_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT leg.start_latitude, leg.start_longitude, leg.end_latitude, leg.end_longitude,
       count(*) AS total, count(DISTINCT (start_station_id, end_station_id)) AS routes
FROM recent JOIN ({DIRECTIONS_TO_LEGS_SQL}) leg USING (start_station_id, end_station_id)
WHERE start_station_id <> end_station_id GROUP BY ALL
"""
