"""Demand by station pair, neighborhood, borough and hour."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import demand, sketches
from spokework.sources.tables import read_tables
from spokework.study import STUDY_CONFIG, StudyConfig

RECENT_TRIPS_CTE = """
recent AS (
    SELECT *,
           start_time::DATE AS date,
           hour(start_time)::INT AS hour,
           isodow(start_time) <= 5 AS weekday,
           isodow(start_time) <= 5 AND hour(start_time) IN (7, 8, 9, 17, 18, 19) AS rush
    FROM trips WHERE start_time >= TIMESTAMP '2015-09-01'
)"""

_TRIPS_WITH_STATIONS_CTE = f"""{RECENT_TRIPS_CTE},
placed AS (
    SELECT recent.*, origin, destination
    FROM recent
    JOIN stations origin ON origin.normalized_id = start_station_id
    JOIN stations destination ON destination.normalized_id = end_station_id
)"""


def station_to_station_counts(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count trips per station pair, since September 2015 by default."""
    return demand.station_to_station_counts(*read_tables(spark, folder, "trips"), study)


STATION_TO_STATION_COUNTS_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT start_station_id, end_station_id, count(*) AS trips FROM recent GROUP BY ALL
"""


def rush_hour_station_to_station_counts(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count weekday rush-hour trips per station pair, since September 2015 by default."""
    return demand.rush_hour_station_to_station_counts(
        *read_tables(spark, folder, "trips"), study
    )


RUSH_HOUR_STATION_TO_STATION_COUNTS_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT start_station_id, end_station_id, count(*) AS trips FROM recent WHERE rush GROUP BY ALL
"""


def weekday_station_to_station_hourly(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count weekday trips by date, hour and origin-destination pair."""
    return demand.weekday_station_to_station_hourly(
        *read_tables(spark, folder, "trips"), study
    )


WEEKDAY_STATION_TO_STATION_HOURLY_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT date, hour, start_station_id, end_station_id, count(*) AS trips
FROM recent WHERE weekday GROUP BY ALL
"""


def hourly_demand_profile(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute average trips per hour of day, for weekdays and weekends."""
    return demand.hourly_demand_profile(*read_tables(spark, folder, "trips"), study)


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {RECENT_TRIPS_CTE}
SELECT hour, weekday, count(*) AS trips, count(DISTINCT date) AS number_of_days,
       count(*) / count(DISTINCT date) AS avg_trips
FROM recent GROUP BY ALL
"""


def borough_flows_hourly(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count weekday trips per hour within and between Manhattan and the outer boroughs."""
    return demand.borough_flows_hourly(
        *read_tables(spark, folder, "trips", "stations"), study
    )


BOROUGH_FLOWS_HOURLY_SQL = f"""
WITH {_TRIPS_WITH_STATIONS_CTE},
sides AS (
    SELECT date, hour,
           if(origin.boroname = 'Manhattan', 'Manhattan', 'Outer Boroughs') AS start_boro,
           if(destination.boroname = 'Manhattan', 'Manhattan', 'Outer Boroughs') AS end_boro
    FROM placed WHERE weekday
)
SELECT hour, start_boro, end_boro, start_boro || ' to ' || end_boro AS name,
       count(*) AS total, count(DISTINCT date) AS number_of_days,
       count(*) / count(DISTINCT date) AS avg_trips, start_boro <> end_boro AS cross_borough
FROM sides GROUP BY ALL
"""


def ranked_routes(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Rank station pairs by total and rush-hour trip counts, and include station names."""
    return demand.ranked_routes(*read_tables(spark, folder, "trips", "stations"), study)


RANKED_ROUTES_SQL = f"""
WITH {_TRIPS_WITH_STATIONS_CTE},
pairs AS (
    SELECT start_station_id, end_station_id,
           count(*) AS trips, count(*) FILTER (rush) AS rush_hour_trips,
           origin.station_name AS start_name, destination.station_name AS end_name,
           origin.ntaname AS start_ntaname, destination.ntaname AS end_ntaname
    FROM placed GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY trips DESC) AS rank,
       rank() OVER (ORDER BY rush_hour_trips DESC) AS rush_hour_rank
FROM pairs
"""


def ranked_neighborhood_flows(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Rank origin-destination neighborhood pairs by trip count."""
    return demand.ranked_neighborhood_flows(
        *read_tables(spark, folder, "trips", "stations"), study
    )


RANKED_NEIGHBORHOOD_FLOWS_SQL = f"""
WITH {_TRIPS_WITH_STATIONS_CTE},
flows AS (
    SELECT origin.ntaname AS start_ntaname, destination.ntaname AS end_ntaname,
           count(*) AS total, count(*) FILTER (rush) AS rush_hour_total
    FROM placed GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total DESC) AS rank FROM flows
"""


def approx_popular_routes(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Find station pairs with at least 0.1% of all trips, using a bounded-memory sketch."""
    return sketches.approx_popular_routes(*read_tables(spark, folder, "trips"), study)
