"""Daily active bikes and stations."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import fleet, sketches
from spokework.sources.tables import read_tables
from spokework.study import STUDY_CONFIG, StudyConfig


def daily_unique_bike_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct bike ids used on each date."""
    return fleet.daily_unique_bike_ids(*read_tables(spark, folder, "trips"))


DAILY_UNIQUE_BIKE_IDS_SQL = (
    "SELECT DISTINCT start_time::DATE AS date, bike_id FROM trips"
)


def daily_unique_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct station ids used as an origin or destination on each date."""
    return fleet.daily_unique_station_ids(*read_tables(spark, folder, "trips"))


DAILY_UNIQUE_STATION_IDS_SQL = """
SELECT DISTINCT start_time::DATE AS date, unnest([start_station_id, end_station_id]) AS station_id
FROM trips
"""


def monthly_active_bikes(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count the distinct bikes used in the trailing 28-day window for each date."""
    return fleet.monthly_active_bikes(*read_tables(spark, folder, "trips"), study)


MONTHLY_ACTIVE_BIKES_SQL = f"""
SELECT date, count(DISTINCT bike_id) AS bikes
FROM (SELECT date + unnest(range(28))::INT AS date, bike_id FROM ({DAILY_UNIQUE_BIKE_IDS_SQL}))
WHERE date BETWEEN '2013-08-01' AND '2015-12-31' GROUP BY ALL
"""


def monthly_active_stations(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count the distinct stations used in the trailing 28-day window for each date."""
    return fleet.monthly_active_stations(*read_tables(spark, folder, "trips"), study)


MONTHLY_ACTIVE_STATIONS_SQL = f"""
SELECT date, count(DISTINCT station_id) AS stations
FROM (
    SELECT date + unnest(range(28))::INT AS date, station_id FROM ({DAILY_UNIQUE_STATION_IDS_SQL})
)
WHERE date BETWEEN '2013-08-01' AND '2015-12-31' GROUP BY ALL
"""


def approx_active_fleet(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Estimate distinct bike and station counts per trailing 28-day window without storing ids."""
    return sketches.approx_active_fleet(*read_tables(spark, folder, "trips"), study)
