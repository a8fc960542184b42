"""Queries for daily ridership enriched with weather and calendar attributes."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import fleet, weather
from spokework.plans.report import DAILY_EXPORT_FILENAME, export_daily_trips
from spokework.queries.fleet import MONTHLY_ACTIVE_STATIONS_SQL
from spokework.sources.tables import read_tables
from spokework.storage.scratch import scratch_path
from spokework.study import STUDY_CONFIG, StudyConfig

_DAYS_CTE = """
observed AS (
    SELECT observed_on AS date, * EXCLUDE (observed_on, station_id, station_name),
           dayofweek(observed_on)::INT AS dow,
           year(observed_on)::INT AS year,
           month(observed_on)::INT AS month,
           observed_on IN (SELECT holiday_date FROM holidays) AS holiday
    FROM weather_observations
),
days AS (
    FROM (SELECT start_time::DATE AS date, count(*) AS trips FROM trips GROUP BY ALL)
    JOIN observed USING (date)
)"""


def daily_trips_with_weather(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Export daily trip counts to CSV with weather, calendar and active station counts."""
    trips, holidays = read_tables(spark, folder, "trips", "holidays")
    active_stations = fleet.monthly_active_stations(trips, study)
    daily_trips = weather.daily_trips_with_weather(
        _load_daily_series(spark, folder), holidays, active_stations
    )
    return export_daily_trips(
        daily_trips, f"{scratch_path(spark, 'export')}/{DAILY_EXPORT_FILENAME}"
    )


DAILY_TRIPS_WITH_WEATHER_SQL = f"""
WITH {_DAYS_CTE}
SELECT days.*, active.stations AS stations_in_service, isodow(date) <= 5 AS weekday,
       isodow(date) <= 5 AND NOT holiday AS weekday_non_holiday
FROM days LEFT JOIN ({MONTHLY_ACTIVE_STATIONS_SQL}) active USING (date)
"""


def station_daily_trips_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily departures per station and add weather, calendar and geographic attributes."""
    return weather.station_daily_trips_with_weather(
        *read_tables(
            spark, folder, "trips", "weather_observations", "stations", "holidays"
        )
    )


STATION_DAILY_TRIPS_WITH_WEATHER_SQL = f"""
WITH {_DAYS_CTE},
departures AS (
    SELECT start_time::DATE AS date, start_station_id AS station_id, count(*) AS trips
    FROM trips GROUP BY ALL
)
SELECT departures.*, observed.* EXCLUDE (date), station_name, ntaname, boroname, tract_gid
FROM departures JOIN observed USING (date) JOIN stations ON normalized_id = station_id
"""


def trips_by_day_of_week(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute the average daily trip count for each day of the week."""
    return weather.trips_by_day_of_week(_load_daily_series(spark, folder), study)


TRIPS_BY_DAY_OF_WEEK_SQL = f"""
WITH {_DAYS_CTE}
SELECT dow, strftime(date, '%a') AS day_name, count(*) AS days, avg(trips) AS avg_trips
FROM days WHERE date >= '2015-09-01' GROUP BY ALL
"""


def trailing_trip_totals(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return daily trip counts with a rolling sum over the last 28 rows."""
    return weather.trailing_trip_totals(_load_daily_series(spark, folder), study)


TRAILING_TRIP_TOTALS_SQL = f"""
WITH {_DAYS_CTE}
SELECT date, dow, trips,
       if(count(*) OVER recent = 28, sum(trips) OVER recent, NULL)::BIGINT AS monthly
FROM days WINDOW recent AS (ORDER BY date ROWS 27 PRECEDING)
"""


def _load_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return weather.daily_series(
        *read_tables(spark, folder, "trips", "weather_observations")
    )
