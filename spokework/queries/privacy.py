"""Re-identification risk in published trip data."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import privacy
from spokework.sources.tables import read_tables

_TRIPS_WITH_AGE_SUBQUERY = """(
    SELECT *, (year(start_time) - birth_year)::INT AS age
    FROM trips WHERE birth_year >= 1920 AND gender IN (1, 2) AND user_type = 'Subscriber'
)"""


def lookalike_groups_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscriber trips by quasi-identifiers: start hour, start station, gender and age."""
    return privacy.lookalike_groups_hourly(*read_tables(spark, folder, "trips"))


LOOKALIKE_GROUPS_HOURLY_SQL = f"""
SELECT date_trunc('hour', start_time) AS truncated_to_hour, start_station_id, gender, age,
       count(*) AS trips
FROM {_TRIPS_WITH_AGE_SUBQUERY} GROUP BY ALL
"""


def lookalike_groups_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscriber trips by quasi-identifiers: start date, start station, gender and age."""
    return privacy.lookalike_groups_daily(*read_tables(spark, folder, "trips"))


LOOKALIKE_GROUPS_DAILY_SQL = f"""
SELECT start_time::DATE AS truncated_to_day, start_station_id, gender, age, count(*) AS trips
FROM {_TRIPS_WITH_AGE_SUBQUERY} GROUP BY ALL
"""

UNIQUENESS_COLUMNS = """
coalesce(sum(trips), 0)::BIGINT AS total,
count(*) FILTER (trips = 1) AS unique_trips,
count(*) FILTER (trips = 1) / sum(trips) AS uniq_frac
"""


def unique_trip_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of uniquely identifiable trips at hourly and daily granularity."""
    return privacy.unique_trip_fraction(lookalike_groups_hourly(spark, folder))


UNIQUE_TRIP_FRACTION_SQL = f"""
SELECT 'hour' AS grain, {UNIQUENESS_COLUMNS} FROM ({LOOKALIKE_GROUPS_HOURLY_SQL})
UNION ALL
SELECT 'day' AS grain, {UNIQUENESS_COLUMNS} FROM ({LOOKALIKE_GROUPS_DAILY_SQL})
"""


def uniqueness_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of uniquely identifiable trips by age and gender."""
    return privacy.uniqueness_by_age_gender(lookalike_groups_hourly(spark, folder))


UNIQUENESS_BY_AGE_GENDER_SQL = f"""
SELECT ['male', 'female'][gender] AS gender, age, total, uniq_frac, total > 5000 AS charted
FROM (SELECT gender, age, {UNIQUENESS_COLUMNS} FROM ({LOOKALIKE_GROUPS_HOURLY_SQL}) GROUP BY ALL)
WHERE age BETWEEN 16 AND 80
"""
