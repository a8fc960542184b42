"""Study-wide jobs: constraint checks, analysis tables and the report."""

from pyspark.sql import DataFrame, SparkSession

from spokework.plans import analysis, audit, report
from spokework.queries import (
    demand,
    fleet,
    privacy,
    rebalancing,
    routes,
    speed,
    weather,
)
from spokework.sources.tables import open_tables
from spokework.storage.scratch import scratch_path
from spokework.study import STUDY_CONFIG, StudyConfig


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys, missing values, duplicate trips and unknown station references."""
    return audit.check_constraints(
        open_tables(spark, folder), scratch_path(spark, "offenders")
    )


CONSTRAINT_VIOLATIONS_SQL = """
SELECT unnest(['trip_id', 'trip_content', 'trip_station_null', 'trip_station_unknown']) AS rule,
       count(*) AS rows_checked,
       unnest([
           count(*) - count(DISTINCT [id]),
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM trips)),
           count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL),
           count(*) FILTER (start_station_id NOT IN (SELECT normalized_id FROM stations)
                            OR end_station_id NOT IN (SELECT normalized_id FROM stations))
       ]) AS violations
FROM trips
UNION ALL
SELECT unnest(['station_id', 'station_name']), count(*),
       unnest([count(*) - count(DISTINCT [normalized_id]), count(*) - count(station_name)])
FROM stations
UNION ALL
SELECT 'weather_date', count(*), count(*) - count(DISTINCT [observed_on]) FROM weather_observations
UNION ALL
SELECT unnest(['leg_id', 'leg_number']), count(*),
       unnest([count(*) - count(DISTINCT [id]),
               count(*) - count(DISTINCT (start_station_id, end_station_id, leg_number))])
FROM directions_legs
"""


def prepare_analysis_tables(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Build and write the twenty derived tables, and return their row counts."""
    tables = open_tables(spark, folder)
    return analysis.prepare_analysis_tables(
        tables, scratch_path(spark, "analysis"), study
    )


_DERIVED_TABLES = {
    "station_to_station_counts": demand.STATION_TO_STATION_COUNTS_SQL,
    "rush_hour_station_to_station_counts": demand.RUSH_HOUR_STATION_TO_STATION_COUNTS_SQL,
    "weekday_station_to_station_hourly": demand.WEEKDAY_STATION_TO_STATION_HOURLY_SQL,
    "hourly_demand_profile": demand.HOURLY_DEMAND_PROFILE_SQL,
    "borough_flows_hourly": demand.BOROUGH_FLOWS_HOURLY_SQL,
    "leg_counts": routes.LEG_COUNTS_SQL,
    "expected_durations": routes.EXPECTED_DURATIONS_SQL,
    "weekday_rush_hour_data": speed.WEEKDAY_RUSH_HOUR_DATA_SQL,
    "daily_unique_station_ids": fleet.DAILY_UNIQUE_STATION_IDS_SQL,
    "daily_unique_bike_ids": fleet.DAILY_UNIQUE_BIKE_IDS_SQL,
    "monthly_active_stations": fleet.MONTHLY_ACTIVE_STATIONS_SQL,
    "monthly_active_bikes": fleet.MONTHLY_ACTIVE_BIKES_SQL,
    "daily_trips_with_weather": weather.DAILY_TRIPS_WITH_WEATHER_SQL,
    "station_daily_trips_with_weather": weather.STATION_DAILY_TRIPS_WITH_WEATHER_SQL,
    "bike_trip_links": rebalancing.BIKE_TRIP_LINKS_SQL,
    "station_transports": rebalancing.STATION_TRANSPORTS_SQL,
    "monthly_station_transports": rebalancing.MONTHLY_STATION_TRANSPORTS_SQL,
    "hourly_station_transports": rebalancing.HOURLY_STATION_TRANSPORTS_SQL,
    "lookalike_groups_hourly": privacy.LOOKALIKE_GROUPS_HOURLY_SQL,
    "lookalike_groups_daily": privacy.LOOKALIKE_GROUPS_DAILY_SQL,
}

PREPARE_ANALYSIS_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _DERIVED_TABLES.items()
)


def publish_analysis_report(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Fit both models, write each chart's source table, and return the row counts."""
    tables = open_tables(spark, folder)
    return report.publish_analysis_report(tables, scratch_path(spark, "report"), study)
