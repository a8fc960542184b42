"""Register tables and domain-specific functions for use in Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from spokework.functions.geometry import MEAN_EARTH_RADIUS_METERS
from spokework.functions.station_ids import CUTOVER
from spokework.sources.tables import TableSource

# The planner inlines SQL functions, so they add no overhead over the equivalent expressions.
_SQL_FUNCTIONS = {
    "normalize_station_id(id STRING, started TIMESTAMP_NTZ) RETURNS STRING": f"""
        CASE to_date(started) < DATE '{CUTOVER}'
            WHEN true THEN regexp_replace(id, r'[.](0|00)\\z', '')
            WHEN false THEN id || if(id RLIKE r'\\A[0-9]+[.][0-9]\\z', '0', '')
        END""",
    "sphere_meters(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE": f"""
        2 * {MEAN_EARTH_RADIUS_METERS} * asin(sqrt(
            pow(sin(radians(lat2 - lat1) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)
        ))""",
}


def register_functions(spark: SparkSession) -> None:
    """Register `normalize_station_id` and `sphere_meters` as temporary functions in this session."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_views(tables: TableSource, names: Iterable[str] | None = None) -> None:
    """Create a temporary view for each named table, defaulting to all available tables."""
    for name in tables.names() if names is None else names:
        tables.read(name).createOrReplaceTempView(name)
