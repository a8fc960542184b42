"""Rebalancing metrics: how often bikes are transported between a drop-off and their next trip."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import rebalancing
from spokework.sources.tables import read_tables


def bike_trip_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link each trip to the same bike's next trip."""
    return rebalancing.bike_trip_links(*read_tables(spark, folder, "trips"))


BIKE_TRIP_LINKS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY start_time NULLS LAST, id) AS nth
    FROM trips
)
SELECT ride.id, ride.bike_id, ride.start_time, ride.stop_time, ride.end_station_id,
       later.start_station_id AS next_start_station_id, later.start_time AS next_start_time
FROM numbered ride JOIN numbered later ON later.bike_id = ride.bike_id AND later.nth = ride.nth + 1
WHERE later.start_station_id IS NOT NULL
"""

_DROP_OFFS_SUBQUERY = f"""(
    SELECT end_station_id, date_trunc('month', stop_time)::DATE AS month,
           hour(stop_time)::INT AS hour, (end_station_id <> next_start_station_id)::INT AS moved
    FROM ({BIKE_TRIP_LINKS_SQL})
)"""
_COUNT_COLUMNS = "count(*) AS total_drop_offs, sum(moved)::BIGINT AS transported"
_RATE_COLUMNS = f"{_COUNT_COLUMNS}, sum(moved) / count(*) AS frac"


def station_transports(spark: SparkSession, folder: str) -> DataFrame:
    """Count drop-offs and transported bikes per station."""
    return rebalancing.station_transports(bike_trip_links(spark, folder))


STATION_TRANSPORTS_SQL = (
    f"SELECT end_station_id, {_COUNT_COLUMNS} FROM {_DROP_OFFS_SUBQUERY} GROUP BY ALL"
)


def monthly_station_transports(spark: SparkSession, folder: str) -> DataFrame:
    """Count drop-offs and transported bikes per station and month."""
    return rebalancing.monthly_station_transports(bike_trip_links(spark, folder))


MONTHLY_STATION_TRANSPORTS_SQL = f"""
SELECT month, end_station_id, {_COUNT_COLUMNS} FROM {_DROP_OFFS_SUBQUERY} GROUP BY ALL
"""


def hourly_station_transports(spark: SparkSession, folder: str) -> DataFrame:
    """Count drop-offs and transported bikes per station and hour of day."""
    return rebalancing.hourly_station_transports(bike_trip_links(spark, folder))


HOURLY_STATION_TRANSPORTS_SQL = f"""
SELECT hour, end_station_id, {_COUNT_COLUMNS} FROM {_DROP_OFFS_SUBQUERY} GROUP BY ALL
"""


def transport_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the system-wide fraction of drop-offs after which the bike is transported."""
    return rebalancing.transport_rate(station_transports(spark, folder))


TRANSPORT_RATE_SQL = f"SELECT {_RATE_COLUMNS} FROM {_DROP_OFFS_SUBQUERY}"


def transport_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bike transport rate by month."""
    return rebalancing.transport_rate(
        monthly_station_transports(spark, folder), "month"
    )


TRANSPORT_RATE_BY_MONTH_SQL = (
    f"SELECT month, {_RATE_COLUMNS} FROM {_DROP_OFFS_SUBQUERY} GROUP BY ALL"
)


def transport_rate_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Rank drop-off neighborhoods by bike transport rate."""
    return rebalancing.transport_rate_by_neighborhood(
        station_transports(spark, folder), *read_tables(spark, folder, "stations")
    )


TRANSPORT_RATE_BY_NEIGHBORHOOD_SQL = f"""
SELECT *, rank() OVER (ORDER BY frac DESC) AS rank
FROM (
    SELECT ntaname, {_RATE_COLUMNS}
    FROM {_DROP_OFFS_SUBQUERY} JOIN stations ON normalized_id = end_station_id GROUP BY ALL
)
"""


def transport_rate_by_neighborhood_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bike transport rate by drop-off neighborhood and hour of day."""
    return rebalancing.transport_rate_by_neighborhood_hour(
        hourly_station_transports(spark, folder),
        *read_tables(spark, folder, "stations"),
    )


TRANSPORT_RATE_BY_NEIGHBORHOOD_HOUR_SQL = f"""
SELECT ntaname, hour, {_RATE_COLUMNS}, count(*) > 100 AS over_100, count(*) > 1000 AS over_1000
FROM {_DROP_OFFS_SUBQUERY} JOIN stations ON normalized_id = end_station_id GROUP BY ALL
"""
