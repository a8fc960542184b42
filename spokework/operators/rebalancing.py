"""Detect rebalancing: a bike's next trip starts at a station other than its drop-off station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.clock import month_start
from spokework.functions.ordering import with_lead_skew_safe

LINK_INPUT_COLUMNS = [
    "id",
    "bike_id",
    "start_time",
    "stop_time",
    "start_station_id",
    "end_station_id",
]


def trip_sort_order() -> list[Column]:
    """Return the sort keys for a bike's trips: start time (nulls last), then id."""
    return [F.col("start_time").isNull(), F.col("start_time"), F.col("id")]


def was_transported() -> Column:
    """Return whether the bike was moved between linked trips, or null if either station is null."""
    return F.col("end_station_id") != F.col("next_start_station_id")


def bike_trip_links(trips: DataFrame, rows_per_run: int | None = None) -> DataFrame:
    """Link each drop-off to the start station and start time of the same bike's next trip.

    Excludes each bike's last trip and trips whose next trip has no start station. Trips without a
    bike id, including all trips in the modern file layout, cannot be linked.
    """
    bike_trips = trips.filter(F.col("bike_id").isNotNull()).select(*LINK_INPUT_COLUMNS)
    links = with_lead_skew_safe(
        bike_trips,
        "bike_id",
        trip_sort_order(),
        ["start_station_id", "start_time"],
        rows_per_run,
    )
    return links.filter(F.col("next_start_station_id").isNotNull()).drop(
        "start_station_id"
    )


def station_transports(links: DataFrame) -> DataFrame:
    """Count drop-offs and transported bikes per station."""
    return _count_transports(links, "end_station_id")


def monthly_station_transports(links: DataFrame) -> DataFrame:
    """Count drop-offs and transported bikes per station and drop-off month."""
    return _count_transports(
        links, month_start("stop_time").alias("month"), "end_station_id"
    )


def hourly_station_transports(links: DataFrame) -> DataFrame:
    """Count drop-offs and transported bikes per station and drop-off hour of day."""
    return _count_transports(links, F.hour("stop_time").alias("hour"), "end_station_id")


def transport_rate(transports: DataFrame, *keys: str) -> DataFrame:
    """Roll station counts up to `keys`. `frac` is a ratio of totals, not a mean of ratios."""
    totals = transports.groupBy(*keys).agg(
        F.coalesce(F.sum("total_drop_offs"), F.lit(0)).alias("total_drop_offs"),
        F.sum("transported").alias("transported"),
    )
    return totals.withColumn("frac", F.try_divide("transported", "total_drop_offs"))


def transport_rate_by_neighborhood(
    transports: DataFrame, stations: DataFrame
) -> DataFrame:
    """Rank neighborhoods by transport rate, given the output of `station_transports`.

    The unpartitioned window sorts one row per neighborhood, so it does not grow with trip volume.
    """
    rates = transport_rate(_with_neighborhood(transports, stations), "ntaname")
    return rates.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("frac"))).cast("long")
    )


def transport_rate_by_neighborhood_hour(
    hourly_transports: DataFrame,
    stations: DataFrame,
    thresholds: tuple[int, ...] = (100, 1000),
) -> DataFrame:
    """Compute the transport rate per neighborhood and hour, with `over_<n>` sample size flags."""
    rates = transport_rate(
        _with_neighborhood(hourly_transports, stations), "ntaname", "hour"
    )
    return rates.withColumns(
        {f"over_{n}": F.col("total_drop_offs") > n for n in thresholds}
    )


def _count_transports(links: DataFrame, *keys: Column | str) -> DataFrame:
    return links.groupBy(*keys).agg(
        F.count("*").alias("total_drop_offs"),
        F.sum(was_transported().cast("long")).alias("transported"),
    )


def _with_neighborhood(transports: DataFrame, stations: DataFrame) -> DataFrame:
    neighborhoods = stations.select(
        F.col("normalized_id").alias("end_station_id"), "ntaname"
    )
    return transports.join(neighborhoods, "end_station_id")
