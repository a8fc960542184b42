"""Distinct counts of active bikes and stations over a trailing window of days.

A naive rolling distinct count replicates each activity record once per day of the window. Instead,
each record sets one bit for every date on which its id counts as active, in a 64-bit mask per id
and block of dates. Masks are partially aggregated with a bitwise OR before the shuffle, so shuffle
size is bounded by ids times blocks regardless of the number of trips, and the counts are exact.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.operators.demand import filter_by_start_date
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.study import STUDY_CONFIG, StudyConfig

BLOCK_DAYS = 62


def bike_days(trips: DataFrame) -> DataFrame:
    """Return one (date, bike_id) row per trip."""
    return trips.select(F.to_date("start_time").alias("date"), "bike_id")


def station_days(trips: DataFrame) -> DataFrame:
    """Return (date, station_id) rows for both ends of each trip, using the trip's start date."""
    station_id = F.explode(F.array(*STATION_PAIR_COLUMNS)).alias("station_id")
    return trips.select(F.to_date("start_time").alias("date"), station_id)


def daily_unique_bike_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct bikes ridden on each date."""
    return bike_days(trips).distinct()


def daily_unique_station_ids(trips: DataFrame) -> DataFrame:
    """Return the distinct start and end stations used on each date."""
    return station_days(trips).distinct()


def filter_trips_in_windows(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Keep trips that fall in the trailing window of at least one study date."""
    lookback_start = study.first_day - timedelta(study.window_days - 1)
    return filter_by_start_date(trips, lookback_start, study.last_day)


def monthly_active_bikes(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count distinct `bikes` in the trailing window ending on each `date`."""
    return active_bikes(bike_days(filter_trips_in_windows(trips, study)), study)


def monthly_active_stations(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count distinct `stations` in the trailing window ending on each `date`."""
    return active_stations(station_days(filter_trips_in_windows(trips, study)), study)


def daily_activity(trips: DataFrame, study: StudyConfig = STUDY_CONFIG) -> DataFrame:
    """Return `trips` per `date` (0 if none) with the window's active `bikes` and `stations`."""
    study_trips = filter_by_start_date(trips, study.first_day, study.last_day)
    trip_counts = study_trips.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count("*").alias("trips")
    )
    active_counts = monthly_active_bikes(trips, study).join(
        monthly_active_stations(trips, study), "date"
    )
    return trip_counts.join(active_counts, "date", "right").fillna(0, "trips")


def active_bikes(sightings: DataFrame, study: StudyConfig = STUDY_CONFIG) -> DataFrame:
    """Compute `monthly_active_bikes` from (date, bike_id) rows. Duplicates are allowed."""
    return count_active(
        build_activity_bitmasks(sightings, "bike_id", study), "bikes", study
    )


def active_stations(
    sightings: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute `monthly_active_stations` from (date, station_id) rows. Duplicates are allowed."""
    return count_active(
        build_activity_bitmasks(sightings, "station_id", study), "stations", study
    )


def build_activity_bitmasks(
    sightings: DataFrame, id_column: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Build a `mask` per `id` and date `block`, marking study dates whose window contains the id.

    `sightings` must contain `date` and `id_column`, and may be a streaming DataFrame.
    """
    offset = F.datediff("date", F.lit(study.first_day))
    last_offset = (study.last_day - study.first_day).days
    active_ranges = sightings.filter(
        offset.between(1 - study.window_days, last_offset)
    ).select(
        F.col(id_column).alias("id"),
        F.greatest(offset, F.lit(0)).alias("first"),
        F.least(offset + (study.window_days - 1), F.lit(last_offset)).alias("last"),
    )
    blocks = F.sequence(
        *((F.col(bound) / BLOCK_DAYS).cast("int") for bound in ("first", "last"))
    )
    block_start = F.col("block") * BLOCK_DAYS
    start_bit = F.greatest(F.col("first") - block_start, F.lit(0))
    stop_bit = F.least(F.col("last") - block_start + 1, F.lit(BLOCK_DAYS))
    return (
        active_ranges.withColumn("block", F.explode(blocks))
        .groupBy("id", "block")
        .agg(F.bit_or(_bit_mask(stop_bit) - _bit_mask(start_bit)).alias("mask"))
    )


def count_active(
    masks: DataFrame, output_column: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count the non-null ids active on each date. Dates with an empty window are omitted."""
    day = F.date_add(F.lit(study.first_day), F.col("block") * BLOCK_DAYS + F.col("bit"))
    return (
        masks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))))
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy(day.alias("date"))
        .agg(F.count("id").alias(output_column))
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
