"""Daily ridership enriched with weather and calendar attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.clock import day_name, day_of_week, is_weekday
from spokework.functions.ordering import rolling_sum
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.study import STUDY_CONFIG, StudyConfig

MEASURE_COLUMNS = [
    "precipitation",
    "snow_depth",
    "snowfall",
    "max_temperature",
    "min_temperature",
    "average_wind_speed",
]
CALENDAR_COLUMNS = ["dow", "year", "month", "holiday"]
WORKDAY_FLAGS = ["weekday", "weekday_non_holiday"]


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Join weather measures on `date`, dropping rows with no weather observation."""
    return df.join(
        weather.select(F.col("observed_on").alias("date"), *MEASURE_COLUMNS), "date"
    )


def with_calendar(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the `CALENDAR_COLUMNS` and `WORKDAY_FLAGS` for each row's `date`."""
    holiday_lookup = holidays.select(
        F.col("holiday_date").alias("date"), F.lit(True).alias("holiday")
    )
    is_holiday = F.col("holiday").isNotNull()
    return df.join(holiday_lookup, "date", "left").withColumns(
        {
            "dow": day_of_week("date"),
            "year": F.year("date"),
            "month": F.month("date"),
            "holiday": is_holiday,
            "weekday": is_weekday("date"),
            "weekday_non_holiday": is_weekday("date") & ~is_holiday,
        }
    )


def daily_series(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Count `trips` per start `date` and join weather. Days missing either are omitted, not zero."""
    daily_counts = trips.groupBy(F.to_date("start_time").alias("date")).agg(
        F.count("*").alias("trips")
    )
    return with_weather(daily_counts, weather)


def daily_trips_with_weather(
    series: DataFrame, holidays: DataFrame, active_stations: DataFrame
) -> DataFrame:
    """Enrich a `daily_series` with calendar columns and, where known, the active station count."""
    station_counts = active_stations.withColumnRenamed(
        "stations", "stations_in_service"
    )
    return (
        with_calendar(series, holidays)
        .join(station_counts, "date", "left")
        .select(
            "date",
            "trips",
            *MEASURE_COLUMNS,
            *CALENDAR_COLUMNS,
            "stations_in_service",
            *WORKDAY_FLAGS
        )
    )


def count_station_departures(trips: DataFrame) -> DataFrame:
    """Count `trips` per start `date` and start `station_id`. Supports streaming input."""
    group_keys = F.to_date("start_time").alias("date"), F.col("start_station_id").alias(
        "station_id"
    )
    return trips.groupBy(*group_keys).agg(F.count("*").alias("trips"))


def station_activity(trips: DataFrame) -> DataFrame:
    """Count departures per start date and station, with 0 `trips` for arrival-only stations."""
    endpoints = F.posexplode(F.array(*STATION_PAIR_COLUMNS)).alias("end", "station_id")
    return (
        trips.select(F.to_date("start_time").alias("date"), endpoints)
        .groupBy("date", "station_id")
        .agg(F.count_if(F.col("end") == 0).alias("trips"))
    )


def build_daily_series_from_departures(
    departures: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build the `daily_series` from the output of `count_station_departures`."""
    return with_weather(
        departures.groupBy("date").agg(F.sum("trips").alias("trips")), weather
    )


def with_station_attributes(
    df: DataFrame, stations: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given station attributes on `station_id`, dropping rows with unknown stations."""
    station_lookup = stations.select(
        F.col("normalized_id").alias("station_id"), *attributes
    )
    return df.join(station_lookup, "station_id")


def station_daily_trips_with_weather(
    trips: DataFrame, weather: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return daily departures per known station with weather, calendar and geography columns."""
    return enrich_departures(
        count_station_departures(trips), weather, stations, holidays
    )


def enrich_departures(
    departures: DataFrame, weather: DataFrame, stations: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add weather, calendar and station attributes to the output of `count_station_departures`."""
    attributes = ["station_name", "ntaname", "boroname", "tract_gid"]
    enriched = with_calendar(with_weather(departures, weather), holidays)
    return with_station_attributes(enriched, stations, *attributes).select(
        "date", "station_id", "trips", *MEASURE_COLUMNS, *CALENDAR_COLUMNS, *attributes
    )


def trips_by_day_of_week(
    series: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute mean daily trips for each day of the week since the study start date."""
    return (
        series.filter(F.col("date") >= study.since)
        .groupBy(day_of_week("date").alias("dow"))
        .agg(F.count("*").alias("days"), F.avg("trips").alias("avg_trips"))
        .select("dow", day_name(F.col("dow")).alias("day_name"), "days", "avg_trips")
    )


def trailing_trip_totals(
    series: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return daily trips with `monthly`, their rolling sum over the last `window_days` rows."""
    rolling_total = rolling_sum("trips", study.window_days).alias("monthly")
    return series.select(
        "date", day_of_week("date").alias("dow"), "trips", rolling_total
    )
