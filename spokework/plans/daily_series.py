"""Incrementally update a store's daily series of ridership, active fleet and active stations."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import run_concurrently
from spokework.operators import fleet
from spokework.plans.setup import append_weather
from spokework.plans.trip_import import load_new_files
from spokework.schemas import DAILY_SERIES_SCHEMA
from spokework.sources.trip_files import DEFAULT_NAMING, FileNaming
from spokework.store import TableStore
from spokework.study import STUDY_CONFIG

_WEATHER_COLUMNS = ["max_temperature", "precipitation", "snow_depth"]


def extend_daily_series(
    spark: SparkSession,
    data_folder: str,
    bundle_folder: str,
    store_folder: str,
    first_day: date = STUDY_CONFIG.first_day,
    last_day: date | None = None,
    naming: FileNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Load new trip files and weather observations, and return the updated daily series.

    A missing series is first built from the existing data, so an interrupted run still leaves a
    complete series. If `last_day` is omitted, the series ends on the date of the latest trip.
    """
    store = TableStore(spark, store_folder)
    if not store.holds("daily_series"):
        update_daily_series(store, first_day, last_day)
    run_concurrently(
        spark,
        lambda: load_new_files(store, data_folder, naming=naming),
        lambda: append_weather(store, bundle_folder),
    )
    return update_daily_series(store, first_day, last_day)


def update_daily_series(
    store: TableStore,
    first_day: date = STUDY_CONFIG.first_day,
    last_day: date | None = None,
) -> DataFrame:
    """Incrementally update the `daily_series` table from the store's trips and weather.

    The table metadata tracks the last processed trip id and the date range. Only dates from the
    earliest new trip onward are recomputed, so older months of trips are not scanned.
    """
    trips = store.read("trips")
    previous_metadata = store.facts("daily_series")
    if previous_metadata.get("dates") != (date_range := f"{first_day} to {last_day}"):
        previous_metadata = {}
    new_trips = (
        trips.filter(F.col("id") > previous_metadata["last_id"])
        if previous_metadata
        else trips
    )
    new_date_bounds = new_trips.agg(
        *(agg_fn(F.to_date("start_time")) for agg_fn in (F.min, F.max))
    ).first()
    previous_end_date = date.fromisoformat(
        previous_metadata.get("through", f"{first_day - timedelta(1)}")
    )
    end_date = last_day or max(previous_end_date, new_date_bounds[1] or date.min)
    recompute_from = max(
        first_day, min(previous_end_date + timedelta(1), new_date_bounds[0] or date.max)
    )

    counts = store.read_or_empty("daily_series").drop(*_WEATHER_COLUMNS)
    counts = counts.filter(
        (F.col("date") >= first_day) & (F.col("date") < recompute_from)
    )
    if recompute_from <= end_date:
        period = replace(STUDY_CONFIG, first_day=recompute_from, last_day=end_date)
        counts = counts.unionByName(fleet.daily_activity(trips, period))
    weather = store.read_or_empty("weather_observations").withColumnRenamed(
        "observed_on", "date"
    )
    series = counts.join(weather, "date", "left").select(
        *DAILY_SERIES_SCHEMA.fieldNames()
    )
    metadata = {
        "dates": date_range,
        "last_id": store.last_trip_id(),
        "through": f"{end_date}",
    }
    return store.replace("daily_series", series, facts=metadata)
