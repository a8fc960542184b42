"""Build the derived tables that analysts query."""

from collections.abc import Callable, Iterable
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame

from spokework.frames import parallel_map
from spokework.operators import (
    demand,
    fleet,
    integrity,
    privacy,
    rebalancing,
    routes,
    speed,
    weather,
)
from spokework.sources.tables import TableSource, create_holiday_table
from spokework.storage.scratch import scratch_space, staged, materialize_parquet
from spokework.storage.snapshots import TableSet, count_rows_by_table
from spokework.study import STUDY_CONFIG, StudyConfig

# Intermediate trip aggregates that are shared by several derived tables but not published.
SHARED_AGGREGATES = ("hourly_pair_counts", "station_activity")

MaterializeFn = Callable[[str, DataFrame], DataFrame]


def prepare_analysis_tables(
    tables: TableSource,
    output_folder: str,
    study: StudyConfig = STUDY_CONFIG,
    holidays: Iterable[date] | None = None,
) -> DataFrame:
    """Write the twenty derived tables as one snapshot and return their row counts.

    If provided, `holidays` overrides the holiday table.

    Raises:
        IntegrityError: If a route segment is duplicated, which would inflate the route's totals.
    """
    spark = tables.spark
    integrity.require_none(
        integrity.find_duplicate_leg_numbers(tables.read("directions_legs"))
    )
    with TableSet(spark, output_folder).new_edition() as snapshot, scratch_space(spark):

        def materialize(name: str, df: DataFrame) -> DataFrame:
            if name in SHARED_AGGREGATES:
                return staged(df)
            return materialize_parquet(df, f"{snapshot.path}/{name}")

        derived = DerivedTables(tables, materialize, study, holidays)
        built_tables = parallel_map(spark, derived.read, derived.names())
    return count_rows_by_table(dict(zip(derived.names(), built_tables)))


class DerivedTables:
    """Tables derived from a set of base tables, each built lazily on first read.

    Each table is passed to `materialize`, which may persist it, and downstream tables read the
    returned DataFrame. If the tables with multiple dependents are persisted, building all tables
    takes seven scans of the trips.
    """

    def __init__(
        self,
        source: TableSource,
        materialize: MaterializeFn,
        study: StudyConfig = STUDY_CONFIG,
        holidays: Iterable[date] | None = None,
    ):
        self.spark = spark = source.spark
        holidays_df = (
            source.read("holidays")
            if holidays is None
            else create_holiday_table(spark, holidays)
        )
        self._keep, self._recipes = materialize, _recipes(
            source, self.read, holidays_df, study
        )
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in self._recipes}

    def names(self) -> list[str]:
        """Return the names of the published tables in dependency order."""
        return [name for name in self._recipes if name not in SHARED_AGGREGATES]

    def read(self, name: str) -> DataFrame:
        """Return a table, building it on first access. Concurrent readers block until it is built."""
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._keep(name, self._recipes[name]())
            return self._built[name]


def _recipes(
    source: TableSource,
    read: Callable[[str], DataFrame],
    holidays: DataFrame,
    study: StudyConfig,
) -> dict[str, Callable[[], DataFrame]]:
    trips, stations, legs, observations = map(
        source.read, ("trips", "stations", "directions_legs", "weather_observations")
    )

    def derive_from(
        name: str, operator: Callable[..., DataFrame], *args
    ) -> Callable[[], DataFrame]:
        return lambda: operator(read(name), *args)

    def read_departures() -> DataFrame:
        return read("station_activity").filter("trips > 0")

    pairs_table = "hourly_pair_counts"
    links_table = "bike_trip_links"
    return {
        pairs_table: lambda: demand.hourly_pair_counts(trips, study),
        "station_activity": lambda: weather.station_activity(trips),
        links_table: lambda: rebalancing.bike_trip_links(trips),
        "expected_durations": lambda: routes.expected_durations(legs),
        "daily_unique_bike_ids": lambda: fleet.daily_unique_bike_ids(trips),
        "lookalike_groups_hourly": lambda: privacy.lookalike_groups_hourly(trips),
        "daily_unique_station_ids": lambda: read("station_activity").drop("trips"),
        "station_to_station_counts": derive_from(
            pairs_table, demand.station_to_station_counts, study
        ),
        "rush_hour_station_to_station_counts": derive_from(
            pairs_table, demand.rush_hour_station_to_station_counts, study
        ),
        "weekday_station_to_station_hourly": derive_from(
            pairs_table, demand.weekday_station_to_station_hourly, study
        ),
        "hourly_demand_profile": derive_from(
            pairs_table, demand.hourly_demand_profile, study
        ),
        "borough_flows_hourly": derive_from(
            pairs_table, demand.borough_flows_hourly, stations, study
        ),
        "weekday_rush_hour_data": lambda: speed.weekday_rush_hour_data(
            trips, read("expected_durations"), holidays, study
        ),
        "leg_counts": derive_from("station_to_station_counts", routes.leg_counts, legs),
        "monthly_active_stations": derive_from(
            "station_activity", fleet.active_stations, study
        ),
        "monthly_active_bikes": derive_from(
            "daily_unique_bike_ids", fleet.active_bikes, study
        ),
        "lookalike_groups_daily": derive_from(
            "lookalike_groups_hourly", privacy.merge_into_days
        ),
        "station_daily_trips_with_weather": lambda: weather.enrich_departures(
            read_departures(), observations, stations, holidays
        ),
        "station_transports": derive_from(links_table, rebalancing.station_transports),
        "monthly_station_transports": derive_from(
            links_table, rebalancing.monthly_station_transports
        ),
        "hourly_station_transports": derive_from(
            links_table, rebalancing.hourly_station_transports
        ),
        "daily_trips_with_weather": lambda: weather.daily_trips_with_weather(
            weather.build_daily_series_from_departures(read_departures(), observations),
            holidays,
            read("monthly_active_stations"),
        ),
    }
