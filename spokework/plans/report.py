"""Run the full analysis and publish the source table for each chart."""

from functools import partial

from pyspark.sql import DataFrame

from spokework.frames import parallel_map
from spokework.operators import (
    delay_model,
    privacy,
    rebalancing,
    ridership_model,
    speed,
    stations,
    weather,
    zones,
)
from spokework.operators import ridership_diagnostics as diagnostics
from spokework.plans.analysis import SHARED_AGGREGATES, DerivedTables
from spokework.sources.tables import TableSource
from spokework.storage.csv_export import export_csv, read_export
from spokework.storage.scratch import scratch_space, staged
from spokework.storage.snapshots import StagedTableSet, TableSet, count_rows_by_table
from spokework.study import STUDY_CONFIG, StudyConfig

ReportSection = dict[str, DataFrame]

DAILY_EXPORT_FILENAME = "daily_trips_with_weather.csv"

# Derived tables that the report reads more than once, followed by those it publishes unchanged.
_REUSED_TABLES = (
    *SHARED_AGGREGATES,
    "bike_trip_links",
    "daily_trips_with_weather",
    "weekday_rush_hour_data",
)
_NETWORK_TABLES = (
    "leg_counts",
    "hourly_demand_profile",
    "borough_flows_hourly",
    "monthly_active_bikes",
    "monthly_active_stations",
)


def publish_analysis_report(
    tables: TableSource,
    output_folder: str,
    study: StudyConfig = STUDY_CONFIG,
    prepared: TableSource | None = None,
) -> DataFrame:
    """Fit both models, publish all chart tables as one snapshot, and return their row counts.

    Each model is fitted once, so all tables are consistent with the stored coefficients. The daily
    CSV export and residual histogram are written alongside them. If `prepared` provides derived
    tables precomputed for the same study, the report uses those and does not read the trips.
    """

    def materialize_if_reused(name: str, df: DataFrame) -> DataFrame:
        return staged(df) if name in _REUSED_TABLES else df

    spark = tables.spark
    derived = prepared or DerivedTables(tables, materialize_if_reused, study)
    writers = (
        _write_speed_section,
        _write_weather_section,
        _write_network_section,
        _write_rebalancing_section,
    )
    with TableSet(spark, output_folder).new_edition() as edition, scratch_space(spark):
        sections = parallel_map(
            spark, lambda writer: writer(tables, derived, edition, study), writers
        )
    return count_rows_by_table(
        {name: df for section in sections for name, df in section.items()}
    )


def export_daily_trips(daily_trips: DataFrame, path: str) -> DataFrame:
    """Write the daily series to a single CSV, sorted by date with nulls as NA, and read it back."""
    export_csv(daily_trips, path, sort_by="date", null_text="NA")
    return read_export(
        daily_trips.sparkSession, path, daily_trips.schema, null_text="NA"
    )


def _write_network_section(
    base: TableSource, derived: TableSource, edition: StagedTableSet, study: StudyConfig
) -> ReportSection:
    return edition.write(
        **{name: partial(derived.read, name) for name in _NETWORK_TABLES},
        stations_in_use=lambda: stations.filter_stations_in_pairs(
            base.read("stations"), derived.read("station_to_station_counts")
        ),
        zone_map_vertices=lambda: zones.zone_map_vertices(base.read("census_tracts")),
        uniqueness_by_age_gender=lambda: privacy.uniqueness_by_age_gender(
            derived.read("lookalike_groups_hourly")
        ),
    )


def _write_speed_section(
    base: TableSource, derived: TableSource, edition: StagedTableSet, study: StudyConfig
) -> ReportSection:
    metrics = speed.with_speed_metrics(derived.read("weekday_rush_hour_data"))
    plausible_trips = speed.filter_plausible_speeds(metrics)
    subscriber_trips = speed.filter_subscribers_with_demographics(plausible_trips)
    model = delay_model.fit_delay_model(subscriber_trips)
    return edition.write(
        speed_by_cohort=partial(speed.speed_by_cohort, subscriber_trips),
        speed_quantiles=partial(speed.speed_quantiles, metrics),
        speed_by_user_type=partial(speed.speed_by_user_type, plausible_trips),
        delay_by_age=partial(speed.delay_by_age, subscriber_trips),
        speed_by_distance=partial(speed.speed_by_distance, subscriber_trips),
        fit_delay_model=partial(model.summary, base.spark),
        delay_model_errors=partial(
            delay_model.delay_model_errors,
            delay_model.score_delay_model(subscriber_trips, model),
        ),
    )


def _write_weather_section(
    base: TableSource, derived: TableSource, edition: StagedTableSet, study: StudyConfig
) -> ReportSection:
    daily_trips = derived.read("daily_trips_with_weather")
    export_daily_trips(daily_trips, f"{edition.path}/{DAILY_EXPORT_FILENAME}")

    model_inputs = ridership_model.with_model_inputs(daily_trips, study)
    model = ridership_model.fit_ridership_model(model_inputs)
    scored = ridership_model.score_ridership_model(model_inputs, model)
    edition.write(
        ridership_residual_histogram=partial(diagnostics.residual_histogram, scored)
    )
    return edition.write(
        trailing_trip_totals=partial(weather.trailing_trip_totals, daily_trips, study),
        trips_by_day_of_week=partial(weather.trips_by_day_of_week, daily_trips, study),
        ridership_model_summary=partial(model.coefficient_tests, base.spark),
        score_ridership_model=partial(diagnostics.daily_predictions, scored),
        trips_by_temperature=partial(diagnostics.trips_by_temperature, scored),
        trips_by_precipitation=partial(diagnostics.trips_by_precipitation, scored),
        trips_by_snow_depth=partial(diagnostics.trips_by_snow_depth, scored),
        trailing_actual_vs_predicted=partial(
            diagnostics.trailing_actual_vs_predicted, scored, study
        ),
        temperature_response=partial(
            diagnostics.temperature_response, base.spark, model
        ),
    )


def _write_rebalancing_section(
    base: TableSource, derived: TableSource, edition: StagedTableSet, study: StudyConfig
) -> ReportSection:
    monthly, hourly = map(
        derived.read, ("monthly_station_transports", "hourly_station_transports")
    )
    return edition.write(
        transport_rate_by_month=partial(rebalancing.transport_rate, monthly, "month"),
        transport_rate_by_neighborhood_hour=partial(
            rebalancing.transport_rate_by_neighborhood_hour,
            hourly,
            base.read("stations"),
        ),
    )
