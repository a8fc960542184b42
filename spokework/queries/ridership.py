"""The weather-based daily ridership model and its diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import ridership_model, station_models, weather
from spokework.operators import ridership_diagnostics as diagnostics
from spokework.sources.tables import read_tables
from spokework.storage.scratch import pinned, scratch_path
from spokework.storage.snapshots import SnapshotTable
from spokework.study import STUDY_CONFIG, StudyConfig


def fit_ridership_model(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Fit the model and store its coefficients."""
    coefficients_table = SnapshotTable(spark, scratch_path(spark, "ridership_model"))
    coefficients = coefficients_table.replace(
        _model(spark, folder, study).summary(spark)
    )
    return coefficients.select("term", "estimate", "days", "rmse")


def ridership_model_summary(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return standard errors and significance tests for the coefficients."""
    return _model(spark, folder, study).coefficient_tests(spark)


def score_ridership_model(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return the predicted ridership and residual for each day."""
    return diagnostics.daily_predictions(_fit_and_score(spark, folder, study))


def ridership_residual_histogram(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return a histogram of the model's daily residuals."""
    return diagnostics.residual_histogram(_fit_and_score(spark, folder, study))


def trips_by_temperature(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compare actual and predicted ridership by temperature, on dry workdays without snow."""
    return diagnostics.trips_by_temperature(_fit_and_score(spark, folder, study))


def trips_by_precipitation(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compare actual and predicted ridership by rainfall, on warm workdays without snow."""
    return diagnostics.trips_by_precipitation(_fit_and_score(spark, folder, study))


def trips_by_snow_depth(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compare actual and predicted ridership by snow depth, on cold workdays."""
    return diagnostics.trips_by_snow_depth(_fit_and_score(spark, folder, study))


def weather_comparisons_long(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return long-format actual and predicted ridership by temperature, rainfall and snow depth."""
    return diagnostics.weather_comparisons_long(_fit_and_score(spark, folder, study))


def trailing_actual_vs_predicted(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return trailing 28-row totals of actual and predicted ridership, in long format."""
    return diagnostics.trailing_actual_vs_predicted(
        _fit_and_score(spark, folder, study), study
    )


def temperature_response(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return the model's temperature response curve, holding all other inputs constant."""
    return diagnostics.temperature_response(spark, _model(spark, folder, study))


def station_ridership_models(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Fit the model per station to compare sensitivity to temperature, rain and snow."""
    trips, stations = read_tables(spark, folder, "trips", "stations")
    model_inputs = pinned(_load_model_inputs(spark, folder, study))
    system_model = ridership_model.fit_ridership_model(model_inputs)
    departures = weather.count_station_departures(trips)
    return station_models.station_ridership_models(
        departures, model_inputs, system_model, stations
    )


def _load_model_inputs(
    spark: SparkSession, folder: str, study: StudyConfig
) -> DataFrame:
    table_names = "trips", "weather_observations", "holidays"
    trips, weather_observations, holidays = read_tables(spark, folder, *table_names)
    daily_trips = weather.with_calendar(
        weather.daily_series(trips, weather_observations), holidays
    )
    return ridership_model.with_model_inputs(daily_trips, study)


def _model(
    spark: SparkSession, folder: str, study: StudyConfig
) -> ridership_model.RidershipModel:
    return ridership_model.fit_ridership_model(_load_model_inputs(spark, folder, study))


def _fit_and_score(spark: SparkSession, folder: str, study: StudyConfig) -> DataFrame:
    model_inputs = pinned(_load_model_inputs(spark, folder, study))
    return ridership_model.score_ridership_model(
        model_inputs, ridership_model.fit_ridership_model(model_inputs)
    )
