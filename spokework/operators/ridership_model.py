"""Nonlinear regression of daily ridership on weather, workdays and network expansion.

    trips = exp(const + b_weekday * workday + b_expansion * expanded) + b_weather / (1 + exp(-z))
    z = (max_temperature + b_precip * precipitation + b_snow * snow_depth - center) / width

The first term is baseline ridership, independent of weather. The second is a logistic weather
response in which rain and snow act like a drop in temperature.

Spark aggregates trips to one row per day. The size of that series is bounded by the date range
regardless of trip volume, so the optimizer runs on the driver instead of launching a job per step.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import create_local_df
from spokework.functions.statistics import (
    LeastSquaresResult,
    invert_gram,
    fit_least_squares,
    t_test,
)
from spokework.schemas import BOOLEAN, DOUBLE, LONG, STRING, make_schema
from spokework.study import STUDY_CONFIG, StudyConfig

log = logging.getLogger(__name__)

# Default initial values, suited to a system with about REFERENCE_DAILY_TRIPS trips per day.
DEFAULT_INITIAL_COEFFICIENTS = {
    "const": 9,
    "b_weekday": 1,
    "b_expansion": 1,
    "b_weather": 25_000,
    "b_precip": -20,
    "b_snow": -2,
    "center": 40,
    "width": 20,
}
REFERENCE_DAILY_TRIPS = 25_000
TERMS = tuple(DEFAULT_INITIAL_COEFFICIENTS)
FEATURE_COLUMNS = [
    "weekday_non_holiday",
    "expanded",
    "max_temperature",
    "precipitation",
    "snow_depth",
]

# Each combination of these values is one initial guess for the optimizer.
_MULTISTART_GRID = {
    "b_weather": (25_000, -10_000),
    "b_precip": (-20, 0),
    "center": (40, 55, 75),
    "width": (20, 5),
}
_SCREENING_STEPS = 25
_NUM_REFINED_STARTS = 6

SUMMARY_SCHEMA = make_schema(
    term=STRING,
    estimate=DOUBLE,
    std_error=DOUBLE,
    t_value=DOUBLE,
    p_value=DOUBLE,
    days=LONG,
    rmse=DOUBLE,
    converged=BOOLEAN,
)


@dataclass(frozen=True)
class RidershipModel:
    """A fitted ridership model.

    Attributes:
        estimates: The coefficients in `TERMS` order; all None if there were no trips to train on.
        variance_factors: The diagonal of the inverse of J'J, where J is the Jacobian with respect
            to the coefficients. Infinite if the coefficients are not identifiable from the data.
        days: The number of training days.
        squared_error: The sum of squared residuals on the training days.
        converged: Whether the optimizer converged to a unique minimum.
    """

    estimates: tuple[float | None, ...]
    variance_factors: tuple[float, ...]
    days: int
    squared_error: float
    converged: bool

    def prediction(self) -> Column:
        """Return predicted trips from `FEATURE_COLUMNS`, or null if any feature is null."""
        coef = {
            term: F.lit(value).cast("double")
            for term, value in zip(TERMS, self.estimates)
        }
        workday, expanded, temperature, rain, snow = (
            F.col(name).cast("double") for name in FEATURE_COLUMNS
        )
        baseline = F.exp(
            coef["const"] + coef["b_weekday"] * workday + coef["b_expansion"] * expanded
        )
        z = (
            temperature
            + coef["b_precip"] * rain
            + coef["b_snow"] * snow
            - coef["center"]
        ) / coef["width"]
        return baseline + coef["b_weather"] / (1 + F.exp(-z))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its estimate, t-test and the overall fit statistics."""
        dof = self.days - len(TERMS)
        variance = self.squared_error / dof if dof > 0 else math.inf
        rmse = math.sqrt(self.squared_error / self.days) if self.days else None
        fit_stats = self.days, rmse, self.converged
        rows = [
            (term, estimate, *t_test(estimate, variance * factor, dof), *fit_stats)
            for term, estimate, factor in zip(
                TERMS, self.estimates, self.variance_factors
            )
        ]
        return create_local_df(spark, rows, SUMMARY_SCHEMA).coalesce(1)

    def coefficient_tests(self, spark: SparkSession) -> DataFrame:
        """Return the `summary` columns shown in reports."""
        return self.summary(spark).drop("days", "converged")


def with_model_inputs(days: DataFrame, study: StudyConfig = STUDY_CONFIG) -> DataFrame:
    """Add `expanded` and `in_training` flags to daily data with weather and calendar columns."""
    day = F.col("date")
    in_training = day >= study.train_from
    for weather_column in ("max_temperature", "precipitation", "snow_depth"):
        in_training &= F.col(weather_column).isNotNull()
    return days.withColumns(
        {"expanded": day > study.expansion_after, "in_training": in_training}
    )


def collect_training_arrays(
    days: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the training set's dates, `FEATURE_COLUMNS` and trip counts, sorted by date."""
    training = (
        days.filter("in_training")
        .select("date", *FEATURE_COLUMNS, "trips")
        .toArrow()
        .sort_by("date")
    )
    *inputs, trips = (
        training[name].to_numpy().astype(float) for name in [*FEATURE_COLUMNS, "trips"]
    )
    return training["date"].to_numpy(), np.column_stack(inputs), trips


def curve(
    inputs: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions for a `FEATURE_COLUMNS` matrix and the Jacobian with respect to `TERMS`.

    A non-positive width yields NaN, which makes the optimizer reject the step.
    """
    workday, expanded, temperature, rain, snow = inputs.T
    const, b_weekday, b_expansion, b_weather, b_precip, b_snow, center, width = (
        coefficients
    )
    width = width if width > 0 else math.nan
    baseline = np.exp(const + b_weekday * workday + b_expansion * expanded)
    z = (temperature + b_precip * rain + b_snow * snow - center) / width
    sigmoid = (1 + np.tanh(z / 2)) / 2
    temp_slope = b_weather * sigmoid * (1 - sigmoid) / width
    baseline_partials = [baseline, baseline * workday, baseline * expanded]
    weather_partials = [
        sigmoid,
        temp_slope * rain,
        temp_slope * snow,
        -temp_slope,
        -temp_slope * z,
    ]
    return (
        baseline + b_weather * sigmoid,
        np.array(baseline_partials + weather_partials).T,
    )


def rescale_coefficients(coefficients: dict[str, float], factor: float) -> np.ndarray:
    """Rescale the coefficients so that every prediction is multiplied by `factor`."""
    scaled = coefficients | {
        "const": coefficients["const"] + math.log(factor),
        "b_weather": coefficients["b_weather"] * factor,
    }
    return np.array([scaled[term] for term in TERMS], dtype=float)


def fit_ridership_model(days: DataFrame, max_steps: int = 500) -> RidershipModel:
    """Fit the model to the output of `with_model_inputs` using multistart least squares.

    The loss can have multiple local minima, so variants of the default initial guess are scaled to
    the observed trip volume and screened for a few steps, and the best are then fully optimized.
    A fit that does not converge is logged and flagged.
    """
    _, inputs, trips = collect_training_arrays(days)
    infinite_variances = (math.inf,) * len(TERMS)
    if not trips.any():
        log.warning("The ridership model has no trips to train on")
        return RidershipModel(
            (None,) * len(TERMS), infinite_variances, len(trips), 0.0, converged=False
        )

    def fit_and_rank(
        initial_guesses: Iterable[np.ndarray], steps: int
    ) -> list[LeastSquaresResult]:
        fits = (
            fit_least_squares(partial(curve, inputs), trips, guess, steps)
            for guess in initial_guesses
        )
        return sorted(fits, key=lambda fit: fit.squared_error)

    screened_fits = fit_and_rank(
        _generate_initial_guesses(trips.mean()), min(_SCREENING_STEPS, max_steps)
    )
    best_fit = fit_and_rank(
        (fit.parameters for fit in screened_fits[:_NUM_REFINED_STARTS]), max_steps
    )[0]
    jacobian = curve(inputs, best_fit.parameters)[1]
    gram_inverse, is_full_rank = invert_gram(jacobian.T @ jacobian)
    if not (best_fit.converged and is_full_rank):
        log.warning(
            "The ridership model did not converge to a unique fit on %d days",
            len(trips),
        )
    return RidershipModel(
        estimates=tuple(best_fit.parameters.tolist()),
        variance_factors=(
            tuple(np.diag(gram_inverse).tolist())
            if is_full_rank
            else infinite_variances
        ),
        days=len(trips),
        squared_error=best_fit.squared_error,
        converged=best_fit.converged and is_full_rank,
    )


def score_ridership_model(days: DataFrame, model: RidershipModel) -> DataFrame:
    """Add `predicted_nls` and `resid` to every day, including those outside the training set."""
    predicted = days.withColumn("predicted_nls", model.prediction())
    return predicted.withColumn("resid", F.col("trips") - F.col("predicted_nls"))


def _generate_initial_guesses(mean_daily_trips: float) -> Iterator[np.ndarray]:
    for values in product(*_MULTISTART_GRID.values()):
        yield rescale_coefficients(
            DEFAULT_INITIAL_COEFFICIENTS | dict(zip(_MULTISTART_GRID, values)),
            mean_daily_trips / REFERENCE_DAILY_TRIPS,
        )
