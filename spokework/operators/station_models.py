"""Fit the ridership model separately to each station's daily departures."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokework.frames import get_target_parallelism
from spokework.functions.statistics import fit_least_squares
from spokework.operators.ridership_model import (
    FEATURE_COLUMNS,
    TERMS,
    RidershipModel,
    curve,
    rescale_coefficients,
    collect_training_arrays,
)
from spokework.schemas import DOUBLE, LONG, STRING, make_schema

# Each effect compares two workday scenarios, given as (max_temperature, precipitation, snow_depth).
# It can be estimated only if the named feature varies in the station's training data.
WEATHER_EFFECTS = {
    "heat_effect": ("max_temperature", (40, 0, 0), (80, 0, 0)),
    "rain_effect": ("precipitation", (70, 0, 0), (70, 0.5, 0)),
    "snow_effect": ("snow_depth", (35, 0, 0), (35, 0, 6)),
}

# A term cannot be estimated if its feature was constant while the station was in service.
_FEATURE_BY_TERM = {
    "b_weekday": "weekday_non_holiday",
    "b_expansion": "expanded",
    "b_precip": "precipitation",
    "b_snow": "snow_depth",
}

# Expected deviation of a station's coefficients from the system-wide ones, after rescaling to its
# volume. The b_weather scale is in units of the station's mean daily departures. The width scale
# applies to log(width), which keeps the curve from degenerating into a step function.
PRIOR_SCALES = {
    "const": 2.0,
    "b_weekday": 2.0,
    "b_expansion": 2.0,
    "b_weather": 2.0,
    "b_precip": 20.0,
    "b_snow": 3.0,
    "center": 15.0,
    "width": 0.5,
}

_WIDTH_INDEX = TERMS.index("width")
_FIT_SCHEMA = make_schema(
    station_id=STRING,
    days=LONG,
    trips=LONG,
    status=STRING,
    **dict.fromkeys([*TERMS, "rmse", "r_squared", *WEATHER_EFFECTS], DOUBLE),
)


def station_ridership_models(
    departures: DataFrame,
    system_days: DataFrame,
    system_model: RidershipModel,
    stations: DataFrame,
    min_reliable_days: int = 60,
    min_reliable_trips: int = 30,
) -> DataFrame:
    """Fit one model per known station and estimate its heat, rain and snow effects.

    A station's series covers the system's training days from its first departure to its last.
    Days without departures are zero-filled: they tend to be rainy or snowy, so dropping them
    would mask the effect being measured. Weak regularization toward the system-wide coefficients
    prevents overfitting at low-volume stations and has little effect on high-volume ones.

    Every station with a departure on a training day is fitted, and its `status` is 'converged' or
    'not_converged'; the others have 'no_departures' and null estimates. `thin_evidence` flags
    stations whose fit is dominated by the prior. The `WEATHER_EFFECTS` are relative changes in
    departures, so they are comparable across stations of any size: -0.3 means 30% fewer.

    Args:
        departures: One row per `station_id` and `date` with its `trips`. Each station's group
            size is therefore bounded by the number of days, regardless of trip volume.
        system_days: The system-wide daily series, after `with_model_inputs`.
        system_model: The model fitted to that series.
        stations: The station table.
        min_reliable_days: Stations with a shorter series are flagged as `thin_evidence`.
        min_reliable_trips: Stations with fewer departures are flagged as `thin_evidence`.
    """
    dates, features, _ = collect_training_arrays(system_days)
    system_coefficients = dict(zip(TERMS, system_model.estimates))
    arrow_schema = to_arrow_schema(_FIT_SCHEMA)

    def fit_station(group: pa.Table) -> pa.Table:
        date_idx = np.searchsorted(dates, group["date"].to_numpy())
        series = np.bincount(
            date_idx - date_idx.min(), weights=group["trips"].to_numpy()
        )
        day_count = len(series)
        trip_count = int(series.sum())
        result = {
            "station_id": group["station_id"][0].as_py(),
            "days": day_count,
            "trips": trip_count,
        }
        result |= _fit_station_model(
            features[date_idx.min() : date_idx.max() + 1], series, system_coefficients
        )
        return pa.Table.from_pylist([result], arrow_schema)

    fits = (
        departures.join(system_days.filter("in_training"), "date", "left_semi")
        .repartition(get_target_parallelism(departures.sparkSession), "station_id")
        .groupBy("station_id")
        .applyInArrow(fit_station, _FIT_SCHEMA)
    )
    attributes = ["station_name", "boroname", "ntaname"]
    station_lookup = stations.select(
        F.col("normalized_id").alias("station_id"), *attributes
    )
    is_small_sample = (F.col("days") < min_reliable_days) | (
        F.col("trips") < min_reliable_trips
    )
    return (
        station_lookup.join(fits, "station_id", "left")
        .fillna({"days": 0, "trips": 0, "status": "no_departures"})
        .withColumn("thin_evidence", is_small_sample)
    )


def _fit_station_model(
    features: np.ndarray, series: np.ndarray, system_coefficients: dict[str, float]
) -> dict:
    """Fit one station by penalized least squares, adding one penalty residual per term."""
    system_predictions = curve(features, rescale_coefficients(system_coefficients, 1))[
        0
    ]
    volume_share = series.sum() / max(system_predictions.sum(), 1)
    prior = rescale_coefficients(system_coefficients, volume_share)
    prior_scales = PRIOR_SCALES | {
        "b_weather": PRIOR_SCALES["b_weather"] * series.mean()
    }
    poisson_stddev = math.sqrt(series.mean())
    penalty_weights = poisson_stddev / np.array([prior_scales[term] for term in TERMS])

    def predict_with_penalty(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        predicted, jacobian = curve(features, coefficients)
        delta = coefficients - prior
        delta_grad = np.ones(len(TERMS))
        width = coefficients[_WIDTH_INDEX]
        delta[_WIDTH_INDEX], delta_grad[_WIDTH_INDEX] = (
            np.log(width / prior[_WIDTH_INDEX]),
            1 / width,
        )
        return np.append(predicted, penalty_weights * delta), np.vstack(
            [jacobian, np.diag(penalty_weights * delta_grad)]
        )

    targets = np.append(series, np.zeros(len(TERMS)))
    fit = fit_least_squares(
        predict_with_penalty, targets, prior, max_steps=200, tolerance=1e-9
    )
    mse = np.mean((series - curve(features, fit.parameters)[0]) ** 2)
    constant_features = {
        name for name, values in zip(FEATURE_COLUMNS, features.T) if np.ptp(values) == 0
    }
    result = {
        "status": "converged" if fit.converged else "not_converged",
        "rmse": math.sqrt(mse),
        "r_squared": 1 - mse / series.var() if series.var() else None,
    }
    for term, estimate in zip(TERMS, fit.parameters):
        result[term] = (
            None if _FEATURE_BY_TERM.get(term) in constant_features else estimate
        )
    expanded = features[-1, FEATURE_COLUMNS.index("expanded")]
    for effect, (feature, *scenarios) in WEATHER_EFFECTS.items():
        scenario_features = np.array([(1, expanded, *weather) for weather in scenarios])
        baseline, comparison = curve(scenario_features, fit.parameters)[0]
        result[effect] = (
            None
            if feature in constant_features or baseline <= 0
            else max(comparison, 0) / baseline - 1
        )
    return result
