"""Tests for the delay model and the ridership models."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spokework.functions.statistics import two_sided_p_value
from spokework.operators import delay_model, ridership_model, station_models
from spokework.operators.ridership_model import TERMS
from spokework.queries import ridership, speed, weather
from tests.support import (
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
    station,
    make_stations_df,
)

TRUE_COEFFICIENTS = dict(zip(TERMS, (8.8, 0.7, 0.4, 26_000, -22, -1.5, 50, 12)))


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def predict(days, coefs):
    """Predict daily trips with an independent reference implementation of the ridership formula."""
    post_expansion = pd.to_datetime(days.date) > "2015-08-25"
    exponent = (
        coefs["const"]
        + coefs["b_weekday"] * days.weekday_non_holiday
        + coefs["b_expansion"] * post_expansion
    )
    effective_temp = (
        days.max_temperature
        + coefs["b_precip"] * days.precipitation
        + coefs["b_snow"] * days.snow_depth
    )
    return np.exp(exponent) + coefs["b_weather"] / (
        1 + np.exp((coefs["center"] - effective_temp) / coefs["width"])
    )


@pytest.fixture(scope="module")
def invented_days():
    rng = np.random.default_rng(3)
    dates = pd.date_range("2013-08-01", "2015-12-31")
    temperature = 60 - 25 * np.cos(dates.dayofyear / 58) + rng.normal(0, 7, len(dates))
    amounts = rng.exponential(1, (2, len(dates))) * (rng.random((2, len(dates))) < 0.35)
    columns = {
        "date": dates.date,
        "weekday_non_holiday": dates.dayofweek < 5,
        "max_temperature": temperature,
        "precipitation": 0.4 * amounts[0],
        "snow_depth": 6 * amounts[1] * (temperature < 45),
    }
    return pd.DataFrame(columns)


@pytest.fixture(scope="module")
def riders():
    rng = np.random.default_rng(4)
    is_male = rng.random(400) < 0.7
    age = rng.integers(18, 70, 400)
    miles = rng.random(400)
    delay = 30 - 25 * is_male + 0.2 * age + 40 * miles + rng.normal(0, 50, 400)
    gender = np.where(is_male, "male", "female")
    columns = {
        "gender": gender,
        "age": age,
        "distance_in_miles": miles,
        "difference": delay,
    }
    return pd.DataFrame(columns)


def make_model_inputs_df(spark, days):
    return ridership_model.with_model_inputs(to_spark(spark, days))


def test_p_values_match_closed_forms_and_critical_values():
    for t in (0, 0.3, -2, 40):
        assert two_sided_p_value(t, 1) == pytest.approx(
            1 - 2 * math.atan(abs(t)) / math.pi
        )
        assert two_sided_p_value(t, 2) == pytest.approx(
            1 - abs(t) / math.sqrt(2 + t * t)
        )
        assert two_sided_p_value(t, 10**12) == pytest.approx(
            math.erfc(abs(t) / math.sqrt(2))
        )
    for dof, critical_value in [(5, 2.570582), (30, 2.042272), (1000, 1.962339)]:
        assert two_sided_p_value(critical_value, dof) == pytest.approx(0.05, abs=1e-7)


def test_delay_model_matches_ordinary_least_squares(spark, riders):
    is_male = riders.gender == "male"
    x = np.column_stack([np.ones(400), is_male, riders.age, riders.distance_in_miles])
    estimates, (rss,), *_ = np.linalg.lstsq(x, riders.difference)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / 396)
    r2 = 1 - rss / (399 * riders.difference.var())
    fit_stats = (
        400,
        math.sqrt(rss / 396),
        r2,
        1 - (1 - r2) * 399 / 396,
        r2 / 3 / ((1 - r2) / 396),
    )

    summary = (
        delay_model.fit_delay_model(to_spark(spark, riders)).summary(spark).collect()
    )
    assert tuple(row.term for row in summary) == delay_model.TERMS
    for row, estimate, std_error in zip(summary, estimates, std_errors):
        p_value = round(two_sided_p_value(estimate / std_error, 396), 4)
        assert row[1:] == pytest.approx(
            (estimate, std_error, estimate / std_error, p_value, *fit_stats)
        )


def test_delay_coefficients_reproduce_sql_fitted_values(spark, small_tables):
    summary = speed.fit_delay_model(spark, small_tables).toPandas().set_index("term")
    conn = connect_duckdb(small_tables)
    coefs = summary.estimate
    commutes = conn.sql(speed.WEEKDAY_RUSH_HOUR_DATA_SQL).df()
    trips = conn.sql(speed.SCORE_DELAY_MODEL_SQL).df().merge(commutes, on="trip_id")
    is_male = trips.gender == "male"
    miles = trips.distance_in_meters / 1609.344
    predicted = (
        coefs.intercept
        + coefs.gender_male * is_male
        + coefs.age * trips.age.astype(float)
        + coefs.miles * miles
    )
    np.testing.assert_allclose(predicted, trips.predicted_linear, atol=1e-6)
    assert set(summary.trips) == {len(trips)}


def test_degenerate_delay_model_fits_with_empty_summary(spark, riders):
    collinear = riders.assign(distance_in_miles=riders.age / 7)
    for pdf in (riders[:4], riders.assign(gender="male"), collinear):
        df = to_spark(spark, pdf)
        model = delay_model.fit_delay_model(df)
        assert model.summary(spark).count() == 0
        scored = delay_model.score_delay_model(df, model).toPandas()
        residuals = scored.difference - scored.predicted_linear
        assert (
            abs(residuals.mean()) < 1e-6 and abs((residuals * scored.age).mean()) < 1e-6
        )


@pytest.mark.parametrize("volume", [1e-4, 1, 1e5])
def test_ridership_model_recovers_true_coefficients_at_any_scale(
    spark, invented_days, volume
):
    days = invented_days.assign(
        trips=volume * predict(invented_days, TRUE_COEFFICIENTS)
    )
    model = ridership_model.fit_ridership_model(make_model_inputs_df(spark, days))
    assert model.converged
    assert model.estimates == pytest.approx(
        ridership_model.rescale_coefficients(TRUE_COEFFICIENTS, volume), rel=1e-6
    )


def test_reports_non_convergence_with_no_snow_or_too_few_iterations(
    spark, invented_days, caplog
):
    days = invented_days.assign(trips=predict(invented_days, TRUE_COEFFICIENTS))
    step_limited_model = ridership_model.fit_ridership_model(
        make_model_inputs_df(spark, days), max_steps=2
    )
    no_snow_model = ridership_model.fit_ridership_model(
        make_model_inputs_df(spark, days.assign(snow_depth=0.0))
    )
    assert not step_limited_model.converged
    assert set(
        collect_sorted_rows(no_snow_model.summary(spark), "converged", "std_error")
    ) == {(False, None)}
    assert caplog.text.count("did not converge") == 2


@pytest.fixture(scope="module")
def fitted(spark, small_tables):
    """Return the model summary and the daily rows from DuckDB, scored with `predict`."""
    summary = (
        ridership.ridership_model_summary(spark, small_tables)
        .toPandas()
        .set_index("term")
    )
    days = (
        connect_duckdb(small_tables)
        .sql(weather.DAILY_TRIPS_WITH_WEATHER_SQL)
        .order("date")
        .df()
    )
    return summary, days.assign(predicted=predict(days, summary.estimate))


def test_ridership_fit_minimizes_rss_with_correct_standard_errors(
    spark, small_tables, fitted
):
    summary, days = fitted
    training = days[(days.date >= "2013-08-01") & days.predicted.notna()]
    coefs = summary.estimate
    residuals = training.trips - training.predicted
    jacobian = np.column_stack(
        [
            (predict(training, coefs + delta) - predict(training, coefs - delta)) / 2e-5
            for delta in np.eye(8) * 1e-5
        ]
    )
    variance = residuals @ residuals / (len(training) - 8)
    assert np.linalg.lstsq(jacobian, residuals)[0] == pytest.approx(
        np.zeros(8), abs=1e-5
    )
    std_errors = np.sqrt(variance * np.diag(np.linalg.inv(jacobian.T @ jacobian)))
    assert list(summary.std_error) == pytest.approx(std_errors, rel=1e-5)

    rmse = pytest.approx(math.sqrt((residuals**2).mean()))
    expected = sorted(
        (term, pytest.approx(coefs[term]), len(training), rmse) for term in TERMS
    )
    assert (
        collect_sorted_rows(ridership.fit_ridership_model(spark, small_tables))
        == expected
    )


def test_scores_trailing_totals_and_temperature_response_match_formula(
    spark, small_tables, fitted
):
    summary, days = fitted
    scored = (
        ridership.score_ridership_model(spark, small_tables).orderBy("date").toPandas()
    )
    np.testing.assert_allclose(scored.resid, days.trips - days.predicted, atol=1e-8)
    assert list(scored.in_training) == list(
        (days.date >= "2013-08-01") & days.predicted.notna()
    )

    trailing = ridership.trailing_actual_vs_predicted(spark, small_tables).toPandas()
    totals = trailing.pivot(index="date", columns="variable", values="value")
    np.testing.assert_allclose(totals, days[["trips", "predicted"]].rolling(28).sum())

    dry_weekday = {
        "date": "2016-01-04",
        "weekday_non_holiday": 1,
        "precipitation": 0,
        "snow_depth": 0,
    }
    expected = predict(
        pd.DataFrame({"max_temperature": range(101), **dry_weekday}), summary.estimate
    )
    response = collect_sorted_rows(ridership.temperature_response(spark, small_tables))
    np.testing.assert_allclose(response, list(enumerate(expected)))

    bin_counts = ((days.trips - days.predicted) // 1000 * 1000).value_counts()
    histogram = ridership.ridership_residual_histogram(spark, small_tables)
    assert collect_sorted_rows(histogram) == sorted(bin_counts.items())


@pytest.fixture(scope="module")
def long_comparisons(spark, small_tables):
    return collect_sorted_rows(ridership.weather_comparisons_long(spark, small_tables))


@pytest.mark.parametrize(
    ("query", "chosen", "reading", "edges"),
    [
        (
            ridership.trips_by_temperature,
            "precipitation == snow_depth == 0",
            "max_temperature",
            (),
        ),
        (
            ridership.trips_by_precipitation,
            "snow_depth == 0 and max_temperature >= 60",
            "precipitation",
            (0, 0.001, 0.2, 0.4, 0.6, 0.8, 1, 2),
        ),
        (
            ridership.trips_by_snow_depth,
            "max_temperature < 40",
            "snow_depth",
            (0, 0.001, 3, 6, 9, 12, 60),
        ),
    ],
)
def test_weather_comparisons(
    spark, small_tables, fitted, long_comparisons, query, chosen, reading, edges
):
    def assign_bin(value):
        if not edges:
            return value // 5 * 5
        return next(
            (
                f"[{lower},{upper})"
                for lower, upper in zip(edges, edges[1:])
                if lower <= value < upper
            ),
            None,
        )

    days = fitted[1].query(f"weekday_non_holiday and {chosen}")
    expected = sort_rows(
        (
            None if pd.isna(key) else key,
            len(group),
            *group[["trips", reading, "predicted"]].mean(),
        )
        for key, group in days.groupby(days[reading].map(assign_bin), dropna=False)
        if len(group) >= 3
    )
    assert collect_sorted_rows(query(spark, small_tables)) == [
        pytest.approx(row) for row in expected
    ]

    factor = reading.removeprefix("max_")
    expected_long = sort_rows(
        (
            factor,
            key if edges or key is None else f"{key:.0f}",
            day_count,
            mean,
            variable,
            value,
        )
        for key, day_count, actual, mean, predicted in expected
        for variable, value in (("actual", actual), ("predicted", predicted))
    )
    actual_long = [row for row in long_comparisons if row[0] == factor]
    assert actual_long == [pytest.approx(row) for row in expected_long]


def test_station_models_capture_station_effects_and_predict_held_out_days(
    spark, invented_days
):
    def make_coefs(scale, **overrides):
        return dict(
            zip(
                TERMS,
                ridership_model.rescale_coefficients(
                    TRUE_COEFFICIENTS | overrides, scale
                ),
            )
        )

    true_coefs = {
        "hardy": make_coefs(1e-2, b_precip=-5),
        "timid": make_coefs(1e-2, b_precip=-50),
        "quiet": make_coefs(3e-5),
        "summer": make_coefs(1e-3),
        "unused": make_coefs(4e-7),
    }
    rng = np.random.default_rng(5)
    counts = pd.DataFrame(
        {
            name: rng.poisson(predict(invented_days, coefs))
            for name, coefs in true_coefs.items()
        }
    )
    counts.loc[~counts.index.isin(range(300, 400)), "summer"] = 0
    held_out = invented_days.index % 5 == 0
    days = make_model_inputs_df(
        spark, invented_days.assign(trips=counts.sum(axis=1))[~held_out]
    )
    departures = counts.assign(date=invented_days.date).melt(
        "date", None, "station_id", "trips"
    )

    fits = station_models.station_ridership_models(
        to_spark(spark, departures[departures.trips > 0]),
        days,
        ridership_model.fit_ridership_model(days),
        make_stations_df(spark, *map(station, [*true_coefs, "closed"])),
    )
    fits = {row.station_id: row for row in fits.collect()}
    assert fits["unused"].thin_evidence and fits["unused"].rain_effect < 0
    assert (fits["closed"].status, fits["closed"].const) == ("no_departures", None)
    assert not fits["quiet"].thin_evidence
    assert (fits["summer"].status, fits["summer"].snow_effect) == ("converged", None)
    assert fits["timid"].rain_effect < -0.2 < -0.05 < fits["hardy"].rain_effect < 0
    for name, tolerance in [("hardy", 0.02), ("timid", 0.02), ("quiet", 0.2)]:
        expected, predicted = (
            predict(invented_days[held_out], coefs)
            for coefs in (true_coefs[name], fits[name])
        )
        assert (predicted - expected).abs().mean() < tolerance * expected.mean()


def test_station_models_cover_all_stations_and_training_days(
    spark, small_tables, fitted
):
    days = fitted[1]
    training_dates = days.date[(days.date >= "2013-08-01") & days.predicted.notna()]
    departures = (
        connect_duckdb(small_tables)
        .sql(weather.STATION_DAILY_TRIPS_WITH_WEATHER_SQL)
        .df()
    )
    expected = [
        (
            station_id,
            training_dates.between(group.date.min(), group.date.max()).sum(),
            group.trips.sum(),
        )
        for station_id, group in departures[
            departures.date.isin(training_dates)
        ].groupby("station_id")
    ]
    fits = ridership.station_ridership_models(spark, small_tables).collect()
    assert (
        sorted((fit.station_id, fit.days, fit.trips) for fit in fits if fit.trips)
        == expected
    )
    assert len(fits) == len(connect_duckdb(small_tables).view("stations"))
    for fit in fits:
        assert (
            (fit.const is None) == (fit.status == "no_departures") == (fit.trips == 0)
        )
    assert sum(fit.status == "converged" for fit in fits) > 0.99 * len(expected)
    busiest = max(fits, key=lambda fit: fit.trips)
    assert busiest.rain_effect < 0 < busiest.heat_effect
