"""Queries for rush-hour riding speed and the linear delay model."""

from pyspark.sql import DataFrame, SparkSession

from spokework.operators import delay_model, sketches, speed
from spokework.queries.routes import EXPECTED_DURATIONS_SQL, expected_durations
from spokework.sources.tables import read_tables
from spokework.storage.scratch import scratch_path
from spokework.storage.snapshots import SnapshotTable
from spokework.study import STUDY_CONFIG, StudyConfig


def weekday_rush_hour_data(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Join each weekday rush-hour trip to its route's expected duration and distance."""
    trips, holidays = read_tables(spark, folder, "trips", "holidays")
    return speed.weekday_rush_hour_data(
        trips, expected_durations(spark, folder), holidays, study
    )


WEEKDAY_RUSH_HOUR_DATA_SQL = f"""
SELECT id AS trip_id, coalesce(MAP {{1: 'male', 2: 'female'}}[gender], 'unknown') AS gender,
       (year(start_time) - birth_year)::INT AS age, user_type, trip_duration,
       duration_in_seconds AS expected_duration, distance_in_meters
FROM trips
JOIN ({EXPECTED_DURATIONS_SQL}) USING (start_station_id, end_station_id)
ANTI JOIN holidays ON holiday_date = start_time::DATE
WHERE isodow(start_time) <= 5 AND hour(start_time) IN (7, 8, 9, 17, 18, 19)
  AND trip_duration < 5400 AND duration_in_seconds > 120
"""

_METRICS_CTE = f"""
measured AS (
    SELECT *, trip_duration - expected_duration AS difference,
           distance_in_meters / 1609.344 AS miles,
           [0, 22, 25, 30, 35, 40, 45, 50, 60, 100] AS age_edges
    FROM ({WEEKDAY_RUSH_HOUR_DATA_SQL})
),
metrics AS (
    SELECT *, 3600 * miles / nullif(trip_duration, 0) AS mph,
           '[' || list_max([edge FOR edge IN age_edges IF edge <= age]) || ','
               || list_min([edge FOR edge IN age_edges IF edge > age]) || ')' AS age_bucket,
           CASE WHEN miles < 1 THEN '<1 mile' WHEN miles < 1.5 THEN '1–1.5 miles'
                WHEN miles < 2 THEN '1.5–2 miles' WHEN miles < 20 THEN '≥2 miles'
           END AS distance_bucket
    FROM measured
),
plausible AS (FROM metrics WHERE mph > 4 AND mph < 35),
riders AS (FROM plausible WHERE user_type = 'Subscriber' AND gender <> 'unknown' AND age <= 95)"""


def trip_speed_metrics(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute each rush-hour trip's delay, speeds, and expected time, age and distance buckets."""
    rush_hour_trips = weekday_rush_hour_data(spark, folder, study)
    columns_to_drop = (name for name in rush_hour_trips.columns if name != "trip_id")
    return speed.with_speed_metrics(rush_hour_trips).drop(*columns_to_drop)


TRIP_SPEED_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT trip_id, difference, miles AS distance_in_miles, mph AS trip_mph,
       3600 * miles / expected_duration AS expected_mph,
       'Expected ' || CASE WHEN expected_duration < 300 THEN '<5'
                           WHEN expected_duration < 600 THEN '5–10'
                           WHEN expected_duration < 900 THEN '10–15'
                           WHEN expected_duration < 1200 THEN '15–20'
                           WHEN expected_duration < 4500 THEN '≥20'
                      END || ' minutes' AS expected_bucket,
       age_bucket, distance_bucket
FROM metrics
"""


def speed_quantiles(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute exact quantiles of rush-hour riding speed before outlier removal."""
    return speed.speed_quantiles(_load_speed_metrics(spark, folder, study))


SPEED_QUANTILES_SQL = f"""
WITH {_METRICS_CTE}
SELECT unnest([1, 10, 25, 50, 75, 90, 99]) AS percentile, count(mph) AS trips,
       unnest(quantile_cont(mph, [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99])) AS trip_mph
FROM metrics
"""


def approx_speed_quantiles(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Estimate quantiles of rush-hour riding speed in one pass with bounded memory."""
    return sketches.approx_speed_quantiles(_load_speed_metrics(spark, folder, study))


def speed_by_user_type(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Aggregate speed and delay by trip distance and user type (subscriber or day customer)."""
    return speed.speed_by_user_type(
        speed.filter_plausible_speeds(_load_speed_metrics(spark, folder, study))
    )


SPEED_BY_USER_TYPE_SQL = f"""
WITH {_METRICS_CTE}
SELECT distance_bucket, user_type, count(*) AS trips,
       avg(difference) AS mean_diff, stddev_samp(difference) AS sd_diff,
       avg(mph) AS mean_mph, stddev_samp(mph) AS sd_mph
FROM plausible GROUP BY ALL
"""


def speed_by_cohort(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Aggregate subscriber speed and delay by distance, gender and age group."""
    return speed.speed_by_cohort(_load_subscriber_trips(spark, folder, study))


SPEED_BY_COHORT_SQL = f"""
WITH {_METRICS_CTE}
SELECT distance_bucket, gender, age_bucket, count(*) AS trips,
       avg(difference) AS mean_diff, median(difference) AS median_diff,
       stddev_samp(difference) AS sd_diff,
       avg(mph) AS mean_mph, median(mph) AS median_mph, stddev_samp(mph) AS sd_mph,
       avg(expected_duration) AS mean_expected, avg(age) AS mean_age, count(*) > 1000 AS charted
FROM riders GROUP BY ALL
"""


def approx_cohort_medians(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Estimate median speed and delay per subscriber cohort with bounded memory."""
    return sketches.approx_cohort_medians(_load_subscriber_trips(spark, folder, study))


def delay_by_age(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute mean subscriber delay by age and gender for trips of 1 to 1.5 miles."""
    return speed.delay_by_age(_load_subscriber_trips(spark, folder, study))


DELAY_BY_AGE_SQL = f"""
WITH {_METRICS_CTE}
SELECT age, gender, count(*) AS trips, avg(difference) AS mean_diff, count(*) > 1000 AS charted
FROM riders WHERE miles >= 1 AND miles < 1.5 GROUP BY ALL
"""


def speed_by_distance(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Aggregate speed and delay by 0.1-mile bucket and gender for subscribers aged 25 to 35."""
    return speed.speed_by_distance(_load_subscriber_trips(spark, folder, study))


SPEED_BY_DISTANCE_SQL = f"""
WITH {_METRICS_CTE}
SELECT round_even(10 * miles, 0)::INT AS distance_tenths, gender, count(*) AS trips,
       avg(miles) AS mean_distance, avg(difference) AS mean_diff, avg(mph) AS mean_mph,
       count(*) > 1000 AS charted
FROM riders WHERE age BETWEEN 25 AND 35 GROUP BY ALL
"""


def fit_delay_model(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Fit a linear regression of delay on gender, age and distance, and write its summary."""
    summary = delay_model.fit_delay_model(
        _load_subscriber_trips(spark, folder, study)
    ).summary(spark)
    return SnapshotTable(spark, scratch_path(spark, "delay_model")).replace(summary)


def score_delay_model(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return the actual delay and the linear model's prediction for each training trip."""
    return _fit_and_score(spark, folder, study).select(
        "trip_id", "difference", "predicted_linear"
    )


# Fit least squares by partialling out each predictor in turn: gender, age, then distance.
_FITTED_CTE = f"""{_METRICS_CTE},
without_gender AS (
    SELECT *, difference - avg(difference) OVER alike AS y1, age - avg(age) OVER alike AS age1,
           miles - avg(miles) OVER alike AS miles1
    FROM riders WINDOW alike AS (PARTITION BY gender)
),
without_age AS (
    SELECT *, y1 - age1 * regr_slope(y1, age1) OVER () AS y2,
           miles1 - age1 * regr_slope(miles1, age1) OVER () AS miles2
    FROM without_gender
),
fitted AS (
    SELECT *, difference - (y2 - miles2 * regr_slope(y2, miles2) OVER ()) AS predicted_linear
    FROM without_age
)"""

SCORE_DELAY_MODEL_SQL = f"""
WITH {_FITTED_CTE}
SELECT trip_id, difference, predicted_linear FROM fitted
"""


def delay_model_errors(
    spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Summarize the linear delay model's residuals by gender, age and distance."""
    return delay_model.delay_model_errors(_fit_and_score(spark, folder, study))


DELAY_MODEL_ERRORS_SQL = f"""
WITH {_FITTED_CTE},
levels AS (
    SELECT difference, predicted_linear, unnest(['gender', 'age', 'distance']) AS dimension,
           unnest([gender, age::VARCHAR, printf('%.1f', miles)]) AS level
    FROM fitted
)
SELECT dimension, level, count(*) AS trips,
       avg(difference) AS mean_diff, avg(predicted_linear) AS predicted_diff,
       round(avg(difference - predicted_linear), 2) + 0.0 AS error, count(*) > 1000 AS charted
FROM levels GROUP BY ALL
"""


def _load_speed_metrics(
    spark: SparkSession, folder: str, study: StudyConfig
) -> DataFrame:
    return speed.with_speed_metrics(weekday_rush_hour_data(spark, folder, study))


def _load_subscriber_trips(
    spark: SparkSession, folder: str, study: StudyConfig
) -> DataFrame:
    return speed.filter_subscribers_with_demographics(
        speed.filter_plausible_speeds(_load_speed_metrics(spark, folder, study))
    )


def _fit_and_score(spark: SparkSession, folder: str, study: StudyConfig) -> DataFrame:
    subscriber_trips = _load_subscriber_trips(spark, folder, study)
    return delay_model.score_delay_model(
        subscriber_trips, delay_model.fit_delay_model(subscriber_trips)
    )
