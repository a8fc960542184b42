"""Goodness-of-fit diagnostics for the ridership model, computed from scored daily data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import union_all
from spokework.functions.bins import bin_label
from spokework.functions.ordering import rolling_sum
from spokework.operators.ridership_model import RidershipModel
from spokework.study import STUDY_CONFIG, StudyConfig

# Bin edges in inches. The first bin holds days with a reading of zero.
PRECIPITATION_BIN_EDGES = (0, 0.001, 0.2, 0.4, 0.6, 0.8, 1, 2)
SNOW_DEPTH_BIN_EDGES = (0, 0.001, 3, 6, 9, 12, 60)

MIN_DAYS = 3


def daily_predictions(scored: DataFrame) -> DataFrame:
    """Return each day's trip count, prediction, residual and training set flag."""
    return scored.select("date", "trips", "predicted_nls", "resid", "in_training")


def trips_by_temperature(scored: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compare actual and predicted trips per 5 °F bucket, on dry workdays without snow."""
    dry_days = scored.filter((F.col("precipitation") == 0) & (F.col("snow_depth") == 0))
    bucket = (
        (F.floor(F.col("max_temperature") / 5) * 5)
        .cast("int")
        .alias("temperature_bucket")
    )
    return _compare_by_bucket(
        dry_days,
        bucket,
        F.avg("max_temperature").alias("avg_max_temperature"),
        min_days,
    )


def trips_by_precipitation(scored: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compare actual and predicted trips by rainfall, on snow-free workdays of 60 °F or more."""
    warm_days = scored.filter(
        (F.col("snow_depth") == 0) & (F.col("max_temperature") >= 60)
    )
    bucket = bin_label(F.col("precipitation"), PRECIPITATION_BIN_EDGES).alias(
        "precip_bucket"
    )
    return _compare_by_bucket(
        warm_days, bucket, F.avg("precipitation").alias("avg_precip"), min_days
    )


def trips_by_snow_depth(scored: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Compare actual and predicted trips by snow depth, on workdays below 40 °F."""
    cold_days = scored.filter(F.col("max_temperature") < 40)
    bucket = bin_label(F.col("snow_depth"), SNOW_DEPTH_BIN_EDGES).alias("snow_bucket")
    return _compare_by_bucket(
        cold_days, bucket, F.avg("snow_depth").alias("avg_snow_depth"), min_days
    )


def residual_histogram(scored: DataFrame, width: int = 1000) -> DataFrame:
    """Count the days in each left-closed residual bin."""
    return (
        scored.filter(F.col("resid").isNotNull())
        .groupBy((F.floor(F.col("resid") / width) * width).alias("bin_start"))
        .agg(F.count("*").alias("days"))
    )


def unpivot_actual_vs_predicted(comparison: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot `actual` and `predicted` into rows of `variable` and `value` for charting."""
    return comparison.unpivot(
        list(id_columns), ["actual", "predicted"], "variable", "value"
    )


def weather_comparisons_long(scored: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Union the temperature, rainfall and snow comparisons in long format, labeled by `factor`."""
    comparisons = {
        "temperature": trips_by_temperature,
        "precipitation": trips_by_precipitation,
        "snow_depth": trips_by_snow_depth,
    }
    combined = union_all(
        compare(scored, min_days)
        .toDF("bucket", "days", "actual", "avg_reading", "predicted")
        .withColumns(
            {"factor": F.lit(factor), "bucket": F.col("bucket").cast("string")}
        )
        for factor, compare in comparisons.items()
    )
    return unpivot_actual_vs_predicted(
        combined, "factor", "bucket", "days", "avg_reading"
    )


def trailing_actual_vs_predicted(
    scored: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return trailing totals of actual and predicted trips in long format."""
    totals = scored.select(
        "date",
        rolling_sum("trips", study.window_days).cast("double").alias("actual"),
        rolling_sum("predicted_nls", study.window_days).alias("predicted"),
    )
    return unpivot_actual_vs_predicted(totals, "date")


def temperature_response(spark: SparkSession, model: RidershipModel) -> DataFrame:
    """Predict trips from 0 to 100 °F for a dry, snow-free workday after the expansion."""
    days = spark.range(0, 101, numPartitions=1).select(
        F.col("id").cast("int").alias("max_temperature"),
        F.lit(True).alias("weekday_non_holiday"),
        F.lit(True).alias("expanded"),
        F.lit(0).alias("precipitation"),
        F.lit(0).alias("snow_depth"),
    )
    return days.select(
        F.col("max_temperature").alias("temperature"),
        model.prediction().alias("predicted"),
    )


def _compare_by_bucket(
    days: DataFrame, bucket: Column, mean_reading: Column, min_days: int
) -> DataFrame:
    return (
        days.filter("weekday_non_holiday")
        .groupBy(bucket)
        .agg(
            F.count("*").alias("days"),
            F.avg("trips").alias("actual"),
            mean_reading,
            F.avg("predicted_nls").alias("predicted"),
        )
        .filter(F.col("days") >= min_days)
    )
