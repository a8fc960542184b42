"""Re-identification risk of anonymized trips when a rider's start time and station are known."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.clock import truncate_to_hour
from spokework.functions.riders import FEMALE, MALE, SUBSCRIBER, gender_label, rider_age

EARLIEST_BIRTH_YEAR = 1920
QUASI_IDENTIFIERS = ["start_station_id", "gender", "age"]


def lookalike_groups_hourly(trips: DataFrame) -> DataFrame:
    """Count subscriber `trips` by start hour, start station, gender and age."""
    return _count_by_quasi_identifiers(
        trips, truncate_to_hour("start_time").alias("truncated_to_hour")
    )


def lookalike_groups_daily(trips: DataFrame) -> DataFrame:
    """Count subscriber `trips` by start date, start station, gender and age."""
    return _count_by_quasi_identifiers(
        trips, F.to_date("start_time").alias("truncated_to_day")
    )


def merge_into_days(hourly_groups: DataFrame, *more: Column) -> DataFrame:
    """Roll hourly groups up to `lookalike_groups_daily`, adding any aggregates in `more`."""
    day = F.to_date("truncated_to_hour").alias("truncated_to_day")
    return hourly_groups.groupBy(day, *QUASI_IDENTIFIERS).agg(
        F.sum("trips").alias("trips"), *more
    )


def compute_uniqueness(groups: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `total` trips, `unique_trips` (groups of size 1) and the unique fraction per key."""
    counts = groups.groupBy(*keys).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total"),
        F.count_if(F.col("trips") == 1).alias("unique_trips"),
    )
    return counts.withColumn("uniq_frac", F.try_divide("unique_trips", "total"))


def unique_trip_fraction(hourly_groups: DataFrame) -> DataFrame:
    """Compute the fraction of uniquely identifiable trips at hourly and daily grain."""
    unique_count = F.count_if(F.col("trips") == 1)
    counts = merge_into_days(hourly_groups, unique_count.alias("alone_in_hour")).agg(
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total"),
        F.coalesce(F.sum("alone_in_hour"), F.lit(0)).alias("hour"),
        unique_count.alias("day"),
    )
    by_grain = counts.unpivot("total", ["hour", "day"], "grain", "unique_trips")
    unique_fraction = F.try_divide("unique_trips", "total").alias("uniq_frac")
    return by_grain.select("grain", "total", "unique_trips", unique_fraction)


def uniqueness_by_age_gender(
    hourly_groups: DataFrame,
    age_range: tuple[int, int] = (16, 80),
    chart_threshold: int = 5000,
) -> DataFrame:
    """Compute uniqueness by gender and age. `charted` flags totals above `chart_threshold`."""
    groups_in_range = hourly_groups.filter(F.col("age").between(*age_range))
    return compute_uniqueness(groups_in_range, "gender", "age").select(
        gender_label(F.col("gender")).alias("gender"),
        "age",
        "total",
        "uniq_frac",
        (F.col("total") > chart_threshold).alias("charted"),
    )


def _count_by_quasi_identifiers(trips: DataFrame, period: Column) -> DataFrame:
    eligible_trips = trips.filter(
        (F.col("user_type") == SUBSCRIBER)
        & F.col("gender").isin(MALE, FEMALE)
        & (F.col("birth_year") >= EARLIEST_BIRTH_YEAR)
    ).withColumn("age", rider_age())
    return eligible_trips.groupBy(period, *QUASI_IDENTIFIERS).agg(
        F.count("*").alias("trips")
    )
