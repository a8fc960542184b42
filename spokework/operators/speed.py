"""Compare actual and expected trip durations during weekday rush hours.

Apply the steps in order: `weekday_rush_hour_data`, `with_speed_metrics`,
`filter_plausible_speeds`, then `filter_subscribers_with_demographics`. Speeds assume that riders
follow the suggested route.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.bins import bin_label
from spokework.functions.clock import is_rush_hour
from spokework.functions.geometry import METERS_PER_MILE
from spokework.functions.joins import broadcast_if_small, null_safe_join
from spokework.functions.quantiles import exact_quantiles
from spokework.functions.riders import SUBSCRIBER, gender_label, rider_age
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.storage.scratch import pinned, scratch_space, staged
from spokework.study import STUDY_CONFIG, StudyConfig

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
COHORT_COLUMNS = ["distance_bucket", "gender", "age_bucket"]

# Groups at or below this trip count are too noisy to chart. They are flagged, not dropped.
CHART_TRIP_THRESHOLD = 1000

# Bin edges in seconds, years and miles, with their chart labels.
EXPECTED_DURATION_BIN_EDGES = (0, 300, 600, 900, 1200, 4500)
EXPECTED_DURATION_LABELS = [
    f"Expected {span} minutes" for span in ("<5", "5–10", "10–15", "15–20", "≥20")
]
AGE_BIN_EDGES = (0, 22, 25, 30, 35, 40, 45, 50, 60, 100)
DISTANCE_BIN_EDGES = (0, 1, 1.5, 2, 20)
DISTANCE_LABELS = ("<1 mile", "1–1.5 miles", "1.5–2 miles", "≥2 miles")


def weekday_rush_hour_data(
    trips: DataFrame,
    expected_durations: DataFrame,
    holidays: DataFrame,
    study: StudyConfig = STUDY_CONFIG,
    max_seconds: float = 5400,
    min_expected_seconds: float = 120,
) -> DataFrame:
    """Return rush-hour trips with rider attributes and the route's expected duration and distance.

    Excludes trips lasting `max_seconds` or more, very short routes and holidays.
    """
    routes = expected_durations.filter(
        F.col("duration_in_seconds") > min_expected_seconds
    )
    commutes = trips.filter(
        is_rush_hour("start_time", study.rush_hours)
        & (F.col("trip_duration") < max_seconds)
    ).join(holidays, F.to_date("start_time") == F.col("holiday_date"), "left_anti")
    return commutes.join(broadcast_if_small(routes), STATION_PAIR_COLUMNS).select(
        F.col("id").alias("trip_id"),
        gender_label(F.col("gender")).alias("gender"),
        rider_age().alias("age"),
        "user_type",
        "trip_duration",
        F.col("duration_in_seconds").alias("expected_duration"),
        "distance_in_meters",
    )


def with_speed_metrics(commutes: DataFrame) -> DataFrame:
    """Add the delay (`difference`), miles, actual and expected speed, and three bucket columns."""
    miles = F.col("distance_in_meters") / METERS_PER_MILE
    actual = F.col("trip_duration")
    expected = F.col("expected_duration")
    return commutes.withColumns(
        {
            "difference": actual - expected,
            "distance_in_miles": miles,
            "trip_mph": F.try_divide(3600 * miles, actual),
            "expected_mph": F.try_divide(3600 * miles, expected),
            "expected_bucket": bin_label(
                expected, EXPECTED_DURATION_BIN_EDGES, EXPECTED_DURATION_LABELS
            ),
            "age_bucket": bin_label(F.col("age"), AGE_BIN_EDGES),
            "distance_bucket": bin_label(miles, DISTANCE_BIN_EDGES, DISTANCE_LABELS),
        }
    )


def filter_plausible_speeds(
    metrics: DataFrame, min_mph: float = 4, max_mph: float = 35
) -> DataFrame:
    """Keep trips strictly within the speed bounds to exclude detours, stops and recording errors."""
    return metrics.filter((F.col("trip_mph") > min_mph) & (F.col("trip_mph") < max_mph))


def filter_subscribers_with_demographics(
    metrics: DataFrame, max_age: int = 95
) -> DataFrame:
    """Keep trips by subscribers with a known gender and a plausible age."""
    return metrics.filter(
        (F.col("user_type") == SUBSCRIBER)
        & (F.col("gender") != "unknown")
        & (F.col("age") <= max_age)
    )


def distance_tenths() -> Column:
    """Return the trip distance in whole tenths of a mile, using half-even rounding."""
    return F.rint(10 * F.col("distance_in_miles")).cast("int")


def is_charted(chart_above: int) -> Column:
    """Return the `charted` aggregate, which flags groups large enough to plot."""
    return (F.count("*") > chart_above).alias("charted")


def speed_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact speed quantiles, used to choose the bounds for `filter_plausible_speeds`."""
    with scratch_space(metrics.sparkSession):
        summary = exact_quantiles(
            staged(metrics.select("trip_mph")), [], "trip_mph", percentiles
        )
        return explode_percentiles(pinned(summary), percentiles)


def explode_percentiles(summary: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Explode a summary's `quantiles` array into (percentile, trips, trip_mph) rows."""
    indexed_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "index", "percentile"
    )
    return summary.select("*", indexed_percentiles).select(
        "percentile",
        F.col("count").alias("trips"),
        F.get("quantiles", "index").alias("trip_mph"),
    )


def speed_by_user_type(plausible: DataFrame) -> DataFrame:
    """Compute the mean and stddev of delay and speed by distance bucket and user type."""
    return plausible.groupBy("distance_bucket", "user_type").agg(
        F.count("*").alias("trips"), *_delay_and_speed_moments()
    )


def speed_by_cohort(
    riders: DataFrame, chart_above: int = CHART_TRIP_THRESHOLD
) -> DataFrame:
    """Compute mean, exact median and stddev of delay and speed by distance, gender and age group."""
    projected = riders.select(
        *COHORT_COLUMNS, "difference", "trip_mph", "expected_duration", "age"
    )
    with scratch_space(riders.sparkSession):
        return pinned(_summarize_cohorts(staged(projected), chart_above))


def _summarize_cohorts(riders: DataFrame, chart_above: int) -> DataFrame:
    moments = riders.groupBy(*COHORT_COLUMNS).agg(
        F.count("*").alias("trips"),
        *_delay_and_speed_moments(),
        F.avg("expected_duration").alias("mean_expected"),
        F.avg("age").alias("mean_age"),
        is_charted(chart_above),
    )
    median_aliases = {"difference": "median_diff", "trip_mph": "median_mph"}
    unpivoted = riders.unpivot(COHORT_COLUMNS, list(median_aliases), "measure", "value")
    median = F.col("quantiles")[0]
    medians = (
        exact_quantiles(unpivoted, [*COHORT_COLUMNS, "measure"], "value", [50])
        .groupBy(*COHORT_COLUMNS)
        .agg(
            *(
                F.max(F.when(F.col("measure") == m, median)).alias(name)
                for m, name in median_aliases.items()
            )
        )
    )
    stat_columns = [
        f"{stat}_{measure}"
        for measure in ("diff", "mph")
        for stat in ("mean", "median", "sd")
    ]
    return null_safe_join(moments, medians, COHORT_COLUMNS).select(
        *COHORT_COLUMNS, "trips", *stat_columns, "mean_expected", "mean_age", "charted"
    )


def delay_by_age(
    riders: DataFrame,
    miles: tuple[float, float] = (1, 1.5),
    chart_above: int = CHART_TRIP_THRESHOLD,
) -> DataFrame:
    """Compute mean delay by age and gender within the `miles` range, to control for distance."""
    distance = F.col("distance_in_miles")
    return (
        riders.filter((distance >= miles[0]) & (distance < miles[1]))
        .groupBy("age", "gender")
        .agg(
            F.count("*").alias("trips"),
            F.avg("difference").alias("mean_diff"),
            is_charted(chart_above),
        )
    )


def speed_by_distance(
    riders: DataFrame,
    ages: tuple[int, int] = (25, 35),
    chart_above: int = CHART_TRIP_THRESHOLD,
) -> DataFrame:
    """Compute mean delay and speed by 0.1-mile bucket and gender for riders in the `ages` range."""
    return (
        riders.filter(F.col("age").between(*ages))
        .groupBy(distance_tenths().alias("distance_tenths"), "gender")
        .agg(
            F.count("*").alias("trips"),
            F.avg("distance_in_miles").alias("mean_distance"),
            F.avg("difference").alias("mean_diff"),
            F.avg("trip_mph").alias("mean_mph"),
            is_charted(chart_above),
        )
    )


def _delay_and_speed_moments() -> list[Column]:
    return [
        F.avg("difference").alias("mean_diff"),
        F.stddev_samp("difference").alias("sd_diff"),
        F.avg("trip_mph").alias("mean_mph"),
        F.stddev_samp("trip_mph").alias("sd_mph"),
    ]
