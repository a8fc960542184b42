"""Approximate versions of the most expensive aggregations, using bounded memory.

Each scan task builds its own sketches. They are merged in two stages, first by `_merge_group_id`
and then globally, so that no single task receives a sketch from every input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.frames import get_target_parallelism
from spokework.operators.demand import filter_by_start_date
from spokework.operators.fleet import filter_trips_in_windows
from spokework.operators.speed import COHORT_COLUMNS, PERCENTILES, explode_percentiles
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.study import STUDY_CONFIG, StudyConfig


def approx_active_fleet(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG, precision: int = 14
) -> DataFrame:
    """Count `trips` and estimate distinct `bikes` and `stations` per window ending on `date`.

    Each day is aggregated once into HyperLogLog sketches with 2**precision registers, which are
    then unioned per window. The default precision gives a standard error of about 0.8%.
    """

    def build_hll_sketch(name: str) -> Column:
        # Hash the values first: sketches skip empty strings, but '' is a valid station id.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, precision)

    sketch_columns = "bikes", "stations"
    daily_sketches = (
        filter_trips_in_windows(trips, study)
        .withColumn("merger", _merge_group_id(trips))
        .groupBy(F.to_date("start_time").alias("day"), "merger")
        .agg(
            F.count("*").alias("trips"),
            build_hll_sketch("bike_id").alias("bikes"),
            F.hll_union(*map(build_hll_sketch, STATION_PAIR_COLUMNS)).alias("stations"),
        )
        .groupBy("day")
        .agg(
            F.sum("trips").alias("trips"),
            *(F.hll_union_agg(c).alias(c) for c in sketch_columns),
        )
    )
    window_ends = F.sequence(
        F.greatest("day", F.lit(study.first_day)),
        F.least(F.date_add("day", study.window_days - 1), F.lit(study.last_day)),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in sketch_columns
    )
    return (
        daily_sketches.withColumn("date", F.explode(window_ends))
        .groupBy("date")
        .agg(F.sum("trips").alias("trips"), *estimates)
    )


def approx_speed_quantiles(
    metrics: DataFrame, percentiles: Sequence[int] = PERCENTILES, size: int = 32_768
) -> DataFrame:
    """Estimate speed quantiles in one pass with a KLL sketch. Rank error is about 3n / size."""
    summary = _build_quantile_sketches(
        metrics.dropna(subset="trip_mph"), [], ["trip_mph"], size
    )
    quantiles = (
        _estimate_quantile("trip_mph", percentile / 100) for percentile in percentiles
    )
    return explode_percentiles(
        summary.withColumn("quantiles", F.array(*quantiles)), percentiles
    )


def approx_cohort_medians(riders: DataFrame, size: int = 8192) -> DataFrame:
    """Estimate median delay and speed per cohort in one pass. Rank error is about 3n / size."""
    return _build_quantile_sketches(
        riders, COHORT_COLUMNS, ["difference", "trip_mph"], size
    ).select(
        *COHORT_COLUMNS,
        F.col("count").alias("trips"),
        _estimate_quantile("difference", 0.5).alias("median_diff"),
        _estimate_quantile("trip_mph", 0.5).alias("median_mph"),
    )


def approx_popular_routes(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG, one_in: int = 1000
) -> DataFrame:
    """Find station pairs with at least 1 / `one_in` of all trips, without counting every pair.

    Uses a single-pass frequent-items sketch with a fixed number of counters. The sketch never
    underestimates, so no pair above the threshold is missed, and it overestimates by less than a
    fifth of the threshold.
    """
    valid_trips = filter_by_start_date(trips, study.since).dropna(
        subset=STATION_PAIR_COLUMNS
    )
    k = F.lit(2 * one_in)
    max_tracked = F.lit(20 * one_in)
    sketch = F.call_function(
        "approx_top_k_accumulate",
        F.to_json(F.array(*STATION_PAIR_COLUMNS)),
        max_tracked,
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_pairs = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    pair = F.from_json("item", "array<string>")
    # Group by a constant key: otherwise an empty task would merge zero sketches, which fails in Spark.
    return (
        valid_trips.withColumn("merger", _merge_group_id(trips))
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("trips"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("trips").alias("total_trips"))
        .select(F.inline(top_pairs), "total_trips")
        .filter(F.col("count") * one_in >= F.col("total_trips"))
        .select(pair[0], pair[1], "count", "total_trips")
        .toDF(*STATION_PAIR_COLUMNS, "estimated_trips", "total_trips")
    )


def _merge_group_id(df: DataFrame) -> Column:
    return F.spark_partition_id() % get_target_parallelism(df.sparkSession)


def _build_quantile_sketches(
    df: DataFrame, group_keys: Sequence[str], value_columns: Sequence[str], size: int
) -> DataFrame:
    """Aggregate each group into a row `count` and one same-named KLL sketch per value column."""

    def build_aggs(function_name: str) -> list[Column]:
        return [
            F.call_function(function_name, F.col(name), F.lit(size)).alias(name)
            for name in value_columns
        ]

    return (
        df.withColumn("merger", _merge_group_id(df))
        .groupBy(*group_keys, "merger")
        .agg(F.count("*").alias("count"), *build_aggs("kll_sketch_agg_double"))
        .groupBy(*group_keys)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
            *build_aggs("kll_merge_agg_double"),
        )
    )


def _estimate_quantile(sketch_column: str, probability: float) -> Column:
    quantile = F.call_function(
        "kll_sketch_get_quantile_double", F.col(sketch_column), F.lit(probability)
    )
    return F.when(F.col("count") > 0, quantile)
