"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.joins import broadcast_if_small, null_safe_join

# Bins are log-scaled, each spanning about 0.1% of its values' magnitude, so that outliers
# cannot inflate the bin count.
BINS_PER_LOG_UNIT = 1024
SUB_BINS_PER_BIN = 1024
MAX_BIN_ROWS = 1_000_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[float],
    largest_bin: int = MAX_BIN_ROWS,
) -> DataFrame:
    """Compute `count`, `mean` and a `quantiles` array over each group's non-null values.

    Quantiles use linear interpolation, like Spark's `percentile`, but without holding an entire
    group in one task's memory. The first pass builds a histogram to locate the few bins containing
    the target positions. Any such bin with more than `largest_bin` rows is subdivided, unless all
    its values are equal. The final pass filters to the target bins, so only their distinct values
    are shuffled and sorted. Materialize `df` first if it is expensive to compute.

    With no keys, the result always has one row, whose quantiles are null if there are no values.
    """
    value = F.col(value_col)
    values_df = df.filter(value.isNotNull()).select(
        *keys,
        value.alias("_value"),
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT).alias(
            "_bin"
        ),
    )

    # Positions are zero-based and may be fractional.
    positions = [(F.col("count") - 1) * percentile / 100 for percentile in percentiles]
    bin_filters = [
        (F.ceil(position) >= F.col("_before")) & (F.floor(position) < F.col("_through"))
        for position in positions
    ]
    bins_df = broadcast_if_small(
        _build_histogram(values_df, keys).filter(reduce(or_, bin_filters))
    )
    while not bins_df.filter(
        f"_through - _before > {largest_bin} AND _low < _high"
    ).isEmpty():
        bins_df = broadcast_if_small(
            _subdivide_bins(bins_df, values_df, keys).filter(reduce(or_, bin_filters))
        )

    bin_window = Window.partitionBy(*keys, "_low").orderBy("_value")
    candidates_df = (
        _filter_values_in_bins(bins_df, values_df, keys)
        .groupBy(*bins_df.columns, "_value")
        .agg(F.count("*").alias("_copies"))
        .withColumn("_through", F.col("_before") + F.sum("_copies").over(bin_window))
    )
    return candidates_df.groupBy(*keys).agg(
        F.coalesce(F.max("count"), F.lit(0)).alias("count"),
        F.max("mean").alias("mean"),
        F.array(*(_interpolate(position) for position in positions)).alias("quantiles"),
    )


def _build_histogram(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per bin with its value and position ranges and its group's count and mean."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("_size").over(group_window.orderBy("_bin"))
    group_count = F.sum("_size").over(group_window)
    bins_df = values_df.groupBy(*keys, "_bin").agg(
        F.count("*").alias("_size"),
        F.sum("_value").alias("_sum"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    return bins_df.select(
        *keys,
        "_bin",
        "_low",
        "_high",
        (cumulative_count - F.col("_size")).alias("_before"),
        cumulative_count.alias("_through"),
        group_count.alias("count"),
        (F.sum("_sum").over(group_window) / group_count).alias("mean"),
    )


def _subdivide_bins(
    bins_df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split each bin into equal-width sub-bins with the same schema as `bins_df`."""
    value = F.col("_value")
    fraction = F.try_divide(value - F.col("_low"), F.col("_high") - F.col("_low"))
    sub_bins_df = (
        _filter_values_in_bins(bins_df, values_df, keys)
        .groupBy(*bins_df.columns, F.floor(fraction * SUB_BINS_PER_BIN))
        .agg(
            F.count("*").alias("_size"),
            F.min(value).alias("_min"),
            F.max(value).alias("_max"),
        )
    )
    bin_window = Window.partitionBy(*keys, "_low").orderBy("_min")
    return (
        sub_bins_df.withColumn(
            "_through", F.col("_before") + F.sum("_size").over(bin_window)
        )
        .withColumn("_before", F.col("_through") - F.col("_size"))
        .withColumns({"_low": F.col("_min"), "_high": F.col("_max")})
        .select(*bins_df.columns)
    )


def _filter_values_in_bins(
    bins_df: DataFrame, values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined_df = null_safe_join(values_df, bins_df, [*keys, "_bin"])
    return joined_df.filter("_value BETWEEN _low AND _high")


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.min(F.when(F.col("_through") > index, F.col("_value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
