"""Tests that the join, ordering and quantile helpers stay exact and balanced under data skew."""

import random

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokework.frames import create_local_df
from spokework.functions.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from spokework.functions.ordering import (
    first_per_key,
    with_count_ranks,
    with_lead_skew_safe,
)
from spokework.functions.quantiles import exact_quantiles
from spokework.schemas import DOUBLE, LONG, STRING, make_schema
from tests.support import (
    assert_dataframes_equal,
    get_executed_plan,
    collect_sorted_rows,
)

PERCENTILES = [0, 1, 50, 99.9, 100]


@pytest.fixture
def no_broadcasts(configure):
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where half the rows have key 0 and most of those share one time value."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 499) AS key",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 7 < 5 THEN 1 ELSE hash(id) END AS time",
    )


def assert_with_next_matches_single_window(spark, run_rows):
    df = make_skewed_df(spark, 3000)
    order_by = [F.col("time").isNull(), F.col("time"), F.col("id")]
    expected = df.withColumn(
        "next_id", F.lead("id").over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_dataframes_equal(
        with_lead_skew_safe(df, "key", order_by, ["id"], run_rows), expected
    )


@pytest.mark.parametrize("run_rows", [1, 7, 1400, 5000])
def test_skew_safe_lead_matches_window_lead(spark, run_rows):
    assert_with_next_matches_single_window(spark, run_rows)


def test_skew_safe_lead_works_when_boundaries_exceed_broadcast_limit(
    spark, no_broadcasts
):
    assert_with_next_matches_single_window(spark, 20)


def test_hot_key_sort_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = with_lead_skew_safe(
        make_skewed_df(spark, 80_000), "key", [F.col("time"), F.col("id")], ["id"], 200
    )
    partition_sizes = (
        result.groupBy(F.spark_partition_id()).agg(F.count("next_id")).collect()
    )
    assert max(size for _, size in partition_sizes) < 80_000 / 5


def test_first_per_key_shuffles_one_row_per_key_and_partition(spark):
    result = first_per_key(make_skewed_df(spark, 1000), ["key"], [F.desc("id")])
    assert "row_number(), 1, Partial" in get_executed_plan(result)
    assert result.filter("key = 0").first().id == 998


def test_small_lookup_is_broadcast_without_shuffling_large_side(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = make_skewed_df(spark, 1000)
    plan = get_executed_plan(
        df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_uses_adaptive_skew_join(spark, configure, no_broadcasts):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_df(spark, 100_000)
    joined = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        joined.agg(F.sum("id"), F.sum("count"))
    )


def test_count_ranks_match_global_window_rank(spark):
    rng = random.Random(2)
    counts = [(n, rng.choice([1, 1, 1, 2, n]), rng.randrange(4)) for n in range(300)]
    df = create_local_df(spark, counts, make_schema(id=LONG, a=LONG, b=LONG))
    ranks = {
        f"by_{column}": F.rank().over(Window.orderBy(F.desc(column))).cast("long")
        for column in "ab"
    }
    assert_dataframes_equal(
        with_count_ranks(df, by_a="a", by_b="b"), df.withColumns(ranks)
    )


VALUE_STRATEGY = (
    st.floats(-1e12, 1e12)
    | st.floats(7, 7.001)
    | st.sampled_from([0.0, -0.0, 7.0, None])
)


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), VALUE_STRATEGY),
        min_size=40,
        max_size=200,
    )
)
@example([("a", 1.0), ("b", 1.0), ("b", 1e9), ("c", None)])
def test_exact_quantiles_match_numpy(spark, rows):
    df = create_local_df(spark, rows, make_schema(key=STRING, value=DOUBLE))
    actual = collect_sorted_rows(exact_quantiles(df, ["key"], "value", PERCENTILES))
    assert {row[0] for row in actual} == {
        key for key, value in rows if value is not None
    }
    for key, count, mean, quantiles in actual:
        group_values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        assert (count, mean) == (
            len(group_values),
            pytest.approx(np.mean(group_values), abs=1e-3),
        )
        assert quantiles == pytest.approx(
            list(np.percentile(group_values, PERCENTILES))
        )


def test_quantiles_handle_ungrouped_and_empty_input_without_broadcasts(
    spark, no_broadcasts
):
    df = spark.range(100_001).selectExpr("double(id) AS value")
    assert collect_sorted_rows(exact_quantiles(df, [], "value", [25])) == [
        (100_001, 50_000, [25_000])
    ]
    assert collect_sorted_rows(exact_quantiles(df.limit(0), [], "value", [25])) == [
        (0, None, [None])
    ]


def test_oversized_bin_is_split_instead_of_sorted(spark):
    # All values share one bin, and a third of them are equal.
    columns = "id % 2 AS key", "7 + greatest(id, 10000) * 1e-9 AS value"
    df = spark.range(30_000).selectExpr(*columns)
    result = exact_quantiles(df, ["key"], "value", PERCENTILES, largest_bin=5)
    for key, _, _, quantiles in result.collect():
        group_values = 7 + np.maximum(np.arange(key, 30_000, 2), 10_000) * 1e-9
        assert quantiles == pytest.approx(
            list(np.percentile(group_values, PERCENTILES)), abs=1e-13, rel=0
        )
