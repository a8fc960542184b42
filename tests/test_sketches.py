"""Tests that approximate queries stay within their error bounds."""

import math

from pyspark.sql import functions as F

from spokework.operators import sketches
from spokework.operators.speed import COHORT_COLUMNS
from spokework.queries import demand, fleet, speed
from tests.support import (
    connect_duckdb,
    get_executed_plan,
    collect_sorted_rows,
    trip,
    make_trips_df,
)


def test_fleet_estimates_are_close_to_exact_counts(spark, small_tables):
    conn = connect_duckdb(small_tables)
    bike_counts = dict(conn.sql(fleet.MONTHLY_ACTIVE_BIKES_SQL).fetchall())
    station_counts = dict(conn.sql(fleet.MONTHLY_ACTIVE_STATIONS_SQL).fetchall())
    daily_trips = conn.sql(
        "SELECT start_time::DATE, count(*) FROM trips GROUP BY 1"
    ).fetchall()
    estimates = fleet.approx_active_fleet(spark, small_tables).collect()
    assert {row.date for row in estimates} == set(bike_counts)
    for row in estimates:
        assert row.trips == sum(
            n for day, n in daily_trips if day and 0 <= (row.date - day).days < 28
        )
        assert math.isclose(row.bikes, bike_counts[row.date], rel_tol=0.03, abs_tol=2)
        assert math.isclose(
            row.stations, station_counts[row.date], rel_tol=0.03, abs_tol=2
        )


def test_sketches_count_empty_string_ids_but_ignore_nulls(spark):
    trips = make_trips_df(
        spark, [trip("2015-12-31", "", None), trip("2016-01-01", "a", "b")]
    )
    assert collect_sorted_rows(
        sketches.approx_active_fleet(trips), "trips", "bikes", "stations"
    ) == [(1, 0, 1)]


def test_quantile_estimates_have_bounded_rank_error(spark):
    # Each value equals its zero-based rank.
    speeds = spark.range(200_000).selectExpr("double(id * 7919 % 200000) AS trip_mph")
    for percentile, trip_count, rank in collect_sorted_rows(
        sketches.approx_speed_quantiles(speeds)
    ):
        assert (
            trip_count == 200_000 and abs(rank / trip_count - percentile / 100) < 0.0002
        )

    riders = speeds.withColumns(
        {"difference": -speeds.trip_mph} | dict.fromkeys(COHORT_COLUMNS, F.lit(""))
    )
    medians = sketches.approx_cohort_medians(riders).first()
    assert (
        abs(medians.median_mph - 100_000) < 200
        and abs(medians.median_diff + 100_000) < 200
    )


def test_approx_and_exact_queries_have_same_groups_and_trip_counts(spark, small_tables):
    conn = connect_duckdb(small_tables)
    for approx_query, exact_sql, columns in [
        (
            speed.approx_speed_quantiles,
            speed.SPEED_QUANTILES_SQL,
            ["percentile", "trips"],
        ),
        (
            speed.approx_cohort_medians,
            speed.SPEED_BY_COHORT_SQL,
            [*COHORT_COLUMNS, "trips"],
        ),
    ]:
        expected = conn.sql(exact_sql).select(*columns).fetchall()
        assert set(
            collect_sorted_rows(approx_query(spark, small_tables), *columns)
        ) == set(expected)


def test_finds_popular_routes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    route = (
        F.when(row_id % 3 == 1, "hot")
        .when(row_id % 999 == 0, 'just "enough"')
        .when(row_id % 2100 == 2, "too rare")
    )
    trips = spark.range(299_700).select(
        F.lit("2015-09-01").cast("timestamp_ntz").alias("start_time"),
        route.otherwise(row_id.cast("string")).alias("start_station_id"),
        F.lit("").alias("end_station_id"),
    )
    hot_route, threshold_route = collect_sorted_rows(
        sketches.approx_popular_routes(trips)
    )
    for row, name, true_count in [
        (hot_route, "hot", 99_900),
        (threshold_route, 'just "enough"', 300),
    ]:
        start, end, estimate, total = row
        assert (start, end, total) == (name, "", 299_700)
        assert true_count <= estimate < true_count + total / 5000


def test_popular_routes_are_exact_within_sketch_capacity(spark, small_tables):
    counts = (
        connect_duckdb(small_tables)
        .sql(demand.STATION_TO_STATION_COUNTS_SQL)
        .fetchall()
    )
    pairs = [row for row in counts if None not in row]
    total = sum(row[2] for row in pairs)
    expected = sorted((*row, total) for row in pairs if 1000 * row[2] >= total)
    assert (
        collect_sorted_rows(demand.approx_popular_routes(spark, small_tables))
        == expected
    )


def test_sketches_preserve_scan_parallelism_and_handle_empty_partitions_and_tables(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 12, numPartitions=40).selectExpr(
        "timestamp_ntz'2015-09-01' AS start_time",
        "id AS bike_id",
        *(
            f"'a' AS {name}"
            for name in ["start_station_id", "end_station_id", *COHORT_COLUMNS]
        ),
        *(f"double(id) AS {name}" for name in ["trip_mph", "difference"]),
    )
    for approx_query, expected_count_if_empty in [
        (sketches.approx_active_fleet, 0),
        (sketches.approx_popular_routes, 0),
        (sketches.approx_cohort_medians, 0),
        (sketches.approx_speed_quantiles, 7),
    ]:
        assert "Coalesce" not in get_executed_plan(approx_query(df))
        assert (
            len(approx_query(df.filter("bike_id < 0")).collect())
            == expected_count_if_empty
        )
