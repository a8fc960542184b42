"""Cycling routes between stations: directions requests, route segments and traffic per segment.

Each route comes from a single response, so a window partitioned by station pair holds only one
route. These windows all reuse the shuffle that selects the latest response for each pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions import polyline
from spokework.functions.geometry import (
    MEAN_EARTH_RADIUS_METERS,
    format_degrees,
    haversine_meters,
)
from spokework.functions.joins import broadcast_if_small
from spokework.functions.ordering import first_per_key
from spokework.operators.demand import join_station_attributes
from spokework.schemas import STATION_PAIR_COLUMNS, SEGMENT_COLUMNS, DECIMAL_9_6
from spokework.storage.scratch import staged

# Fallback speed (about 10 mph) for routes whose response has no durations.
DEFAULT_METERS_PER_SECOND = 4.5

# Maps each coordinate to the column holding its delta from the previous point.
_DELTA_COLUMNS = {"latitude": "north", "longitude": "east"}


def route_requests(
    trips: DataFrame, stations: DataFrame, mode: str = "bicycling"
) -> DataFrame:
    """Build one directions request per distinct station pair in `trips` with known coordinates."""
    lat_lon = F.concat_ws(",", format_degrees("latitude"), format_degrees("longitude"))
    stations_with_coords = stations.dropna(subset=["latitude", "longitude"])
    return join_station_attributes(
        trips.select(*STATION_PAIR_COLUMNS).distinct(),
        stations_with_coords,
        {"place": lat_lon},
    ).select(
        *STATION_PAIR_COLUMNS,
        F.col("start_place").alias("origin"),
        F.col("end_place").alias("destination"),
        F.lit(mode).alias("mode"),
    )


def route_steps(parsed_responses: DataFrame) -> DataFrame:
    """Explode each station pair's latest valid response into steps, numbered from 1 as `step`."""
    valid_responses = parsed_responses.filter(F.col("problem").isNull())
    return (
        first_per_key(valid_responses, STATION_PAIR_COLUMNS, [F.desc("response_id")])
        .select(
            *STATION_PAIR_COLUMNS,
            "response_id",
            F.posexplode("steps").alias("index", "details"),
        )
        .select(
            *STATION_PAIR_COLUMNS,
            "response_id",
            (F.col("index") + 1).alias("step"),
            F.col("details.duration.value").alias("step_seconds"),
            F.col("details.polyline.points").alias("polyline"),
        )
    )


def find_undecodable_steps(steps: DataFrame) -> DataFrame:
    """Find steps with an invalid polyline. `problem` is 'missing', 'malformed' or 'overflow'."""
    encoded = F.col("polyline")
    problem = (
        F.when(encoded.isNull(), "missing")
        .when(~polyline.is_well_formed(encoded), "malformed")
        .when(polyline.has_overflow(encoded), "overflow")
    )
    return steps.withColumn("problem", problem).dropna(subset="problem")


def route_points(steps: DataFrame) -> DataFrame:
    """Decode every step's polyline into rows of `position`, `latitude` and `longitude`.

    Missing or malformed polylines produce no rows. Out-of-range coordinates are null.
    """
    coordinates = {axis: polyline.to_degrees(F.col(axis)) for axis in _DELTA_COLUMNS}
    return (
        _decode_polylines(steps).withColumns(coordinates).drop(*_DELTA_COLUMNS.values())
    )


def build_route_segments(steps: DataFrame) -> DataFrame:
    """Build a line segment for each pair of consecutive points within a step.

    Segments never span two steps, but `leg_number` is sequential across the whole route.
    """
    route_window = Window.partitionBy(*STATION_PAIR_COLUMNS).orderBy("step", "position")
    columns = {"leg_number": F.row_number().over(route_window)}
    for axis, delta_column in _DELTA_COLUMNS.items():
        columns[f"start_{axis}"] = polyline.to_degrees(
            F.col(axis) - F.col(delta_column)
        )
        columns[f"end_{axis}"] = polyline.to_degrees(F.col(axis))
    end_points = _decode_polylines(steps).filter(F.col("position") > 1)
    return end_points.withColumns(columns).drop(
        "position", *_DELTA_COLUMNS, *_DELTA_COLUMNS.values()
    )


def directions_to_legs(steps: DataFrame) -> DataFrame:
    """Build the segment table: station pair, `leg_number`, `step` and endpoint coordinates."""
    return build_route_segments(steps).select(
        *STATION_PAIR_COLUMNS, "leg_number", "step", *SEGMENT_COLUMNS
    )


def estimate_leg_durations(
    steps: DataFrame, default_meters_per_second: float = DEFAULT_METERS_PER_SECOND
) -> DataFrame:
    """Estimate each route segment's `duration` in seconds and record the method in `basis`.

    The directions service only reports durations per step. A step's duration is allocated to its
    segments in proportion to length, or equally for a zero-length step, so they sum to the step's
    total ('step'). Steps without a duration use the average pace of the route's timed steps
    ('route_pace'), falling back to the default speed ('default_pace').
    """
    step_window = Window.partitionBy(*STATION_PAIR_COLUMNS, "step")
    route_window = Window.partitionBy(*STATION_PAIR_COLUMNS)
    meters = F.col("distance_in_meters")
    timed_seconds = F.col("timed")
    step_fraction = F.coalesce(
        F.try_divide(meters, F.sum(meters).over(step_window)),
        1 / F.count("*").over(step_window),
    )
    timed_meters = F.sum(F.when(timed_seconds.isNotNull(), meters)).over(route_window)
    estimates = (
        build_route_segments(steps)
        .withColumn("distance_in_meters", F.coalesce(haversine_meters(), F.lit(0.0)))
        .withColumn(
            "timed",
            F.when(F.col("step_seconds") >= 0, F.col("step_seconds") * step_fraction),
        )
        .withColumn(
            "paced",
            meters
            * F.try_divide(F.sum(timed_seconds).over(route_window), timed_meters),
        )
    )
    basis = F.when(timed_seconds.isNotNull(), "step").when(
        F.col("paced").isNotNull(), "route_pace"
    )
    return estimates.select(
        F.col("response_id").alias("station_direction_id"),
        *STATION_PAIR_COLUMNS,
        "leg_number",
        "step",
        *SEGMENT_COLUMNS,
        meters,
        F.coalesce(timed_seconds, "paced", meters / default_meters_per_second).alias(
            "duration"
        ),
        basis.otherwise("default_pace").alias("basis"),
    )


def upsert_routes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert routes by station pair, replacing all existing segments of each pair in `updates`.

    New segments get ids above the existing maximum. Durations that overflow the column become null.
    """
    max_id = existing.agg(F.max("id")).first()[0] or 0
    # Staging makes the row order deterministic, so a retried task assigns the same ids.
    updates = staged(updates)
    new_id = F.monotonically_increasing_id() + (max_id + 1)
    new_legs = updates.withColumns(
        {"id": new_id, "duration": F.col("duration").try_cast(DECIMAL_9_6)}
    )
    unchanged_legs = existing.join(
        broadcast_if_small(updates.select(*STATION_PAIR_COLUMNS).distinct()),
        STATION_PAIR_COLUMNS,
        "left_anti",
    )
    return new_legs.select(*existing.columns).unionByName(unchanged_legs)


def expected_durations(
    legs: DataFrame, radius: float = MEAN_EARTH_RADIUS_METERS
) -> DataFrame:
    """Sum each route's expected duration and distance over its segments."""
    return legs.groupBy(*STATION_PAIR_COLUMNS).agg(
        F.sum("duration").cast("double").alias("duration_in_seconds"),
        F.sum(haversine_meters(radius)).alias("distance_in_meters"),
    )


def leg_counts(pair_counts: DataFrame, legs: DataFrame) -> DataFrame:
    """Count `total` trips per directed road segment, assuming riders take the suggested route."""
    legs_with_trips = legs.join(
        broadcast_if_small(_exclude_round_trips(pair_counts)), STATION_PAIR_COLUMNS
    )
    return legs_with_trips.groupBy(*SEGMENT_COLUMNS).agg(F.sum("trips").alias("total"))


def compute_road_usage(pair_counts: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute `leg_counts` directly from route steps, with the number of `routes` per segment.

    Only routes that have trips are decoded.
    """
    return (
        build_route_segments(
            steps.join(_exclude_round_trips(pair_counts), STATION_PAIR_COLUMNS)
        )
        .groupBy(*STATION_PAIR_COLUMNS, *SEGMENT_COLUMNS)
        .agg(F.sum("trips").alias("passes"))
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.sum("passes").alias("total"), F.count("*").alias("routes"))
    )


def _decode_polylines(steps: DataFrame) -> DataFrame:
    """Return each point's `position`, coordinate deltas and their running sums in integer units."""
    passthrough_columns = steps.drop("polyline").columns
    encoded_points = F.posexplode(
        polyline.split_encoded_points(F.col("polyline"))
    ).alias("index", "code")
    deltas = steps.select(*passthrough_columns, encoded_points).select(
        *passthrough_columns,
        (F.col("index") + 1).alias("position"),
        polyline.decode_number(F.col("code.lat")).alias("north"),
        polyline.decode_number(F.col("code.lon")).alias("east"),
    )
    step_window = Window.partitionBy(*STATION_PAIR_COLUMNS, "step").orderBy("position")
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.withColumns(
        {
            axis: F.try_sum(delta_column).over(cumulative_window)
            for axis, delta_column in _DELTA_COLUMNS.items()
        }
    )


def _exclude_round_trips(pair_counts: DataFrame) -> DataFrame:
    """Exclude round trips, whose route cannot be inferred from the station pair."""
    return pair_counts.filter(F.col("start_station_id") != F.col("end_station_id"))
