"""Map old station ids to new ones across the cutover date when all stations were renumbered."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.functions.geometry import MEAN_EARTH_RADIUS_METERS, haversine_meters
from spokework.functions.ordering import first_per_key
from spokework.functions.station_ids import CUTOVER
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.storage.scratch import pinned

TIE_TOLERANCE_METERS = 1e-6

# Edge lengths of the cubic grid cells, in meters. The largest is over twice the Earth's diameter.
_GRID_CELL_SIZES = [2.0 * 4**level for level in range(2, 13)]
_ROUNDING_TOLERANCE_METERS = 0.001


def match_renumbered_stations(
    trips: DataFrame, stations: DataFrame, cutover: date = CUTOVER
) -> DataFrame:
    """Match each station used before the cutover to the nearest one used since, at any distance.

    `mutual` is true if the old station is also the nearest old station to its match. Stations
    without coordinates get no match and are excluded as candidates.
    """
    station_usage = trips.select(
        F.explode(F.array(*STATION_PAIR_COLUMNS)).alias("normalized_id"),
        (F.to_date("start_time") >= cutover).alias("is_new"),
    )
    locations = stations.join(station_usage.dropna().distinct(), "normalized_id")
    locations = pinned(
        locations.selectExpr("normalized_id AS id", "is_new", "latitude", "longitude")
    )
    nearest = pinned(_find_nearest_in_other_period(locations.dropna()))

    old_to_new = nearest.filter("NOT is_new").select("id", "match", "meters")
    new_to_old = nearest.filter("is_new").selectExpr(
        "match AS id", "id AS match", "true AS mutual"
    )
    return (
        locations.filter("NOT is_new")
        .join(old_to_new, "id", "left")
        .join(new_to_old, ["id", "match"], "left")
        .select("id", "match", "meters", F.col("mutual").isNotNull())
        .toDF("old_station_id", "new_station_id", "distance_in_meters", "mutual")
    )


def _find_nearest_in_other_period(locations: DataFrame) -> DataFrame:
    """Find each station's nearest neighbor in the other period, as `match` and `meters`.

    Stations are indexed in 3D grids of increasing cell size. One sample from each neighboring cell
    gives an upper bound on the match distance, and only the smallest cells that cover this radius
    are searched. Ties within `TIE_TOLERANCE_METERS` are broken by lowest id.
    """
    query_points = locations.select(
        "id",
        "is_new",
        F.col("latitude").alias("start_latitude"),
        F.col("longitude").alias("start_longitude"),
        _to_cartesian().alias("here"),
    )
    candidates = (
        locations.groupBy("is_new", "latitude", "longitude")
        .agg(F.min("id").alias("match"))
        .select(
            "match",
            (~F.col("is_new")).alias("is_new"),
            F.col("latitude").alias("end_latitude"),
            F.col("longitude").alias("end_longitude"),
            _to_cartesian().alias("there"),
            F.explode(F.lit(_GRID_CELL_SIZES)).alias("edge"),
        )
        .withColumn("cube", _grid_cell("there", (0, 0, 0)))
    )
    join_keys = ["is_new", "edge", "cube"]
    corners = product((-0.5, 0.5), repeat=3)
    neighbor_cells = F.explode(
        F.array(*(_grid_cell("here", corner) for corner in corners))
    )
    deltas = [F.col("here")[axis] - F.col("there")[axis] for axis in "xyz"]
    search_radius = (
        F.min(F.sqrt(sum(delta * delta for delta in deltas)))
        + _ROUNDING_TOLERANCE_METERS
    )
    points_with_radius = (
        query_points.withColumn("edge", F.explode(F.lit(_GRID_CELL_SIZES)))
        .withColumn("cube", neighbor_cells)
        .join(
            candidates.groupBy(*join_keys).agg(F.min("there").alias("there")), join_keys
        )
        .groupBy(*query_points.columns)
        .agg(search_radius.alias("reach"))
        .withColumn(
            "edge",
            F.filter(F.lit(_GRID_CELL_SIZES), lambda size: size >= 2 * F.col("reach"))[
                0
            ],
        )
    )
    min_distance = F.min("meters").over(Window.partitionBy("is_new", "id"))
    candidate_pairs = (
        points_with_radius.withColumn("cube", neighbor_cells)
        .join(candidates, join_keys)
        .select("is_new", "id", "match", haversine_meters().alias("meters"))
        .withColumn("tied", F.col("meters") <= min_distance + TIE_TOLERANCE_METERS)
    )
    return first_per_key(
        candidate_pairs.filter("tied"), ["is_new", "id"], [F.col("match")]
    )


def _to_cartesian() -> Column:
    """Convert latitude and longitude to Earth-centered Cartesian coordinates in meters.

    Euclidean distance between these points gives the same ordering as great-circle distance.
    """
    lat, lon = (
        F.radians(F.col(name).cast("double")) for name in ("latitude", "longitude")
    )
    unit_vector = {
        "x": F.cos(lat) * F.cos(lon),
        "y": F.cos(lat) * F.sin(lon),
        "z": F.sin(lat),
    }
    return F.struct(
        *(
            (MEAN_EARTH_RADIUS_METERS * component).alias(axis)
            for axis, component in unit_vector.items()
        )
    )


def _grid_cell(position_column: str, offsets: tuple[float, ...]) -> Column:
    """Return the grid cell of a position shifted by `offsets`, in fractions of the row's `edge`."""
    grid_coords = (
        F.col(position_column)[axis] / F.col("edge") + offset
        for axis, offset in zip("xyz", offsets)
    )
    return F.array(*map(F.floor, grid_coords))
