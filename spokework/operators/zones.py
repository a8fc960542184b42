"""Point-in-polygon joins against census tracts and taxi zones, and related zone aggregations.

A zone contains a point that lies inside an odd number of its rings and on none of them. This
even-odd rule handles holes, islands and enclaves, and excludes boundaries. Where zones overlap,
the lowest `gid` is used. Longitude and latitude are treated as planar coordinates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spokework.frames import union_all
from spokework.functions.clock import month_start, seconds_between
from spokework.functions.joins import broadcast_if_small
from spokework.functions.quantiles import exact_quantiles
from spokework.operators.cleaning import is_docked
from spokework.operators.demand import CENTRAL_BOROUGH, join_station_attributes
from spokework.storage.scratch import pinned, scratch_space, staged

# The borough excluded from the main map, and the island tract that is drawn over the routes.
EXCLUDED_BOROUGH = "Staten Island"
ISLAND_TRACT = "1000500"

# Each zone is indexed at a grid resolution suited to its size, so that a few very large zones
# neither span millions of cells nor force all the small ones into a single cell.
SIZE_CLASS_RATIO = 8.0
GRID_CELLS_PER_ZONE_SIDE = 3


def with_zone(
    points: DataFrame, zones: DataFrame, gid_column: str = "gid"
) -> DataFrame:
    """Add the gid of the zone containing each row's `longitude` and `latitude`, or null."""
    return with_zones(points, {gid_column: zones})


def with_zones(points: DataFrame, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `with_zone` for multiple layers in one pass, adding a gid column per `layers` key.

    Rows must be distinct, so pre-aggregate duplicate points; this also avoids skew from busy
    locations. At each grid resolution, points are equi-joined to the edges indexed in their cell.
    Ray casting then reduces to an aggregation: the parity of the edges an eastward ray crosses.
    """
    observation = Observation()
    edges = union_all(
        index_edges_by_cell(layers[name]).withColumn("_layer", F.lit(name))
        for name in layers
    )
    edges = broadcast_if_small(
        edges.observe(observation, F.collect_set("_pitch").alias("pitches"))
    )
    cell_sizes = sorted(observation.get["pitches"]) or [1.0]

    x, y, x1, y1, x2, y2 = (
        F.col(name) for name in ("_x", "_y", "_x1", "_y1", "_x2", "_y2")
    )
    coordinates = {
        "_x": F.col("longitude").cast("double"),
        "_y": F.col("latitude").cast("double"),
    }
    points_by_grid = points.withColumns(coordinates).withColumn(
        "_grid", F.explode(F.lit(cell_sizes))
    )
    cell_size = F.col("_grid")
    same_cell = (
        (cell_size == F.col("_pitch"))
        & (F.floor(x / cell_size) == F.col("_column"))
        & (F.floor(y / cell_size) == F.col("_row"))
    )
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = (cross_product == 0) & x.between(F.least(x1, x2), F.greatest(x1, x2))
    crosses_edge = (cross_product > 0) & (y < y2)
    containing_gid = F.when(F.col("_holds"), F.col("_gid"))
    return (
        points_by_grid.join(
            edges, same_cell & y.between(y1, y2) & (on_edge | crosses_edge), "left"
        )
        .groupBy(*points.columns, "_layer", "_gid")
        .agg(((F.count("_gid") % 2 == 1) & ~F.bool_or(on_edge)).alias("_holds"))
        .groupBy(*points.columns)
        .agg(
            *(
                F.min(F.when(F.col("_layer") == name, containing_gid)).alias(name)
                for name in layers
            )
        )
    )


def index_edges_by_cell(zones: DataFrame) -> DataFrame:
    """Index each edge, oriented north, by every cell of its zone from which a ray could reach it."""
    vertices = F.flatten("rings")
    extent = F.greatest(
        *(F.array_max(vertices[axis]) - F.array_min(vertices[axis]) for axis in "xy")
    )
    size_class = F.pow(SIZE_CLASS_RATIO, F.rint(F.log(SIZE_CLASS_RATIO, extent)))
    grid_columns = {
        "pitch": size_class / GRID_CELLS_PER_ZONE_SIDE,
        "west": F.array_min(vertices["x"]),
    }

    edge_count = F.greatest(F.size("ring") - 1, F.lit(0))
    vertex_pairs = F.arrays_zip(
        F.slice("ring", 1, edge_count).alias("a"),
        F.slice("ring", 2, edge_count).alias("b"),
    )
    is_northward = F.col("a.y") <= F.col("b.y")
    lower = F.when(is_northward, F.col("a")).otherwise(F.col("b"))
    upper = F.when(is_northward, F.col("b")).otherwise(F.col("a"))
    edges = (
        zones.withColumns(grid_columns)
        .select("gid", *grid_columns, F.explode("rings").alias("ring"))
        .select("gid", *grid_columns, F.inline(vertex_pairs))
        .select("gid", *grid_columns, lower["x"], lower["y"], upper["x"], upper["y"])
        .toDF("_gid", "_pitch", "west", "_x1", "_y1", "_x2", "_y2")
    )

    def explode_cell_range(start: Column, stop: Column) -> Column:
        cell_size = F.col("_pitch")
        return F.explode(
            F.sequence(F.floor(start / cell_size), F.floor(stop / cell_size))
        )

    return (
        edges.withColumn("_row", explode_cell_range(F.col("_y1"), F.col("_y2")))
        .withColumn(
            "_column", explode_cell_range(F.col("west"), F.greatest("_x1", "_x2"))
        )
        .drop("west")
    )


def map_stations_to_geos(
    stations: DataFrame, tracts: DataFrame, taxi_zones: DataFrame
) -> DataFrame:
    """Refresh each station's geography columns and add `in_tract` and `in_taxi_zone` flags.

    A station that matches no zone in a layer keeps its existing values for that layer.
    """
    layers = {
        "in_tract": tracts.select(
            "gid",
            "rings",
            F.col("gid").alias("tract_gid"),
            "boroname",
            "ntacode",
            "ntaname",
        ),
        "in_taxi_zone": taxi_zones.selectExpr(
            "gid", "rings", "gid AS taxi_zone_gid", "zone_name AS taxi_zone_name"
        ),
    }
    mapped = with_zones(stations, layers)
    for flag, layer in layers.items():
        geo_columns, is_matched = (
            layer.drop("gid", "rings").columns,
            F.col(flag).isNotNull(),
        )
        zones = layer.select(
            F.col("gid").alias(flag), F.struct(*geo_columns).alias("_zone")
        )
        updates = {
            c: F.when(is_matched, F.col("_zone")[c]).otherwise(F.col(c))
            for c in geo_columns
        }
        mapped = (
            mapped.join(zones, flag, "left")
            .withColumns(updates | {flag: is_matched})
            .drop("_zone")
        )
    return mapped.select(*stations.columns, *layers)


def trip_endpoints_by_tract(trips: DataFrame, tracts: DataFrame) -> DataFrame:
    """Count pick-ups and drop-offs per tract by trip coordinates. Unmatched points get a null gid."""
    endpoints = [
        F.struct(
            F.col(f"{side}_longitude").alias("longitude"),
            F.col(f"{side}_latitude").alias("latitude"),
            F.lit(int(side == "start")).alias("pick_ups"),
            F.lit(int(side == "end")).alias("drop_offs"),
        )
        for side in ("start", "end")
    ]
    totals = [F.sum(name).alias(name) for name in ("pick_ups", "drop_offs")]
    points = (
        trips.select(F.inline(F.array(*endpoints)))
        .groupBy("longitude", "latitude")
        .agg(*totals)
    )
    return (
        with_zone(points, tracts)
        .groupBy("gid")
        .agg(*totals)
        .join(tracts, "gid", "left")
        .select("gid", "boroname", "ntaname", "pick_ups", "drop_offs")
    )


def dockless_trips_by_taxi_zone(
    raw_trips: DataFrame, taxi_zones: DataFrame
) -> DataFrame:
    """Count dockless trips, and those ending off a dock, by month and destination taxi zone.

    Requires raw trip records, because the stored dockless table does not record which endpoint
    lacked a station.
    """
    drop_off_counts = (
        raw_trips.filter(~is_docked())
        .groupBy(
            month_start("start_time").alias("start_month"),
            F.col("end_longitude").alias("longitude"),
            F.col("end_latitude").alias("latitude"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("end_station_id").isNull()).alias("left_off_dock"),
        )
    )
    return (
        with_zone(drop_off_counts, taxi_zones, "taxi_zone_gid")
        .groupBy("start_month", "taxi_zone_gid")
        .agg(
            F.sum("trips").alias("trips"), F.sum("left_off_dock").alias("left_off_dock")
        )
        .join(taxi_zones, F.col("taxi_zone_gid") == F.col("gid"), "left")
        .select("start_month", "taxi_zone_gid", "zone_name", "trips", "left_off_dock")
    )


def taxi_zone_travel_times(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean and exact median travel time between taxi zones, for comparison with taxis.

    Durations are derived from timestamps, since the modern file schema has no duration column.
    """
    zoned_stations = stations.filter(F.col("taxi_zone_gid").isNotNull())
    start = F.col("start_time")
    stop = F.col("stop_time")
    zoned_trips = join_station_attributes(
        trips.filter(stop > start), zoned_stations, {"zone_gid": F.col("taxi_zone_gid")}
    ).withColumn("seconds", seconds_between(start, stop))
    group_keys = ["start_zone_gid", "end_zone_gid"]
    with scratch_space(trips.sparkSession):
        zoned_trips = staged(zoned_trips.select(*group_keys, "seconds"))
        summary = pinned(exact_quantiles(zoned_trips, group_keys, "seconds", [50]))
    return summary.select(
        *group_keys,
        F.col("count").alias("trips"),
        F.col("mean").alias("mean_seconds"),
        F.col("quantiles")[0].alias("median_seconds"),
    )


def zone_map_vertices(tracts: DataFrame) -> DataFrame:
    """Return one row per tract vertex, in drawing order, with flags for the three base maps."""
    borough = F.col("boroname")
    on_main_map = borough.isNotNull() & (borough != EXCLUDED_BOROUGH)
    return (
        tracts.select("*", F.posexplode("rings").alias("ring", "vertices"))
        .select("*", F.posexplode("vertices").alias("position", "vertex"))
        .select(
            "gid",
            (F.col("ring") + 1).alias("ring"),
            (F.col("position") + 1).alias("position"),
            F.col("vertex.x").alias("lon"),
            F.col("vertex.y").alias("lat"),
            "boroname",
            "ntaname",
            "boroct2010",
            on_main_map.alias("on_main_map"),
            borough.eqNullSafe(CENTRAL_BOROUGH).alias("on_manhattan_map"),
            (on_main_map & F.col("boroct2010").eqNullSafe(ISLAND_TRACT)).alias(
                "on_island_map"
            ),
        )
    )


def summarize_zone_layers(tracts: DataFrame, taxi_zones: DataFrame) -> DataFrame:
    """Return the code, name, size and bounding box of each zone in both layers, to validate a load."""
    metadata_columns = ["layer", "gid", "code", "zone_name", "borough"]
    all_zones = tracts.select(
        F.lit("census_tracts"), "gid", "boroct2010", "ntaname", "boroname", "rings"
    ).union(
        taxi_zones.select(
            F.lit("taxi_zones"),
            "gid",
            F.col("locationid").cast("string"),
            "zone_name",
            "borough",
            "rings",
        )
    )
    vertices = F.flatten("rings")
    return all_zones.toDF(*metadata_columns, "rings").select(
        *metadata_columns,
        F.coalesce(F.array_size("rings"), F.lit(0)).alias("ring_count"),
        F.coalesce(F.array_size(vertices), F.lit(0)).alias("vertex_count"),
        F.array_min(vertices["x"]).alias("min_lon"),
        F.array_min(vertices["y"]).alias("min_lat"),
        F.array_max(vertices["x"]).alias("max_lon"),
        F.array_max(vertices["y"]).alias("max_lat"),
    )
